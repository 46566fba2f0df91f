"""Fantasy service constants used as job defaults."""

# Default last week of a season to extract.
MAX_WEEK = 16

# Maximum number of player keys per stats request.
PLAYERS_PER_REQUEST = 24

# HTTP status codes: success, the lowest server error, and the service's custom rate-limit code.
STATUS_OK = 200
STATUS_SERVER_ERROR = 500
STATUS_RATE_LIMITED = 999

# Lineup slots whose points do not count for the team.
BENCH_SLOT = "BN"
INJURED_SLOT = "IR"

# Placeholder shown for owners whose nickname is private.
HIDDEN_OWNER = "(hidden)"

# Mapping from each known game id to its season year.
SEASON_YEARS = {
    "348": "2015",
    "359": "2016",
    "371": "2017",
    "380": "2018",
    "390": "2019",
    "399": "2020",
}

# Display names of the stats in the master table, in column order.
MASTER_STATS = (
    "2-Point Conversions",
    "Block Kick",
    "Extra Point Returned",
    "Field Goals 0-19 Yards",
    "Field Goals 20-29 Yards",
    "Field Goals 30-39 Yards",
    "Field Goals 40-49 Yards",
    "Field Goals 50+ Yards",
    "Fumble Recovery",
    "Fumbles Lost",
    "Interception",
    "Interceptions",
    "Kickoff and Punt Return Touchdowns",
    "Offensive Fumble Return TD",
    "Passing Touchdowns",
    "Passing Yards",
    "Point After Attempt Made",
    "Points Allowed",
    "Points Allowed 0 points",
    "Points Allowed 1-6 points",
    "Points Allowed 14-20 points",
    "Points Allowed 21-27 points",
    "Points Allowed 28-34 points",
    "Points Allowed 35+ points",
    "Points Allowed 7-13 points",
    "Receiving Touchdowns",
    "Receiving Yards",
    "Receptions",
    "Return Touchdowns",
    "Rushing Attempts",
    "Rushing Touchdowns",
    "Rushing Yards",
    "Sack",
    "Safety",
    "Targets",
    "Touchdown",
)
