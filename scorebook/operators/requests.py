"""Plan the API requests for a pull and find those still outstanding after an interruption."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.defaults import MAX_WEEK, PLAYERS_PER_REQUEST
from scorebook.operators import extract
from scorebook.operators.players import rostered_players
from scorebook.operators.responses import is_ok
from scorebook.operators.rows import union_by_name, explode_weeks
from scorebook.sources.schemas import PLAYER_WEEK_KEY, TEAM_KEY, TEAM_WEEK_KEY

_ONCE_PER_LEAGUE_RESOURCES = ["teams", "standings", "draftresults", "settings"]


def build_player_batches(
    rosters: DataFrame, batch_size: int = PLAYERS_PER_REQUEST
) -> DataFrame:
    """Split each league's rostered players, ordered by key, into one batch per stats request.

    Players are deduplicated first, so each window partition is bounded by the season's player count.
    """
    position = (
        F.row_number().over(Window.partitionBy("league_key").orderBy("player_key")) - 1
    )
    return (
        rostered_players(rosters)
        .withColumn("batch_no", F.floor(position / batch_size).cast("int"))
        .groupBy("league_key", "batch_no")
        .agg(
            F.count("*").cast("int").alias("players"),
            F.array_join(F.sort_array(F.collect_list("player_key")), ",").alias(
                "player_keys"
            ),
        )
    )


def outstanding_requests(
    leagues: DataFrame, decoded: DataFrame, max_week: int = MAX_WEEK
) -> DataFrame:
    """Return the items in a full pull of `leagues` that have no valid response yet.

    Teams are discovered from team lists and players from rosters, so fetching these items can
    produce further outstanding requests.
    """
    ok_responses = decoded.where(is_ok())

    def get_ok_responses(resource: str) -> DataFrame:
        return ok_responses.where(F.col("resource") == resource)

    def find_missing_weeks(
        items: DataFrame, completed: DataFrame, key: list[str]
    ) -> DataFrame:
        return explode_weeks(items, max_week).join(
            completed.select(key).distinct(), key, "left_anti"
        )

    def filter_to_leagues(items: DataFrame) -> DataFrame:
        return items.join(leagues, "league_key")

    per_league = leagues.withColumn(
        "resource", F.explode(F.lit(_ONCE_PER_LEAGUE_RESOURCES))
    )
    per_league = per_league.join(
        ok_responses.select(per_league.columns).distinct(),
        per_league.columns,
        "left_anti",
    )
    scoreboards = find_missing_weeks(
        leagues, get_ok_responses("scoreboard"), ["league_key", "week"]
    )
    teams = filter_to_leagues(extract.teams(decoded).select(TEAM_KEY))
    rosters = find_missing_weeks(teams, get_ok_responses("roster"), TEAM_WEEK_KEY)
    players = filter_to_leagues(rostered_players(extract.rosters(decoded, max_week)))
    stats = find_missing_weeks(
        players, extract.get_latest_players(decoded, max_week), PLAYER_WEEK_KEY
    )
    return union_by_name(
        [
            per_league,
            scoreboards.selectExpr("league_key", "'scoreboard' AS resource", "week"),
            rosters.selectExpr(
                "league_key", "'roster' AS resource", "week", "team_key item_key"
            ),
            stats.selectExpr(
                "league_key", "'players' AS resource", "week", "player_key item_key"
            ),
        ]
    )


def find_score_gaps(decoded: DataFrame, max_week: int = MAX_WEEK) -> DataFrame:
    """Report the week each league's score extraction stops, why, and how many valid weeks follow."""
    attempts = decoded.where(
        "resource = 'scoreboard' AND league_key IS NOT NULL"
    ).select(
        "league_key",
        F.when(F.col("week").between(1, max_week), F.col("week")).alias("week"),
        F.when(is_ok(), F.col("response_id")).alias("ok_id"),
        F.coalesce(extract.scoreboard_error(), F.lit("good")).alias("state"),
        F.array_size("scoreboard").alias("matchups"),
    )
    requested_weeks = attempts.groupBy("league_key", "week").agg(
        F.expr("coalesce(max_by(state, ok_id), 'no_ok_response') AS state"),
        F.expr("max_by(matchups, ok_id) AS matchups"),
    )
    # Out-of-range weeks are grouped under null, so each array has at most max_week + 1 entries.
    leagues = requested_weeks.groupBy("league_key").agg(
        F.collect_list(F.struct("week", "state", "matchups")).alias("weeks")
    )
    valid_weeks = F.filter("weeks", lambda week: week.state == "good")
    first_bad_week = F.array_min(
        F.array_except(F.lit(list(range(1, max_week + 1))), valid_weeks.week)
    )
    first_bad_entry = F.get(
        F.filter("weeks", lambda week: week.week == F.col("first_bad_week")), 0
    )
    lost_weeks = F.filter(valid_weeks, lambda week: week.week > F.col("first_bad_week"))
    lost_matchups = F.aggregate(
        lost_weeks, F.lit(0).cast("bigint"), lambda acc, week: acc + week.matchups
    )
    return (
        leagues.withColumn("first_bad_week", first_bad_week)
        .where("first_bad_week IS NOT NULL")
        .select(
            "league_key",
            "first_bad_week",
            F.coalesce(first_bad_entry.state, F.lit("not_requested")).alias("reason"),
            F.size(lost_weeks).cast("bigint").alias("lost_weeks"),
            lost_matchups.alias("lost_matchups"),
        )
    )
