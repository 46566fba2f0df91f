"""Schemas for the input tables and the XML bodies of stored API responses."""

from dataclasses import dataclass


def _build_pull_schema(columns: str) -> str:
    return f"league_key string, {columns}, pull_id bigint, pulled_at timestamp"


TABLE_SCHEMAS = {
    "league_registry": (
        "entry_id bigint, account_id bigint, year int, leagueid string, gameid string"
    ),
    "api_responses": (
        "response_id bigint, fetched_at timestamp, resource string, league_key string, week int,"
        " team_key string, player_keys string, status int, body string"
    ),
    "teams": _build_pull_schema("team_key string, team_name string"),
    "standings": _build_pull_schema(
        "team_key string, name string, owner string, trades string, moves string,"
        " draft_grade string, points_for string, points_against string, percentage string,"
        " rank string, playoff_seed string"
    ),
    "scores": _build_pull_schema(
        "week int, matchup_pos int, is_playoffs string, is_consolation string, is_tied string,"
        " winner_key string, team_1_key string, team_1_name string, team_1_proj string,"
        " team_1_act string, team_2_key string, team_2_name string, team_2_proj string,"
        " team_2_act string"
    ),
    "rosters": _build_pull_schema(
        "week int, manager_key string, manager string, player_key string, player_name string,"
        " team_name string, pos string, eligible_pos array<string>, bye_week boolean"
    ),
    "draft_results": _build_pull_schema(
        "pick int, round string, team_key string, player_key string"
    ),
    "stat_categories": _build_pull_schema("stat_id string, name string"),
    "player_weeks": _build_pull_schema(
        "week int, player_key string, player_name string, points string,"
        " stats array<struct<stat_id string, value string>>"
    ),
}

# Natural key of each stored table. Pulling a league again appends rows with the same keys.
STORED_KEYS = {
    "teams": ["league_key", "team_key"],
    "standings": ["league_key", "team_key"],
    "scores": ["league_key", "week", "matchup_pos"],
    "rosters": ["league_key", "week", "manager_key", "player_key"],
    "draft_results": ["league_key", "pick"],
    "stat_categories": ["league_key", "stat_id"],
    "player_weeks": ["league_key", "week", "player_key"],
}
MASTER_SOURCES = tuple(name for name in STORED_KEYS if name != "teams")

# Join keys. All include the league because leagues in the same season share player keys.
TEAM_KEY = ["league_key", "team_key"]
TEAM_WEEK_KEY = ["league_key", "team_key", "week"]
PLAYER_KEY = ["league_key", "player_key"]
PLAYER_WEEK_KEY = STORED_KEYS["player_weeks"]

# Columns that uniquely identify an API request.
REQUEST_KEY = ["resource", "league_key", "week", "team_key", "player_keys"]


@dataclass(frozen=True)
class Resource:
    """The XML response schema of one API resource.

    `path` is the dotted path from the root to the element to parse, and `content` is its DDL type.
    Leaves are strings because one malformed number in a typed leaf would invalidate the whole
    document. Repeated elements are arrays so that a single occurrence still parses as a list.
    """

    path: str
    content: str
    weekly: bool = False
    records: str = ""

    @property
    def record_path(self) -> list[str]:
        """The path segments from the root to the repeated element: `path`, then `records`."""
        return f"{self.path}.{self.records}".strip(".").split(".")

    @property
    def section(self) -> str:
        """The child of the root element that a valid response populates."""
        return self.path.split(".")[0]

    @property
    def fields(self) -> str:
        """The DDL schema of the root's children, nested down to `content`."""
        *parents, leaf = self.path.split(".")
        fields = f"{leaf} {self.content}"
        for parent in reversed(parents):
            fields = f"{parent} struct<{fields}>"
        return fields


RESOURCES = {
    "game": Resource("game", "map<string, string>"),
    "teams": Resource(
        "league.teams.team", "array<struct<team_key string, name string>>"
    ),
    "standings": Resource(
        "league.standings.teams.team",
        """array<struct<
            team_key string, name string, draft_grade string,
            number_of_trades string, number_of_moves string,
            managers struct<manager array<struct<nickname string>>>,
            team_standings struct<
                rank string, playoff_seed string, points_for string, points_against string,
                outcome_totals struct<percentage string>>>>""",
    ),
    "scoreboard": Resource(
        "league.scoreboard.matchups.matchup",
        """array<struct<
            is_playoffs string, is_consolation string, is_tied string, winner_team_key string,
            teams struct<team array<struct<
                team_key string, name string,
                team_points struct<total string>,
                team_projected_points struct<total string>>>>>>""",
        weekly=True,
    ),
    "roster": Resource(
        "team",
        """struct<
            name string,
            roster struct<players struct<player array<struct<
                player_key string, name struct<full string>, editorial_team_full_name string,
                selected_position struct<position string>,
                eligible_positions struct<position array<string>>,
                bye_weeks struct<week string>>>>>>""",
        weekly=True,
        records="roster.players.player",
    ),
    "draftresults": Resource(
        "league.draft_results.draft_result",
        "array<struct<pick string, round string, team_key string, player_key string>>",
    ),
    "settings": Resource(
        "league.settings.stat_categories.stats.stat",
        "array<struct<stat_id string, name string>>",
    ),
    "players": Resource(
        "league.players.player",
        """array<struct<
            player_key string, name struct<full string>, player_points struct<total string>,
            player_stats struct<stats struct<
                stat array<struct<stat_id string, value string>>>>>>""",
        weekly=True,
    ),
}

WEEKLY_RESOURCES = [name for name, resource in RESOURCES.items() if resource.weekly]

# A pull runs in two stages because the second makes so many requests that it is often interrupted.
LEAGUE_RESOURCES = ("teams", "standings", "scoreboard", "roster", "draftresults")
PLAYER_RESOURCES = ("settings", "players")
