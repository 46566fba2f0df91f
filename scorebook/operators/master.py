"""Build the master table: every player-week with its stats, draft slot, owner, game and opponent.

Each input is read once and partitioned by league once. All joins then run on unioned rows within
that partitioning. A marker column identifies each row's type: roster entry (`held`), team
`standing`, one side of a `game`, draft `slot` or `player`-week. Inputs are already deduplicated,
so even the most frequently fetched league has only one row per player and week.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.defaults import MASTER_STATS, MAX_WEEK, SEASON_YEARS
from scorebook.functions.keys import league_year, player_game_id
from scorebook.operators import extract
from scorebook.operators.league_split import LeagueSplit
from scorebook.operators.matchups import explode_team_games, with_opponents
from scorebook.operators.players import build_player_table, rostered_players
from scorebook.operators.rosters import normalize_team_key
from scorebook.operators.rows import union_by_name
from scorebook.operators.stacking import join_unioned_rows, packed
from scorebook.sources.schemas import (
    MASTER_SOURCES,
    PLAYER_KEY,
    PLAYER_WEEK_KEY,
    TEAM_KEY,
    TEAM_WEEK_KEY,
)
from scorebook.sources.store import LeagueStore

DESCRIPTIVE_COLUMNS = [
    "bye_week",
    "manager",
    "pos",
    "week",
    "player_name",
    "player_team_name",
    "points",
    "draft_grade",
    "moves",
    "owner",
    "percentage",
    "playoff_seed",
    "eligible_pos",
    "points_against",
    "points_for",
    "rank",
    "trades",
    "league_year",
    "total_weeks_owned",
    "game_reference",
    "is_consolation",
    "is_playoffs",
    "actual_points",
    "proj_points",
    "owner_opponent",
    "game_result",
    "pick",
    "round",
    "drafted_by",
]
# The master table's columns, in the order that exports and dashboards expect.
MASTER_COLUMNS = [*DESCRIPTIVE_COLUMNS, "stats", "league_key", "player_key", "team_key"]

_PLAYER_WEEK_NAME_KEY = [*PLAYER_WEEK_KEY, "player_name"]


@dataclass(frozen=True)
class LeagueTables:
    """Typed master table inputs, one row per key. `players` comes from `build_player_table`.

    If `split` is set, the tables are co-partitioned by league and joined without repartitioning.
    """

    standings: DataFrame
    scores: DataFrame
    rosters: DataFrame
    draft_results: DataFrame
    players: DataFrame
    split: LeagueSplit | None = None

    @classmethod
    def from_written(cls, **tables: DataFrame) -> "LeagueTables":
        """Partition the five tables read from files by league, based on measured row counts."""
        split = LeagueSplit.measure(tables["rosters"], tables["players"])
        return cls(**{name: split.deal(df) for name, df in tables.items()}, split=split)

    @classmethod
    def from_store(
        cls, store: LeagueStore, names: Sequence[str] = MASTER_STATS
    ) -> "LeagueTables":
        """Load the tables from the latest stored pulls, with the stats listed in `names`."""
        store = store.by_league(*MASTER_SOURCES)
        return cls(
            standings=store.standings,
            scores=store.scores,
            rosters=store.rosters,
            draft_results=store.draft_results,
            players=build_player_table(
                store.player_weeks, store.stat_categories, names
            ),
            split=store.split,
        )

    @classmethod
    def from_responses(
        cls,
        decoded: DataFrame,
        max_week: int = MAX_WEEK,
        split: LeagueSplit | None = None,
    ) -> "LeagueTables":
        """Extract the tables from decoded responses, partitioning by `split` first if given."""
        decoded = split.deal(decoded) if split else decoded
        rosters = extract.rosters(decoded, max_week)
        return cls(
            standings=extract.standings(decoded),
            scores=extract.scores(decoded, max_week),
            rosters=rosters,
            draft_results=extract.draft_results(decoded),
            players=build_selected_player_table(decoded, lambda: rosters, max_week),
            split=split,
        )


def build_selected_player_table(
    decoded: DataFrame,
    get_rosters: Callable[[], DataFrame],
    max_week: int = MAX_WEEK,
    teams: extract.Selection = None,
    players: extract.Selection = None,
) -> DataFrame:
    """Build the player table for the selected `players`, including their unrostered weeks.

    If no players are selected, use everyone `get_rosters()` lists on `teams` (default: all teams).
    """
    if not extract.has_selection(players):
        players = rostered_players(
            extract.filter_by_selection(
                normalize_team_key(get_rosters()), "team_key", teams
            )
        )
    elif extract.has_selection(teams):
        raise ValueError("choose teams or players, not both")
    player_weeks = extract.filter_by_selection(
        extract.player_weeks(decoded, max_week), "player_key", players
    )
    return build_player_table(player_weeks, extract.stat_categories(decoded))


def prepare_roster_rows(rosters: DataFrame) -> DataFrame:
    """Pack roster values into the `held` struct for the union."""
    renamed = normalize_team_key(rosters).withColumnRenamed(
        "team_name", "player_team_name"
    )
    return packed(renamed, "held", [*_PLAYER_WEEK_NAME_KEY, "team_key"])


def prepare_standings_rows(standings: DataFrame) -> DataFrame:
    """Pack each team's owner and record into the `standing` struct for the union."""
    return packed(standings.drop("name"), "standing", TEAM_KEY)


def prepare_game_rows(scores: DataFrame) -> DataFrame:
    """Pack each side of every game into the `game` struct for the union."""
    team_games = explode_team_games(scores).drop(
        "side", "team_name", "is_tied", "winner_key"
    )
    return packed(team_games, "game", TEAM_WEEK_KEY)


def prepare_draft_slot_rows(draft: DataFrame) -> DataFrame:
    """Pack draft picks with a non-null player key into the `slot` struct for the union."""
    return packed(
        draft.where("player_key IS NOT NULL"), "slot", [*TEAM_KEY, "player_key"]
    )


def prepare_player_rows(players: DataFrame) -> DataFrame:
    """Flag player-weeks for the union. They are never looked up, and unpacked stats can be pruned."""
    return players.selectExpr("*", "true AS player")


def with_standings(df: DataFrame) -> DataFrame:
    """Add the team's `standing` to each row, and set `owned` to 1 if it has an owner.

    A team with no roster (`held`) rows is preserved as its own row.
    """
    return join_unioned_rows(df, "standing", TEAM_KEY, taker="held").selectExpr(
        "* EXCEPT (standing)",
        "get(standing, 0) AS standing",
        "int(get(standing, 0).owner IS NOT NULL) AS owned",
    )


def with_standings_and_games(df: DataFrame) -> DataFrame:
    """Add standings and, for teams that have one, each `game` of the week and its opponent."""
    # Joining on the longer key first lets both windows share one sort.
    joined = with_standings(join_unioned_rows(df, "game", TEAM_WEEK_KEY)).selectExpr(
        "* EXCEPT (game)",
        "posexplode_outer(if(standing IS NULL, NULL, game)) AS (nth, game)",
    )
    # Avoid double-counting `owned` in a week with two games.
    joined = joined.selectExpr(
        "* EXCEPT (nth, owned)", "if(nth > 0, 0, owned) AS owned"
    )
    return with_opponents(joined, "game.game_reference", "standing.owner")


def pack_holder_struct(df: DataFrame) -> DataFrame:
    """Pack team columns from `with_standings` into `holder`, and add `drafted_by` to `slot`."""
    team_columns = ", ".join(
        name for name in df.columns if name not in [*_PLAYER_WEEK_NAME_KEY, "slot"]
    )
    slot = "struct(slot.pick, slot.round, standing.owner AS drafted_by)"
    return df.selectExpr(
        *_PLAYER_WEEK_NAME_KEY,
        f"if(slot IS NULL, struct({team_columns}), NULL) AS holder",
        f"if(slot IS NULL, NULL, {slot}) AS slot",
    )


def with_weeks_owned(df: DataFrame) -> DataFrame:
    """Add `total_weeks_owned` to `player` rows. Same-named players in a league share one total."""
    total = "sum(holder.owned) OVER (PARTITION BY player_name, league_key)"
    return df.selectExpr(
        "*",
        f"if(player IS NULL OR player_name IS NULL, NULL, {total}) AS total_weeks_owned",
    )


def join_holders_to_players(df: DataFrame) -> DataFrame:
    """Join a `holder` array to each `player` row, keeping free agents and holders without stats."""
    joined = join_unioned_rows(df, "holder", [*PLAYER_KEY, "week"], taker="player")
    return joined.withColumn(
        "player_name", F.expr("if(player IS NULL, NULL, player_name)")
    )


def with_draft_slots(df: DataFrame) -> DataFrame:
    """Add the columns of each draft `slot` to `player` rows, regardless of later trades or drops."""
    joined = join_unioned_rows(df, "slot", PLAYER_KEY)
    return joined.selectExpr(
        "* EXCEPT (slot)", "inline_outer(if(player IS NULL, NULL, slot))"
    )


def build_master(
    tables: LeagueTables, season_years: Mapping[str, str] = SEASON_YEARS
) -> DataFrame:
    """Join the league tables into the master table, with the columns in `MASTER_COLUMNS`.

    Unrostered player-weeks, roster rows without stats and teams without rosters are preserved with
    nulls. Any result other than a win counts as a loss, including rows with no game.
    """

    def partition_by_league(df: DataFrame) -> DataFrame:
        return df if tables.split else df.repartition("league_key")

    team_tables = [
        prepare_roster_rows(tables.rosters),
        prepare_standings_rows(tables.standings),
        prepare_game_rows(tables.scores),
        prepare_draft_slot_rows(tables.draft_results),
    ]
    holders = pack_holder_struct(
        with_standings_and_games(partition_by_league(union_by_name(team_tables)))
    )
    unioned = union_by_name(
        [holders, prepare_player_rows(partition_by_league(tables.players))]
    )
    joined = (
        with_draft_slots(join_holders_to_players(with_weeks_owned(unioned)))
        .selectExpr("*", "inline_outer(holder)")
        .selectExpr("*", "held.*", "standing.*", "game.*")
    )
    derived_columns = {
        "league_year": league_year(player_game_id(), season_years),
        "game_result": F.coalesce("game_result", F.lit("L")),
    }
    return joined.withColumns(derived_columns).select(MASTER_COLUMNS)
