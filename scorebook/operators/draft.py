"""Build the draft board and the weekly points of each pick."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.numbers import or_zero
from scorebook.operators.matchups import get_team_owners
from scorebook.operators.rows import top_n_per_group
from scorebook.sources.schemas import PLAYER_KEY, TEAM_KEY

_DRAFT_ORDER = ["round", "pick", "week"]


def with_drafted_by(draft: DataFrame, standings: DataFrame) -> DataFrame:
    """Add `drafted_by`, the owner of the team that made each pick."""
    owners = get_team_owners(standings).withColumnRenamed("owner", "drafted_by")
    return draft.join(owners, TEAM_KEY, "left")


def build_draft_board(
    draft: DataFrame, standings: DataFrame, player_weeks: DataFrame
) -> DataFrame:
    """Return every pick with the owner who made it and the player's most recent name."""
    latest_names = (
        player_weeks.where(F.col("player_name").isNotNull())
        .groupBy(PLAYER_KEY)
        .agg(F.max_by("player_name", "week").alias("player_name"))
    )
    board = with_drafted_by(draft, standings).join(latest_names, PLAYER_KEY, "left")
    return board.select(
        "league_key",
        "pick",
        "round",
        "team_key",
        "drafted_by",
        "player_key",
        "player_name",
    )


def filter_slotted_picks(draft: DataFrame) -> DataFrame:
    """Drop picks with a null `round` or `pick`."""
    return draft.dropna(subset=["round", "pick"])


def build_draft_slot_points(draft: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """Return the player's points per pick and week, regardless of who rostered them that week.

    Equivalent to the master table's drafted rows, but needs one join instead of a full build.
    """
    pick_weeks = filter_slotted_picks(draft).join(player_weeks, PLAYER_KEY)
    return pick_weeks.select(
        "league_key", *_DRAFT_ORDER, or_zero("points").alias("points"), "player_name"
    )


def sort_by_draft_order(slot_points: DataFrame) -> DataFrame:
    """Sort `build_draft_slot_points` output by league, then numerically by round, pick and week."""
    return slot_points.orderBy("league_key", *_DRAFT_ORDER)


def get_first_draft_slots(slot_points: DataFrame, count: int = 5) -> DataFrame:
    """Return each league's first `count` rows in draft order, numbered in `row_no`."""
    first_slots = top_n_per_group(
        slot_points, ["league_key"], _DRAFT_ORDER, count, "row_no"
    )
    return first_slots.select(
        "league_key", "row_no", *_DRAFT_ORDER, "points", "player_name"
    )
