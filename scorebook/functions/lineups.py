"""Column expressions for roster rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.defaults import BENCH_SLOT, INJURED_SLOT
from scorebook.functions.columns import ColumnOrName, as_column


def is_starter(slot: ColumnOrName = "pos") -> Column:
    """Check whether a lineup slot scores for the team. Never null: a null slot gives false."""
    slot = as_column(slot)
    return slot.isNotNull() & ~slot.isin(BENCH_SLOT, INJURED_SLOT)


def own_position(eligible_positions: ColumnOrName = "eligible_pos") -> Column:
    """Return a player's primary position, which is the first of their eligible positions."""
    return F.get(eligible_positions, 0)


def is_bye_week(week: ColumnOrName, bye_week: ColumnOrName) -> Column:
    """Check whether `week` matches a player's bye week, compared as strings. Never null."""
    return F.coalesce(
        as_column(week).cast("string") == as_column(bye_week), F.lit(False)
    )


def non_null_positions(positions: ColumnOrName) -> Column:
    """Return the non-null positions in their original order, or null if there are none."""
    compacted = F.array_compact(positions)
    return F.when(F.size(compacted) > 0, compacted)
