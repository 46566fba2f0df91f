"""Filter by league while avoiding data skew from frequently fetched leagues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A million short keys take a few tens of megabytes as a broadcast table.
MAX_BROADCAST_LEAGUES = 1_000_000


class LeagueFilter:
    """Filter rows against a table of distinct league keys, or keep all leagues if given None.

    Shuffling by league is safe only after repeated fetches are deduplicated to the latest, so pass
    raw rows to `early` and deduplicated rows to `late`. A small key table is broadcast in `early`,
    which saves parsing and shuffling; a large one is joined in `late`. The keys are counted
    once, at construction.
    """

    def __init__(self, leagues: DataFrame | None = None):
        self._short_list = self._long_list = None
        if leagues is not None:
            key = F.col("league_key")
            count, min_key, max_key = leagues.agg(
                F.count("*"), F.min(key), F.max(key)
            ).first()
            self._in_range = key.between(min_key, max_key)
            can_broadcast = count <= MAX_BROADCAST_LEAGUES
            self._short_list, self._long_list = (
                (leagues, None) if can_broadcast else (None, leagues)
            )

    def early(self, raw: DataFrame) -> DataFrame:
        """Filter raw rows with a broadcast semi join if the key table is small enough."""
        if self._short_list is None:
            return raw
        # Keys are prefixed by season, so a range predicate lets the scan skip other seasons' files.
        in_range = raw.where(self._in_range)
        filtered = in_range.join(
            F.broadcast(self._short_list), "league_key", "left_semi"
        )
        return filtered.select(raw.columns)

    def late(self, deduped: DataFrame) -> DataFrame:
        """Filter deduplicated rows if the key table was too large for `early` to broadcast."""
        if self._long_list is None:
            return deduped
        # Unlike a semi join, an inner join is never pushed down to the raw rows.
        return deduped.join(self._long_list, "league_key").select(deduped.columns)
