"""Weekly lineup reports: actual points, optimal lineups and frequent starter pairs."""

from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.keys import game_id
from scorebook.functions.lineups import is_starter
from scorebook.functions.numbers import (
    exact_list_sum,
    exact_minus,
    exact_sum,
    or_zero,
    total,
)
from scorebook.operators.batches import Columns, fold_groups
from scorebook.operators.rosters import normalize_team_key, scored_rosters
from scorebook.operators.rows import lookup_join
from scorebook.sources.folders import materialize
from scorebook.sources.schemas import TEAM_WEEK_KEY


def build_lineup_report(rosters: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """Report starter and bench points, starters on a bye and the top bench player per team-week."""
    starter = F.col("starter")
    points = or_zero("points")
    sort_key = F.struct((-points).alias("order"), "player_key", points.alias("points"))
    report = (
        scored_rosters(rosters, player_weeks)
        .groupBy(TEAM_WEEK_KEY)
        .agg(
            F.count_if(starter).alias("starters"),
            F.count_if(starter & F.col("bye_week")).alias("bye_starters"),
            total(F.when(starter, points)).alias("starter_points"),
            total(F.when(~starter, points)).alias("bench_points"),
            F.min(F.when(~starter, sort_key)).alias("best"),
        )
    )
    return report.withColumns(
        {
            "best_bench_key": F.col("best.player_key"),
            "best_bench_points": F.col("best.points"),
        }
    ).drop("best")


def compute_optimal_lineups(rosters: DataFrame, player_weeks: DataFrame) -> DataFrame:
    """Compute each team's maximum points from its full roster, using the starting slots it filled.

    Each team-week is a small assignment problem. Spark sorts the roster and sums points as
    decimals; the Python UDF only selects the players.
    """
    starter = F.col("starter")
    eligible_slots = F.concat(F.array("pos"), F.coalesce("eligible_pos", F.array()))
    team_weeks = (
        scored_rosters(rosters, player_weeks)
        .withColumn("points", or_zero("points"))
        .groupBy(TEAM_WEEK_KEY)
        .agg(
            F.collect_list(F.when(starter, F.col("pos"))).alias("slots"),
            exact_sum(F.when(starter, F.col("points"))).alias("actual"),
            F.sort_array(
                F.collect_list(F.struct("points", eligible_slots.alias("fits"))),
                asc=False,
            ).alias("roster"),
        )
        .where("size(slots) > 0")
    )
    choose_lineups_udf = F.arrow_udf(_choose_lineups, "array<int>")
    best_points = exact_list_sum(
        F.transform("chosen", lambda index: F.col("roster")[index].points)
    )
    return (
        team_weeks.withColumn("chosen", choose_lineups_udf("slots", "roster.fits"))
        .withColumn("best", best_points)
        .select(
            *TEAM_WEEK_KEY,
            F.size("slots").cast("bigint").alias("slots"),
            F.col("actual").alias("actual_points"),
            F.col("best").alias("best_points"),
            exact_minus("best", "actual").alias("missed_points"),
        )
    )


def _choose_lineups(slots: pa.Array, fits: pa.Array) -> pa.Array:
    lineups = map(best_lineup, _as_lists(slots), _as_lists(fits))
    return pa.array(lineups, pa.list_(pa.int32()))


def _as_lists(values: pa.Array) -> list:
    """Convert nested, non-null Arrow lists of strings to Python. 5x as fast as `to_pylist`."""
    if not pa.types.is_nested(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    elements = _as_lists(values.flatten())
    end_offsets = np.cumsum(values.value_lengths()).tolist()
    return [elements[start:stop] for start, stop in pairwise([0, *end_offsets])]


def best_lineup(
    slots: Sequence[str], fits: Sequence[Iterable[str | None]]
) -> list[int]:
    """Return the player indices of the optimal lineup.

    `fits` lists each player's eligible slots, with players sorted by points descending. Sets of
    players who can all be assigned a slot form a matroid, so greedy selection is optimal, even
    with overlapping slots and negative points.
    """
    capacity = Counter(slots)
    assignments: dict[str, list[int]] = {slot: [] for slot in capacity}

    def try_assign(candidate: int) -> bool:
        """Search breadth-first for an augmenting path to a free slot and apply it if found."""
        predecessors: dict[str, tuple[int, str | None]] = {}
        queue = deque([(candidate, None)])
        while queue:
            player, source_slot = queue.popleft()
            for slot in fits[player]:
                if slot not in capacity or slot in predecessors:
                    continue
                predecessors[slot] = player, source_slot
                if len(assignments[slot]) < capacity[slot]:
                    apply_augmenting_path(slot, predecessors)
                    return True
                queue.extend(
                    (assigned_player, slot) for assigned_player in assignments[slot]
                )
        return False

    def apply_augmenting_path(
        slot: str | None, predecessors: dict[str, tuple[int, str | None]]
    ) -> None:
        while slot is not None:
            player, source_slot = predecessors[slot]
            assignments[slot].append(player)
            if source_slot is not None:
                assignments[source_slot].remove(player)
            slot = source_slot

    selected: list[int] = []
    for player in range(len(fits)):
        if len(selected) < len(slots) and try_assign(player):
            selected.append(player)
    return selected


def find_frequent_starter_pairs(
    rosters: DataFrame, inverse_min_support: int = 100
) -> DataFrame:
    """Find starter pairs that appear in at least `1 / inverse_min_support` of a season's lineups.

    Counts are exact and do not require exploding lineups into pairs. Both players in a frequent
    pair must be frequent, and a season has at most `inverse_min_support` times the mean lineup
    size of those, regardless of the number of leagues. Each task uses matrix multiplication to
    build one co-occurrence matrix over these players per season.
    """
    starters = (
        normalize_team_key(rosters).where(is_starter()).withColumn("game_id", game_id())
    )
    lineup_counts = starters.groupBy("game_id").agg(
        F.count_distinct(*TEAM_WEEK_KEY).alias("lineups")
    )
    season_window = Window.partitionBy("game_id")
    frequent_starters = (
        starters.groupBy("game_id", "player_key")
        .agg(F.count("*").alias("starts"))
        .join(lineup_counts, "game_id")
        .where(F.col("starts") * inverse_min_support >= F.col("lineups"))
        .withColumn(
            "index", F.row_number().over(season_window.orderBy("player_key")) - 1
        )
        .withColumn("width", F.count("*").over(season_window))
    )
    frequent_starters = materialize(frequent_starters, "frequent-starters")
    join_key = F.struct("game_id", "player_key").alias("player")
    player_indices = frequent_starters.select(join_key, "index", "width")
    lineups = (
        lookup_join(
            starters.select("*", join_key), player_indices, "player", "league_key"
        )
        .where("index IS NOT NULL")
        .groupBy(*TEAM_WEEK_KEY, "game_id", "width")
        .agg(F.collect_list("index").alias("players"))
        .drop(*TEAM_WEEK_KEY)
    )
    pair_counts = (
        fold_groups(
            lineups, "game_id", _count_shared_lineups, "a int, b int, together bigint"
        )
        .groupBy("game_id", "a", "b")
        .agg(F.sum("together").alias("together"))
    )
    player_keys = frequent_starters.groupBy("game_id", "lineups").agg(
        F.sort_array(F.collect_list("player_key")).alias("keys")
    )
    return (
        pair_counts.join(player_keys, "game_id")
        .where(F.col("together") * inverse_min_support >= F.col("lineups"))
        .selectExpr(
            "game_id",
            "keys[a] AS player_a",
            "keys[b] AS player_b",
            "together",
            "lineups",
        )
    )


def _count_shared_lineups(lineups: Iterator[pa.RecordBatch]) -> Columns:
    cooccurrence = 0
    for batch in lineups:
        players = batch["players"]
        indicator_matrix = np.zeros(
            (batch.num_rows, batch["width"][0].as_py()), np.float32
        )
        indicator_matrix[pc.list_parent_indices(players), players.flatten()] = 1
        cooccurrence = cooccurrence + (indicator_matrix.T @ indicator_matrix).astype(
            np.int64
        )
    a, b = np.nonzero(np.triu(cooccurrence, 1))
    return {"a": a, "b": b, "together": cooccurrence[a, b]}
