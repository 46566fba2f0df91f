"""Infer each league's points per stat from its players' stat lines."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.batches import Columns, fold_groups

_NORMAL_EQUATIONS_SCHEMA = "stat_ids array<string>, lines array<bigint>, gram array<double>, moments array<double>"


def learn_scoring_rules(player_weeks: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Fit a scoring `weight` by ridge regression for each league and stat with any non-zero value.

    Only rows with numeric points and a fully valid stat list are used. Each task aggregates its
    rows for a league into partial normal equations, whose size depends only on the number of stats.
    A second stage sums and solves them. Large leagues are split across several tasks.
    """
    has_valid_stats = F.forall(
        "stats", lambda stat: stat.stat_id.isNotNull() & stat.value.isNotNull()
    )
    valid_stats = F.when(
        F.col("points").isNotNull() & (F.size("stats") > 0) & has_valid_stats,
        F.col("stats"),
    )
    stat_lines = (
        player_weeks.select("league_key", "points", valid_stats.alias("stats"))
        .selectExpr(
            "league_key", "points", "stats.stat_id AS stat_ids", "stats.value AS values"
        )
        .hint("rebalance", "league_key")
    )
    partial_sums = fold_groups(
        stat_lines, "league_key", _accumulate_normal_equations, _NORMAL_EQUATIONS_SCHEMA
    )
    return fold_groups(
        partial_sums.repartition("league_key"),
        "league_key",
        partial(_solve_ridge_regression, ridge),
        "stat_id string, lines bigint, weight double",
    )


class _NormalEquations:
    """Accumulator for least-squares normal equations that grows as new stat ids appear."""

    def __init__(self) -> None:
        self.index: dict[str, int] = {}
        self.lines = np.zeros(0, np.int64)
        self.gram = np.zeros((0, 0))
        self.moments = np.zeros(0)

    def add(self, stat_ids: list[str], line_counts, gram, moments) -> None:
        """Add partial sums whose entries follow the order of `stat_ids`."""
        indices = np.array(
            [self.index.setdefault(key, len(self.index)) for key in stat_ids], np.intp
        )
        pad_width = (0, len(self.index) - len(self.lines))
        self.lines, self.gram, self.moments = (
            np.pad(sums, pad_width) for sums in (self.lines, self.gram, self.moments)
        )
        self.lines[indices] += np.asarray(line_counts, np.int64)
        self.gram[np.ix_(indices, indices)] += np.reshape(
            gram, (len(indices), len(indices))
        )
        self.moments[indices] += moments


def _accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> Columns:
    equations = _NormalEquations()
    for batch in batches:
        batch = batch.drop_null()
        stat_ids = batch["stat_ids"].flatten().dictionary_encode()
        stats = np.zeros((batch.num_rows, len(stat_ids.dictionary)))
        row_offsets = (
            pc.list_parent_indices(batch["values"]).to_numpy() * stats.shape[1]
        )
        # Values are assigned in list order, so a duplicate stat id keeps its last value.
        stats.put(
            row_offsets + stat_ids.indices.to_numpy(),
            batch["values"].flatten().to_numpy(),
        )
        equations.add(
            stat_ids.dictionary.to_pylist(),
            np.count_nonzero(stats, axis=0),
            stats.T @ stats,
            stats.T @ batch["points"].to_numpy(),
        )
    return {
        "stat_ids": [list(equations.index)],
        "lines": [equations.lines],
        "gram": [equations.gram.ravel()],
        "moments": [equations.moments],
    }


def _solve_ridge_regression(ridge: float, batches: Iterator[pa.RecordBatch]) -> Columns:
    equations = _NormalEquations()
    for batch in batches:
        for row in batch.to_pandas().itertuples():
            equations.add(row.stat_ids, row.lines, row.gram, row.moments)
    active_stats = np.flatnonzero(equations.lines)
    regularised_gram = equations.gram[
        np.ix_(active_stats, active_stats)
    ] + ridge * np.eye(len(active_stats))
    return {
        "stat_id": np.array(list(equations.index), object)[active_stats],
        "lines": equations.lines[active_stats],
        "weight": np.linalg.solve(regularised_gram, equations.moments[active_stats]),
    }
