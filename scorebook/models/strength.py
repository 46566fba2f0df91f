"""Team ratings from score margins, adjusted for strength of schedule.

A team's strength is the sum over its games of the margin plus the opponent's strength, divided by
its games plus one. That linear system is solved by Jacobi iteration with Chebyshev
acceleration (Golub and Varga, 1961), so the number of iterations is known in advance.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.numbers import exact_minus, exact_sum
from scorebook.operators.batches import Columns, fold_groups
from scorebook.operators.matchups import finished_matchups, build_team_results
from scorebook.sources.folders import Scratch, materialize
from scorebook.sources.schemas import TEAM_KEY

AVERAGE_RATING = 100.0
_RELATIVE_TOLERANCE = 1e-13


def compute_schedule_adjusted_ratings(
    scores: DataFrame, pairings_per_task: int = 1_000_000
) -> DataFrame:
    """Compute each team's regular-season game count, mean margin and rating (league mean 100).

    A league with at most `pairings_per_task` distinct (team, opponent) pairs is solved in a
    single task. Larger leagues run the same iterations as distributed joins.
    """
    pairings = materialize(
        build_team_results(finished_matchups(scores, regular_only=True))
        .groupBy(*TEAM_KEY, "opponent_key")
        .agg(
            F.count("*").alias("meetings"),
            exact_sum(exact_minus("scored", "conceded")).alias("margin"),
        ),
        "pairings",
    )
    oversized = (
        pairings.groupBy("league_key").count().where(F.col("count") > pairings_per_task)
    )
    if oversized.isEmpty():
        solved = _solve_in_tasks(pairings)
    else:
        solved = _solve_in_tasks(
            pairings.join(oversized, "league_key", "left_anti")
        ).unionByName(
            _solve_by_joins(pairings.join(oversized, "league_key", "left_semi"))
        )
    return solved.select(
        *TEAM_KEY,
        "games",
        (F.col("margin") / F.col("games")).alias("mean_margin"),
        (F.col("strength") + AVERAGE_RATING).alias("rating"),
    )


def _iter_extrapolation_weights(max_games: int) -> Iterator[float]:
    """Yield one Chebyshev weight per iteration until the error is below `_RELATIVE_TOLERANCE`."""
    spectral_radius = max_games / (max_games + 1)
    convergence_factor = spectral_radius / (1 + math.sqrt(1 - spectral_radius**2))
    yield 1.0
    weight = 2.0
    for _ in range(math.ceil(math.log(_RELATIVE_TOLERANCE / 2, convergence_factor))):
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _solve_in_tasks(pairings: DataFrame) -> DataFrame:
    schema = "team_key string, games bigint, margin double, strength double"
    return fold_groups(
        pairings.repartition("league_key"), "league_key", _solve_league, schema
    )


def _solve_league(batches: Iterator[pa.RecordBatch]) -> Columns:
    pairings = pa.Table.from_batches(batches)
    teams = pc.unique(pairings["team_key"])
    team_idx = pc.index_in(pairings["team_key"], teams).to_numpy()
    opponent_idx = pc.index_in(pairings["opponent_key"], teams).to_numpy()
    meetings = pairings["meetings"].to_numpy()
    games = np.bincount(team_idx, meetings).astype(np.int64)
    margin = np.bincount(team_idx, pairings["margin"].to_numpy())
    previous = strength = np.zeros(len(teams))
    for weight in _iter_extrapolation_weights(games.max()):
        estimate = (
            margin + np.bincount(team_idx, meetings * strength[opponent_idx])
        ) / (games + 1)
        previous, strength = strength, previous + weight * (estimate - previous)
    return {"team_key": teams, "games": games, "margin": margin, "strength": strength}


def _solve_by_joins(pairings: DataFrame) -> DataFrame:
    with Scratch("strengths") as scratch:
        return materialize(
            _run_solver_iterations(scratch.hold(pairings), scratch), "strengths"
        )


def _run_solver_iterations(pairings: DataFrame, scratch: Scratch) -> DataFrame:
    state = scratch.hold(
        pairings.groupBy(TEAM_KEY)
        .agg(F.sum("meetings").alias("games"), F.sum("margin").alias("margin"))
        .withColumns({"before": F.lit(0.0), "strength": F.lit(0.0)})
    )
    estimate = (F.col("margin") + F.col("faced")) / (F.col("games") + 1)
    for weight in _iter_extrapolation_weights(state.agg(F.max("games")).first()[0]):
        opponents = state.selectExpr(
            "league_key", "team_key AS opponent_key", "strength"
        )
        opponent_totals = (
            pairings.join(opponents, ["league_key", "opponent_key"])
            .groupBy(TEAM_KEY)
            .agg(F.sum(F.col("meetings") * F.col("strength")).alias("faced"))
        )
        next_state = state.join(opponent_totals, TEAM_KEY).withColumns(
            {
                "before": F.col("strength"),
                "strength": F.col("before") + weight * (estimate - F.col("before")),
            }
        )
        state = scratch.replace(state, next_state.drop("faced"))
    return state.drop("before")
