"""Estimate mid-season playoff odds by Monte Carlo simulation of the remaining games."""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.batches import Columns, fold_groups
from scorebook.operators.matchups import finished_matchups, build_team_results
from scorebook.sources.schemas import TEAM_KEY

_ODDS_SCHEMA = "team_key string, wins double, games_left bigint, playoff_odds double, first_place_odds double"
# Scale scores to whole numbers so they sum without floating-point error.
_FIXED_POINT_SCALE = 1e10
_STANDINGS_ROWS_PER_BATCH = 1 << 18


def playoff_odds(
    scores: DataFrame, through_week: int = 10, places: int = 4, trials: int = 10_000
) -> DataFrame:
    """Estimate playoff and first-place odds for each team that has played by `through_week`.

    For each remaining regular-season game, a team's score is sampled from its completed games.
    Final standings rank by wins, points and team key. The odds have a standard error of at most
    `0.5 / sqrt(trials)`. Sampling is seeded by the league key, so results are reproducible.
    """
    completed_games = finished_matchups(
        scores.where(F.col("week") <= through_week), regular_only=True
    )
    records = (
        build_team_results(completed_games)
        .groupBy(TEAM_KEY)
        .agg(
            F.sum("outcome").alias("wins"),
            F.sort_array(F.collect_list("scored")).alias("scored"),
        )
    )
    schedules = (
        scores.where(F.col("week") > through_week)
        .where("is_playoffs IS NOT TRUE AND team_1_key != team_2_key")
        .groupBy("league_key", F.col("team_1_key").alias("team_key"))
        .agg(F.sort_array(F.collect_list("team_2_key")).alias("visitors"))
    )
    teams = records.join(schedules, TEAM_KEY, "left").repartition("league_key")
    return fold_groups(
        teams,
        "league_key",
        partial(_simulate_remaining_games, places, trials),
        _ODDS_SCHEMA,
        ["team_key"],
    )


def _simulate_remaining_games(
    places: int, trials: int, batches: Iterator[pa.RecordBatch]
) -> Columns:
    teams = pa.Table.from_batches(batches).to_pydict()
    team_index = {key: i for i, key in enumerate(teams["team_key"])}
    past_scores = [
        np.rint(np.array(points) * _FIXED_POINT_SCALE) for points in teams["scored"]
    ]
    games = [
        (home_index, team_index[key])
        for home_index, visitors in enumerate(teams["visitors"])
        for key in visitors or ()
        if key in team_index
    ]
    rng = np.random.default_rng(zlib.crc32(teams["league_key"][0].encode()))
    playoff_counts, first_place_counts = np.zeros((2, len(team_index)))
    batch_size = max(_STANDINGS_ROWS_PER_BATCH // len(team_index), 1)
    for batch_start in range(0, trials, batch_size):
        trial_ones = np.ones(min(batch_size, trials - batch_start))
        wins = np.outer(teams["wins"], trial_ones)
        points = np.outer(
            [team_scores.sum() for team_scores in past_scores], trial_ones
        )
        for matchup in map(list, games):
            samples = np.stack(
                [rng.choice(past_scores[team], len(trial_ones)) for team in matchup]
            )
            wins[matchup] += (1 + np.sign(samples - samples[::-1])) / 2
            points[matchup] += samples
        standings = np.lexsort((-points.T, -wins.T))
        playoff_counts += np.bincount(
            standings[:, :places].ravel(), minlength=len(team_index)
        )
        first_place_counts += np.bincount(standings[:, 0], minlength=len(team_index))
    return {
        "team_key": teams["team_key"],
        "wins": teams["wins"],
        "games_left": np.bincount(
            np.array(games, int).ravel(), minlength=len(team_index)
        ),
        "playoff_odds": playoff_counts / trials,
        "first_place_odds": first_place_counts / trials,
    }
