"""Owner Elo ratings across all seasons of a league."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from scorebook.operators.batches import Columns, fold_groups
from scorebook.operators.matchups import finished_matchups, build_owner_results

START_RATING = 1500.0
# A rating difference of this size corresponds to ten-to-one odds of winning.
_SCALE = 400.0


def compute_owner_ratings(
    scores: DataFrame, standings: DataFrame, k_factor: float = 20.0
) -> DataFrame:
    """Return each owner's game count, final rating and peak end-of-week rating.

    Each week's updates depend on all previous weeks, so each league is processed sequentially and
    leagues run in parallel. Games are streamed in batches; only the ratings stay in memory.
    """
    games = build_owner_results(finished_matchups(scores), standings).select(
        "league_id", "league_key", "week", "owner", "opponent", "outcome"
    )
    return fold_groups(
        games.repartition("league_id"),
        "league_id",
        partial(_replay_league, k_factor),
        "owner string, games bigint, rating double, peak_rating double",
        order=["league_key", "week", "owner", "opponent", "outcome"],
    )


def _replay_league(k_factor: float, batches: Iterator[pa.RecordBatch]) -> Columns:
    ratings: dict[str, float] = defaultdict(lambda: START_RATING)
    peak_ratings: dict[str, float] = defaultdict(lambda: START_RATING)
    game_counts: Counter[str] = Counter()
    games = (game for batch in batches for game in batch.to_pylist())
    for _, week_games in groupby(games, itemgetter("league_key", "week")):
        deltas: dict[str, float] = defaultdict(float)
        for game in week_games:
            owner = game["owner"]
            scaled_diff = (ratings[game["opponent"]] - ratings[owner]) / _SCALE
            deltas[owner] += k_factor * (
                game["outcome"] - 1 / (1 + 10 ** min(scaled_diff, 300))
            )
            game_counts[owner] += 1
        for owner, delta in deltas.items():
            ratings[owner] += delta
            peak_ratings[owner] = max(peak_ratings[owner], ratings[owner])
    return {
        "owner": list(game_counts),
        "games": list(game_counts.values()),
        "rating": [ratings[owner] for owner in game_counts],
        "peak_rating": [peak_ratings[owner] for owner in game_counts],
    }
