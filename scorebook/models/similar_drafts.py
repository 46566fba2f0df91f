"""Match each team to a team in another league that drafted a similar set of players.

Comparing all teams that share a player is quadratic, since top players are drafted in every league.
Instead drafts are sorted by their ascending player hashes, as in an LSH forest (Bawa, Condie and
Ganesan, 2005). Similar drafts share their lowest hashes and so sort close together. Comparing each
draft with its neighbours, under a number of different hash functions, takes linear time, and the
sort distributes identical drafts evenly across tasks to avoid skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.numbering import with_row_index
from scorebook.sources.folders import Scratch, materialize
from scorebook.sources.schemas import TEAM_KEY

_OTHER_TEAM_KEY = ["other_league_key", "other_team_key"]
_MATCH_SCHEMA = (
    "league_key string, team_key string, other_league_key string, other_team_key string,"
    " similarity double"
)


def similar_drafts(
    draft: DataFrame,
    min_similarity: float = 0.2,
    orderings: int = 32,
    neighbours: int = 32,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the most similar draft found for each team, if it meets `min_similarity`.

    The reported value is the exact Jaccard similarity of the two drafts' player sets. The search
    is approximate: increasing `orderings` or `neighbours` improves recall. Sorted drafts are
    processed in overlapping blocks, so each is compared with all its neighbours regardless of
    `block_rows` and partitioning.
    """
    drafts = (
        draft.dropna(subset=["team_key", "player_key"])
        .groupBy(TEAM_KEY)
        .agg(F.collect_set("player_key").alias("players"))
    )
    hashes = F.transform("players", lambda player: F.hash("ordering", player))

    def match_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        query_mask = block["place"].to_numpy() // block_rows == key[0].as_py()
        return _find_nearest_neighbours(block, query_mask, neighbours, min_similarity)

    with Scratch("drafts") as scratch:
        # Materialise first to compute the hashes once, with parallelism sized to the exploded rows.
        hashed_drafts = scratch.hold(
            drafts.withColumn(
                "ordering", F.explode(F.sequence(F.lit(1), F.lit(orderings)))
            )
            .hint("rebalance")
            .select(
                *TEAM_KEY,
                "ordering",
                F.sort_array(F.array_distinct(hashes)).alias("hashes"),
            )
        )
        sort_prefix = F.expr("shiftleft(bigint(ordering), 32) + hashes[0]")
        sorted_drafts = hashed_drafts.orderBy(
            sort_prefix, "hashes", F.xxhash64(*TEAM_KEY, "ordering"), *TEAM_KEY
        )
        first_block, last_block = (
            f"greatest(place {sign} {neighbours}, 0) DIV {block_rows}" for sign in "-+"
        )
        best_matches = materialize(
            with_row_index(sorted_drafts, "place", scratch.hold)
            .withColumn(
                "block", F.expr(f"explode(sequence({first_block}, {last_block}))")
            )
            .groupBy("block", "ordering")
            .applyInArrow(match_block, _MATCH_SCHEMA)
            .groupBy(TEAM_KEY)
            .agg(F.max(F.struct("similarity", *_OTHER_TEAM_KEY)).alias("match"))
            .select(*TEAM_KEY, "match.*"),
            "similar-drafts",
        )
    # Hashes can collide, so recompute the reported metrics from the player keys.
    intersection_size = F.size(F.array_intersect("players", "other_players")).cast(
        "bigint"
    )
    union_size = F.size(F.array_union("players", "other_players"))
    return (
        best_matches.join(drafts, TEAM_KEY)
        .join(drafts.toDF(*_OTHER_TEAM_KEY, "other_players"), _OTHER_TEAM_KEY)
        .withColumns(
            {
                "shared_players": intersection_size,
                "similarity": intersection_size / union_size,
            }
        )
        .select(*TEAM_KEY, *_OTHER_TEAM_KEY, "shared_players", "similarity")
        .where(F.col("similarity") >= min_similarity)
    )


def _find_nearest_neighbours(
    drafts: pa.Table, query_mask: np.ndarray, max_offset: int, min_similarity: float
) -> pa.Table:
    """Find the best cross-league match within `max_offset` rows of each draft in `query_mask`."""
    hashes = drafts["hashes"].combine_chunks()
    set_sizes = pc.list_value_length(hashes).to_numpy()
    league_codes = (
        drafts["league_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    bitsets = _encode_bitsets(hashes)
    best_score = np.full(len(drafts), -1.0)
    best_index = np.zeros(len(drafts), np.intp)
    for offset in range(1, min(max_offset, len(drafts) - 1) + 1):
        n_shared = np.bitwise_count(bitsets[:, offset:] & bitsets[:, :-offset]).sum(
            axis=0, dtype=int
        )
        similarity = n_shared / (set_sizes[offset:] + set_sizes[:-offset] - n_shared)
        similarity[league_codes[offset:] == league_codes[:-offset]] = -1
        for start, other_start in ((0, offset), (offset, 0)):
            improved = np.flatnonzero(
                similarity > best_score[start:][: len(similarity)]
            )
            best_score[start + improved], best_index[start + improved] = (
                similarity[improved],
                other_start + improved,
            )
    matched_rows = np.flatnonzero(query_mask & (best_score >= min_similarity))
    return pa.table(
        {
            **{key: drafts[key].take(matched_rows) for key in TEAM_KEY},
            **{
                f"other_{key}": drafts[key].take(best_index[matched_rows])
                for key in TEAM_KEY
            },
            "similarity": best_score[matched_rows],
        }
    )


def _encode_bitsets(sets: pa.ListArray) -> np.ndarray:
    """Encode each set as a column of 64-bit words, with one bit per distinct value in `sets`."""
    values = sets.flatten().dictionary_encode()
    word, bit = np.divmod(values.indices.to_numpy().astype(np.uint64), np.uint64(64))
    words = np.zeros((len(values.dictionary) // 64 + 1, len(sets)), np.uint64)
    np.bitwise_or.at(
        words, (word, pc.list_parent_indices(sets).to_numpy()), np.uint64(1) << bit
    )
    return words
