"""Document scoring by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context, and the log
probabilities are summed. The network has an input and an output for each of the most frequent
tokens. All other tokens are hashed into classes by suffix, a strong signal of language and word
form. A class is predicted from context like a token, and its probability is divided among its
tokens by corpus frequency. Every token thus has its own probability at any vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.texts import (
    bytes_to_texts,
    map_texts,
    slice_batches,
    texts_to_bytes,
    sanitized_text,
)
from scorebook.llm.window_network import Adam, NetworkShape, WindowNetwork
from scorebook.operators.batches import fold_groups
from scorebook.operators.rows import lookup_join
from scorebook.session import share
from scorebook.sources.folders import materialize, create_scratch_folder

_SPACE, _WORD, _MARK = range(3)
_BYTE_KINDS = np.array(
    [
        _SPACE if b <= 32 else _WORD if b > 127 or chr(b).isalnum() else _MARK
        for b in range(256)
    ],
    np.uint8,
)
_SUFFIX_BYTES = 3
_TEXT_BYTES_PER_BATCH = 3 << 20
_MAX_COMMON_TOKEN_LENGTH = 64
_WINDOWS_PER_BATCH = 16384
_WINDOWS_PER_FILE = 1 << 20
_PARAMETER_BLOCKS = 64
# The multipliers of the SplitMix64 generator.
_SPLITMIX64_CONSTANTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words and punctuation runs of all texts, and each token's text index."""
    data, offsets = texts_to_bytes(pc.utf8_lower(texts))
    kinds = _BYTE_KINDS.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = bytes_to_texts(data, boundaries)
    is_token = kinds[boundaries[:-1]] != _SPACE
    tokens_per_text = np.diff(np.searchsorted(boundaries[:-1][is_token], offsets))
    return runs.filter(is_token), np.repeat(
        np.arange(len(texts), dtype=np.int32), tokens_per_text
    )


def _encode_suffixes(tokens: pa.Array) -> np.ndarray:
    """Encode the trailing bytes of each token as a big-endian integer."""
    data, offsets = texts_to_bytes(tokens)
    positions = offsets[1:, None] - 1 - np.arange(_SUFFIX_BYTES)
    suffix_bytes = data.take(positions, mode="clip") * (positions >= offsets[:-1, None])
    return suffix_bytes @ 256 ** np.arange(_SUFFIX_BYTES)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup arrays with one entry per `common` token, then one fallback entry per suffix class."""

    common: pa.Array
    network_ids: np.ndarray
    log_shares: np.ndarray

    def look_up(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index into the lookup arrays."""
        indices = np.array(pc.index_in(tokens, self.common).fill_null(-1))
        classes = _encode_suffixes(tokens.filter(indices < 0)) % (
            len(self.network_ids) - len(self.common)
        )
        indices[indices < 0] = len(self.common) + classes
        return indices


@dataclass(frozen=True)
class MaskedModel:
    """A trained `network`, its broadcast `vocabulary` and a DataFrame of all token `counts`."""

    network: WindowNetwork
    vocabulary: Broadcast
    counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    max_network_tokens: int = 6144,
    n_suffix_classes: int = 2039,
    max_common_tokens: int = 1 << 18,
    mask_rate: float = 0.15,
    steps: int = 24,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> MaskedModel:
    """Count all tokens in the `text` column and train the network on the full corpus.

    In each document, a `mask_rate` fraction of the tokens is masked, and each masked token is
    assigned to one of `steps` batches. Both choices depend only on the text and `seed`. Each step
    sums its batch's gradient across all tasks, so the model is independent of input partitioning
    up to floating-point rounding.

    The network models the `max_network_tokens` most frequent tokens directly and groups the rest
    into `n_suffix_classes` classes (ideally a prime number). Counts are broadcast for at most
    `max_common_tokens` tokens of up to 64 bytes; the remaining counts are joined when scoring.

    Null texts are treated as empty, duplicate rows are counted each time and other columns are
    ignored. If the corpus has no tokens, all classes are equally likely.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitized_text())
    batch_counts = texts.mapInArrow(_count_tokens, "token string, count bigint")
    counts = materialize(
        batch_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )
    vocabulary, unit_counts = _build_vocabulary(
        counts, max_network_tokens, n_suffix_classes, max_common_tokens
    )
    vocabulary = share(spark, vocabulary)
    optimizer = Adam(WindowNetwork.from_counts(shape, unit_counts, seed))

    assign_windows = partial(
        _assign_windows_to_steps,
        vocabulary,
        shape.radius,
        len(unit_counts),
        mask_rate,
        steps,
    )
    seeded_texts = texts.withColumn("seed", F.xxhash64(F.lit(seed), "text"))
    n_files = int(mask_rate * unit_counts.sum()) // (steps * _WINDOWS_PER_FILE)
    step_windows = seeded_texts.mapInArrow(
        assign_windows, "step bigint, windows binary"
    )
    folder = create_scratch_folder(spark, "batches")
    try:
        writer = step_windows.repartition(
            max(n_files, spark.sparkContext.defaultParallelism)
        ).write
        writer.partitionBy("step").parquet(folder.path)
        for step in range(steps):
            if (partition := folder / f"step={step}").exists():
                windows = spark.read.schema("windows binary").parquet(partition.path)
                step_size = learning_rate * min(1, 2 * (1 - step / steps))
                optimizer.step(
                    _aggregate_gradients(windows, optimizer.network), step_size
                )
    finally:
        folder.remove()
    return MaskedModel(optimizer.network, vocabulary, counts)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _TEXT_BYTES_PER_BATCH):
        tokens, counts = pc.value_counts(split_tokens(batch["text"])[0]).flatten()
        yield pa.record_batch({"token": tokens.cast(pa.string()), "count": counts})


def _build_vocabulary(
    counts: DataFrame, max_network_tokens: int, n_classes: int, max_common_tokens: int
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and the corpus count for each of the network's output units."""
    short_tokens = counts.where(F.octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    # Find the count threshold first so that each partition need not send its own top tokens.
    histogram = short_tokens.groupBy("count").agg(F.count("*").alias("tokens"))
    histogram = (
        histogram.orderBy(F.desc("count")).limit(max_common_tokens + 1).toArrow()
    )
    excluded = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"]) > max_common_tokens
    ]
    common = short_tokens.where(F.col("count") > int(excluded.max(initial=0))).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])

    tokens = common["token"].cast(pa.large_string()).combine_chunks()
    frequencies = common["count"].to_numpy()
    top_k = min(max_network_tokens, len(tokens))
    classes = _encode_suffixes(tokens) % n_classes

    suffix = F.expr(
        f"bigint(conv(hex(substring(binary(token), -{_SUFFIX_BYTES})), 16, 10))"
    )
    # Add one to each class to account for tokens not seen in training.
    class_counts = 1 - np.bincount(classes[:top_k], frequencies[:top_k], n_classes)
    for class_id, count in (
        counts.groupBy(suffix % n_classes).agg(F.sum("count")).collect()
    ):
        class_counts[class_id] += count

    unit_counts = np.append(frequencies[:top_k], class_counts)
    units = np.append(
        np.arange(top_k), top_k + np.append(classes[top_k:], np.arange(n_classes))
    )
    log_shares = np.log(np.append(frequencies, np.ones(n_classes)) / unit_counts[units])
    frequency_order = np.argsort(-unit_counts, kind="stable")
    network_ids = np.argsort(frequency_order)[units].astype(np.int32)
    return Vocabulary(tokens, network_ids, log_shares), unit_counts[frequency_order]


def _pad_texts(
    token_ids: np.ndarray, text_ids: np.ndarray, n_texts: int, radius: int, edge: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad with the `edge` id so no window spans two texts. Return the ids and token positions."""
    ids = np.full(len(token_ids) + radius * (n_texts + 1), edge, np.int32)
    positions = np.arange(len(token_ids)) + radius * (text_ids + 1)
    ids[positions] = token_ids
    return ids, positions


def _assign_windows_to_steps(
    vocabulary: Broadcast,
    radius: int,
    edge: int,
    mask_rate: float,
    steps: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the token id `windows` around masked tokens, grouped by training `step`."""
    for batch in slice_batches(batches, _TEXT_BYTES_PER_BATCH):
        tokens, text_ids = split_tokens(batch["text"])
        token_ids = vocabulary.value.network_ids[vocabulary.value.look_up(tokens)]
        ids, positions = _pad_texts(token_ids, text_ids, len(batch), radius, edge)
        starts = np.searchsorted(text_ids, np.arange(len(batch)))
        draws = _hash_to_uniform(
            (batch["seed"].to_numpy() - starts)[text_ids] + np.arange(len(tokens))
        )
        masked = np.flatnonzero(draws < mask_rate)
        step_ids = (draws[masked] / mask_rate * steps).astype(int)
        windows = ids[positions[masked, None] + np.arange(-radius, radius + 1)]
        windows = windows.astype(np.min_scalar_type(edge))
        for step in np.unique(step_ids):
            yield pa.record_batch(
                {"step": [step], "windows": [windows[step_ids == step].tobytes()]}
            )


def _hash_to_uniform(counters: np.ndarray) -> np.ndarray:
    """Deterministically hash each 64-bit counter to a uniform value in [0, 1)."""
    state = counters.view(np.uint64)
    for multiplier in _SPLITMIX64_CONSTANTS:
        state *= multiplier
        state ^= state >> 31
    return (state >> 11) / float(1 << 53)


def _aggregate_gradients(windows: DataFrame, network: WindowNetwork) -> np.ndarray:
    """Sum gradients within each partition, then reduce the partial sums by parameter block."""
    width = 2 * network.shape.radius + 1
    id_type = np.min_scalar_type(network.n_tokens)

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(network.parameters))
        for batch in batches:
            ids = texts_to_bytes(batch["windows"])[0].view(id_type).astype(np.int32)
            centres = np.arange(width // 2, len(ids), width)
            for start in range(0, len(centres), _WINDOWS_PER_BATCH):
                gradient = np.zeros_like(network.parameters)
                network.log_probabilities(
                    ids, centres[start : start + _WINDOWS_PER_BATCH], gradient
                )
                total += gradient
        blocks = np.array_split(total.astype(np.float32), _PARAMETER_BLOCKS)
        yield pa.record_batch(
            {"block": range(len(blocks)), "sum": [b.tobytes() for b in blocks]}
        )

    partial_sums = windows.mapInArrow(compute_gradients, "block bigint, sum binary")
    sums = fold_groups(
        partial_sums.repartition("block"), "block", _sum_gradient_blocks, "sum binary"
    ).collect()
    return np.frombuffer(
        b"".join(block for _, block in sorted(sums)), np.float32
    ).astype(float)


def _sum_gradient_blocks(batches: Iterator[pa.RecordBatch]) -> dict:
    partial_sums = (block for batch in batches for block in batch["sum"].to_pylist())
    total = sum(
        np.frombuffer(block, np.float32).astype(float) for block in partial_sums
    )
    return {"sum": [total.astype(np.float32).tobytes()]}


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score each row's `text` and return `doc_id`, `n_tokens`, `log_prob` and `pseudo_perplexity`.

    `log_prob` sums the natural log probability of each token given its context, over the full text.
    Unseen tokens get a count of 1. A null or blank text has no tokens, `log_prob` 0 and a null
    perplexity. `doc_id` is passed through, so it may be null or duplicated; identical texts get the
    same score. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    network = share(docs.sparkSession, model.network)
    scored = map_texts(
        docs.select("doc_id", "text"),
        lambda texts: _score_texts(texts, vocabulary.value, network.value),
        "n_tokens bigint, log_prob double, rare array<string>",
        max_bytes=_TEXT_BYTES_PER_BATCH,
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    # Rare tokens were scored with a count of 1, so correct for their actual counts. Only those too
    # long for the common vocabulary can be frequent, and therefore hot keys in the join.
    rare = scored.select("row", F.explode("rare").alias("token"))
    counts = model.counts
    is_long = F.octet_length("token") > _MAX_COMMON_TOKEN_LENGTH
    corrections = (
        lookup_join(
            rare.where(is_long),
            counts.where(is_long).where("count > 1"),
            "token",
            "row",
        )
        .unionByName(rare.join(counts.where(~is_long).where("count > 1"), "token"))
        .groupBy("row")
        .agg(F.sum(F.ln("count")).alias("correction"))
    )
    return (
        scored.join(corrections, "row", "left")
        .withColumn("log_prob", F.expr("round(log_prob + coalesce(correction, 0), 3)"))
        .withColumn("pseudo_perplexity", F.expr("exp(try_divide(-log_prob, n_tokens))"))
        .select("doc_id", "n_tokens", "log_prob", "pseudo_perplexity")
    )


def _score_texts(
    texts: pa.Array, vocabulary: Vocabulary, network: WindowNetwork
) -> list:
    tokens, text_ids = split_tokens(texts)
    indices = vocabulary.look_up(tokens)
    ids, positions = _pad_texts(
        vocabulary.network_ids[indices],
        text_ids,
        len(texts),
        network.shape.radius,
        network.n_tokens,
    )
    log_probs = vocabulary.log_shares[indices]
    for start in range(0, len(positions), _WINDOWS_PER_BATCH):
        batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
        log_probs[batch_slice] += network.log_probabilities(ids, positions[batch_slice])
    is_rare = indices >= len(vocabulary.common)
    rare_offsets = np.searchsorted(text_ids[is_rare], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return [
        np.bincount(text_ids, minlength=len(texts)),
        np.bincount(text_ids, log_probs, len(texts)),
        pa.ListArray.from_arrays(
            rare_offsets, tokens.filter(is_rare).cast(pa.string())
        ),
    ]
