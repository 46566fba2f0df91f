"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, mixing, packing.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last return unmodified rows of `docs`, including any extra columns. See each
stage's operator for how it handles nulls, duplicate rows and unusual text. Empty input produces
empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import queries
from scorebook.llm.decisions import replicate_by_decisions
from scorebook.llm.exact_dedup import find_exact_duplicates
from scorebook.llm.mixing import assign_cyclic_weights, mix_sources
from scorebook.llm.packing import pack_documents
from scorebook.llm.quality import evaluate_quality
from scorebook.llm.simhash import find_near_duplicates
from scorebook.llm.tokens import tokenizer_file
from scorebook.sources.folders import Scratch, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or outliers in their language and source."""
    return replicate_by_decisions(docs, evaluate_quality(docs), F.col("kept"))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return replicate_by_decisions(docs, find_exact_duplicates(docs), F.col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    clusters = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return replicate_by_decisions(docs, clusters, F.col("kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to each source's target word share. Copies keep their id."""
    mix_decisions = mix_sources(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return replicate_by_decisions(docs, mix_decisions, F.col("copies"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including copies. Return each piece's position and `ids`."""
    tokenizer = tokenizer_file(queries.PACKING_TOKENIZER)
    packed = pack_documents(
        docs, tokenizer, queries.PACKING_END_ID, queries.SEQUENCE_TOKENS
    )
    return packed.select(*queries.PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor
    requires recomputing at most one pipeline stage.
    """
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    with Scratch("corpus") as scratch:
        docs = scratch.hold(
            first_stage(spark, queries.read_documents(spark, sf_dir), sf_dir)
        )
        for stage in middle_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "corpus")
