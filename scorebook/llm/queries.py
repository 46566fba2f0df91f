"""Jobs that run each operator with its production parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.conversations import format_conversations, link_replies
from scorebook.llm.decontamination import find_contamination
from scorebook.llm.exact_dedup import find_exact_duplicates
from scorebook.llm.language_id import identify_languages, train_language_model
from scorebook.llm.licenses import scan_licenses
from scorebook.llm.masked_lm import score_documents, train_masked_model
from scorebook.llm.mixing import assign_cyclic_weights, mix_sources
from scorebook.llm.packing import pack_documents
from scorebook.llm.positional_index import PositionalIndex
from scorebook.llm.prefix_trie import build_prefix_trie
from scorebook.llm.quality import evaluate_quality
from scorebook.llm.simhash import find_near_duplicates
from scorebook.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from scorebook.llm.token_store import read_token_store, write_token_store
from scorebook.llm.tokens import tokenizer_file
from scorebook.sources.folders import materialize, resolve_output_folder

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `conversations` table: `conv_id`, `turn`, `role`, `text` and any other columns."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back their locations and checksums."""
    store_path = resolve_output_folder(spark, out_dir, "token_store").path
    docs = read_documents(spark, data_dir)
    write_token_store(docs, store_path, tokenizer_file(STORE_TOKENIZER), STORE_END_ID)
    return read_token_store(spark, store_path).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("text_hash")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are linked when their hashes are within a Hamming distance of three.
    """
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and flagging the rest as `held_out`."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predicted = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document, or each piece of a long one."""
    docs = read_documents(spark, data_dir)
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS).select(
        PIECE_COLUMNS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license statements in each document."""
    return scan_licenses(read_documents(spark, data_dir)).drop("spans", "text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words to sample from each document, with source weights cycling 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop(
        "text_hash"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reply chain with a chat template, removing quotes traced to their source."""
    return format_conversations(link_replies(read_messages(spark, data_dir)))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's two tokenizations and score the links by corpus frequency."""
    pair = TokenizerPair(*map(tokenizer_file, ALIGNED_TOKENIZERS))
    aligned = align_tokens(read_documents(spark, data_dir), pair)
    digest = F.expr("if(n_groups = 0, '', sha2(groups, 256))")
    aligned = materialize(
        aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments"
    )
    return score_links(aligned, count_links(aligned, pair), pair).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the `benchmark` table and the items it matches."""
    index = PositionalIndex.build(read_documents(spark, data_dir))
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(index, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the savings from computing it only once."""
    return build_prefix_trie(read_messages(spark, data_dir)).with_end_digests()
