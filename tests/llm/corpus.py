"""Small corpora. Every text here, the junk included, is made up for the tests."""

import random
from itertools import product

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from scorebook.definitions import build_sql_definition

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    key row kept size count words score start length offset copies weight rate text_hash label
    fingerprint normal page distance origin ids n_words piece most lang_pred log_prob
    groups links n_a doc term position phrase items spans whole lines lane rank
""".split()

_SYLLABLES = "ka lo mi ren tu sha vel or ni pad es um".split()
_WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences and lines of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1], k=n_words)
    text = ""
    for separator in separators:
        word = rng.choice(_WORDS)
        text += (word.capitalize() if text[-2:-1] in ("", ".") else word) + separator
    return text.rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and huge texts, ties, duplicates and extreme IDs."""
    rows = [
        (doc_id, generate_prose(doc_id), "en", f"s{doc_id % 2}")
        for doc_id in range(10, 30)
    ]
    return rows + [
        (1, None, "en", "s0"),
        (2, "", None, "s0"),
        (3, " \t\r\n\x0b\x0c", "de", None),
        (4, generate_prose(4, 60_000), "de", "s1"),
        (5, "one", None, None),
        (
            6,
            "İZMİR. \u212a\u00a0 naïve e\u0301, 東京 🙂\x1c\x00 <|endoftext|>  it's",
            "de",
            "é",
        ),
        (7, "x" * 5000, "en", ""),
        (8, generate_prose(10), "en", "s1"),
        rows[1],
        rows[1],
        (12, generate_prose(99), "de", "s0"),
        (None, generate_prose(98), "en", "s0"),
        (None, generate_prose(13), "en", "s1"),
        (-(2**63), generate_prose(97), None, "s0"),
        (2**63 - 1, generate_prose(96), "de", None),
    ]


def tokenize_full_texts(tokenizer_path: str, texts, eos_id: int) -> list[list[int]]:
    """Tokenize each text without chunking and append `eos_id` to its token IDs."""
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [eos_id] for encoding in encodings]


def run_reference_sql(name: str, docs, **extra_tables) -> pa.Table:
    """Run the reference SQL query `name` in DuckDB against `docs` and `extra_tables`."""
    with duckdb.connect() as conn:
        for table_name, df in {
            "documents": docs.select("doc_id", "text"),
            **extra_tables,
        }.items():
            conn.register(table_name, df.toArrow())
        return pa.table(conn.sql(build_sql_definition(name)))
