"""SimHash fingerprints and near-duplicate groups match a brute-force, all-pairs reference."""

import random
import re
import string

import pyarrow as pa
import pytest
from xxhash import xxh64

from scorebook.llm import queries
from scorebook.llm.gray_index import find_spanning_edges
from scorebook.llm.simhash import find_near_duplicates, fingerprint
from scorebook.sources.folders import Scratch
from tests.llm.corpus import make_edge_case_rows, generate_prose
from tests.support import as_dicts, as_tuples, assert_same_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64(shingle.encode(), seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(values, edges):
    """Map each value to the set of values in its connected component."""
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(values, max_distance):
    return [
        (a, b) for a in values for b in values if (a ^ b).bit_count() <= max_distance
    ]


def expected_rows(rows):
    hashed = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in hashed}
    components = find_connected_components(values, find_hamming_pairs(values, 3))
    for doc_id, value in hashed:
        members = [other_id for other_id, other in hashed if other in components[value]]
        yield {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": min(
                (member for member in members if member is not None), default=None
            ),
            "component_size": len(members),
        }


def test_fingerprint_handles_short_texts_tied_bits_and_long_texts():
    for text in ["", "One", "one TWO", "a b c d", "É\u00a0x\x1cy", "so " * 70_000]:
        assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, page_size, fanout", [(3, 5000, 32), (3, 23, 6), (6, 200, 8), (0, 9, 32)]
)
def test_index_preserves_connected_components(spark, distance, page_size, fanout):
    rng = random.Random(distance)
    values = {0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))}
    values |= {0xABCD << 48 | low_bits for low_bits in range(200)}
    while len(values) < 1200:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        values.add(rng.choice(list(values)) ^ flip_mask)
    table = pa.table({"fingerprint": pa.array(values, pa.uint64()).view(pa.int64())})
    with Scratch("test") as scratch:
        edges_df = find_spanning_edges(
            spark.createDataFrame(table), distance, scratch, page_size, fanout
        )
        edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_hamming_pairs(values, distance)
    )


def test_dense_component_produces_few_edges(spark):
    dense = spark.range(2048).toDF("fingerprint")
    with Scratch("test") as scratch:
        assert find_spanning_edges(dense, 3, scratch).count() < 10 * 2048


def test_job_matches_brute_force(spark, usual_dir, usual_docs):
    expected = expected_rows(as_tuples(usual_docs, "doc_id", "text"))
    assert_same_rows(
        queries.near_duplicate_groups(spark, usual_dir).drop("kept"), expected
    )


def test_near_duplicates_are_grouped_transitively(documents):
    words = generate_prose(1, 5000).split()
    rows = [(i, " ".join(words[i:])) for i in range(0, 600, 5)] + [
        (-1, generate_prose(2))
    ]
    assert (
        fingerprint(rows[0][1].encode()) ^ fingerprint(rows[-2][1].encode())
    ).bit_count() > 3
    actual = find_near_duplicates(documents(rows)).where("kept")
    assert as_tuples(actual, "doc_id", "component_size") == [(-1, 1), (0, 120)]


def test_edge_case_rows_keep_one_row_per_component(odd_docs):
    actual = as_dicts(find_near_duplicates(odd_docs).drop("text_hash"))
    representatives = [row for row in actual if row.pop("kept")]
    assert_same_rows(actual, expected_rows(make_edge_case_rows()))
    assert all(row["doc_id"] == row["component_id"] for row in representatives)
    assert sum(row["component_size"] for row in representatives) == len(actual)


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
