"""Token IDs round-trip through the store, and its index size is near-optimal."""

import math
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from scorebook.llm import elias_fano, queries
from scorebook.llm.token_store import Shard, read_token_store, write_token_store
from scorebook.llm.tokens import DocumentEncoder, tokenizer_file
from tests.llm.corpus import make_edge_case_rows, tokenize_full_texts
from tests.support import as_dicts, as_tuples, assert_same_rows


@pytest.fixture
def tokenizer():
    return tokenizer_file(queries.STORE_TOKENIZER)


def encode_texts(encoder, *texts):
    return [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]


@settings(deadline=None)
@given(st.integers(0, 900), st.integers(0, 64), st.data())
def test_elias_fano_selects_any_range(count, bits, data):
    values = np.sort(
        np.random.default_rng(count).integers(0, 1 << bits, count, np.uint64)
    )
    start = data.draw(st.integers(0, count))
    stop = data.draw(st.integers(start, count))
    sequence = elias_fano.EliasFano(b"abc" + elias_fano.encode(values), 3)
    assert len(sequence) == count
    assert sequence.select(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_bits_per_offset_are_near_log2_mean_length_plus_two():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert 8 * len(elias_fano.encode(offsets)) / len(offsets) < math.log2(1000) + 2.2


def test_elias_fano_rejects_unsorted_input_and_out_of_range_select():
    with pytest.raises(ValueError):
        elias_fano.encode([2, 1])
    with pytest.raises(IndexError):
        elias_fano.EliasFano(elias_fano.encode([1])).select(0, 2)


@pytest.mark.parametrize("name", [queries.STORE_TOKENIZER, queries.PACKING_TOKENIZER])
def test_cached_fragments_match_full_text_tokenization(name):
    path = tokenizer_file(name)
    encoder = DocumentEncoder(path, 2)
    reference = Tokenizer.from_file(path)
    fragments = [
        *" \n\t\r.,'!_s1éİΣß×\u0301\x1c\x85\xa0\u3000東🙂",
        " ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]

    @settings(max_examples=1500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join) | st.text(), max_size=4
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]
        assert encode_texts(encoder, *texts) == expected

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr("scorebook.llm.tokens._REMEMBERED_BYTES", 2000)
    encoder = DocumentEncoder(tokenizer, 2)
    texts = [row[1] for row in make_edge_case_rows()[:5]]
    assert [encode_texts(encoder, text)[0] for text in texts] == tokenize_full_texts(
        tokenizer, texts, 2
    )


def test_tokenizer_with_prepend_normalizer_encodes_full_texts(tmp_path):
    prefix_tokenizer = Tokenizer(models.BPE({"^": 0, "a": 1, " ": 70_000}, []))
    prefix_tokenizer.normalizer = normalizers.Prepend("^")
    (tmp_path / "marking.json").write_text(prefix_tokenizer.to_str())
    encoder = DocumentEncoder(str(tmp_path / "marking.json"), 9)
    assert encode_texts(encoder, "a a") == [[0, 1, 70_000, 1, 9]]


@pytest.mark.parametrize("shard_tokens, end_id", [(1 << 27, 2), (700, 70_000)])
def test_edge_case_rows_round_trip(
    spark, odd_docs, tokenizer, tmp_path, configure, shard_tokens, end_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", str(shard_tokens > 700))
    write_token_store(odd_docs, str(tmp_path), tokenizer, end_id, shard_tokens)
    actual = sorted(
        as_dicts(read_token_store(spark, str(tmp_path))), key=lambda row: row["start"]
    )

    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    expected = zip(doc_ids, tokenize_full_texts(tokenizer, texts, end_id))
    assert_same_rows(
        [{"doc_id": row["doc_id"], "ids": row["ids"]} for row in actual],
        [{"doc_id": doc_id, "ids": ids} for doc_id, ids in expected],
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    starts = accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    assert [row["start"] for row in actual] == list(starts)


def test_manifest_shards_concatenate_to_flat_token_array(
    documents, tokenizer, tmp_path
):
    rows = make_edge_case_rows()[:20]
    manifest = write_token_store(
        documents(rows[::-1]), str(tmp_path), tokenizer, 2, 2000
    )
    names = [name for _, name in as_tuples(manifest, "start", "shard")]
    expected = tokenize_full_texts(tokenizer, [row[1] for row in rows], 2)
    shards = [np.fromfile(tmp_path / "shards" / f"{name}.ids", "<u2") for name in names]
    assert len(shards) > 2 and np.concatenate(shards).tolist() == sum(expected, [])
    assert Shard((tmp_path / "shards").as_uri(), names[0])[1].tolist() == expected[1]
    with pytest.raises(FileExistsError):
        write_token_store(documents(rows), str(tmp_path), tokenizer, 2)


def test_empty_input_writes_empty_store(spark, no_docs, tokenizer, tmp_path):
    assert write_token_store(no_docs, str(tmp_path), tokenizer, 2).isEmpty()
    assert read_token_store(spark, str(tmp_path)).isEmpty()


def test_job_lists_every_document(spark, usual_dir, usual_docs, tokenizer):
    doc_ids, texts = zip(*as_tuples(usual_docs, "doc_id", "text"))
    encoded = tokenize_full_texts(tokenizer, texts, 2)
    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in encoded)
    expected = zip(
        doc_ids, accumulate(map(len, encoded), initial=0), map(len, encoded), checksums
    )
    actual = queries.stored_token_ids(spark, usual_dir)
    assert as_tuples(actual, "doc_id", "start", "n_tokens", "ids_crc32") == list(
        expected
    )
