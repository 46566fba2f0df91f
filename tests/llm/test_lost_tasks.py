"""Results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from scorebook.llm import queries, token_store
from scorebook.llm.decontamination import find_contamination
from scorebook.llm.exact_dedup import find_exact_duplicates
from scorebook.llm.packing import pack_documents
from scorebook.llm.positional_index import PositionalIndex
from scorebook.llm.prefix_trie import build_prefix_trie
from scorebook.llm.simhash import find_near_duplicates
from scorebook.llm.token_alignment import TokenizerPair, align_tokens, count_links
from scorebook.llm.tokens import tokenizer_file
from tests.llm.corpus import generate_prose, tokenize_full_texts
from tests.support import as_dicts, assert_same_rows

TEXTS = [generate_prose(number % 30, 40 + number % 30) for number in range(45)]


def packed(docs):
    tokenizer = tokenizer_file(queries.PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer, queries.PACKING_END_ID, 512).drop("ids")


def link_counts(docs):
    pair = TokenizerPair(*map(tokenizer_file, queries.ALIGNED_TOKENIZERS))
    return count_links(align_tokens(docs, pair), pair)


def benchmark_hits(docs):
    items = docs.sparkSession.createDataFrame(
        enumerate(TEXTS[:3]), "item_id int, text string"
    )
    return find_contamination(PositionalIndex.build(docs), items)


def trie_nodes(docs):
    turns = docs.selectExpr(
        "doc_id DIV 3 AS conv_id", "doc_id AS turn", "lang AS role", "text"
    )
    return build_prefix_trie(turns).nodes


@pytest.mark.parametrize(
    "operator",
    [
        find_exact_duplicates,
        find_near_duplicates,
        packed,
        link_counts,
        benchmark_hits,
        trie_nodes,
    ],
)
def test_retried_read_tasks_do_not_change_results(documents, operator):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made up for the test")

    docs = documents(enumerate(TEXTS))
    retried = operator(docs.mapInArrow(fail_first_attempt, docs.schema.toNullable()))
    assert_same_rows(retried, operator(docs))


def test_shards_of_failed_attempts_are_not_read(
    spark, documents, tmp_path, monkeypatch
):
    write_shard = token_store._write_shard

    def fail_first_attempt(*args):
        shard = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")
        return shard

    monkeypatch.setattr(token_store, "_write_shard", fail_first_attempt)
    docs = documents(enumerate(TEXTS))
    tokenizer = tokenizer_file(queries.STORE_TOKENIZER)
    manifest = token_store.write_token_store(
        docs, str(tmp_path), tokenizer, 2, shard_tokens=2000
    )

    assert len(list(tmp_path.glob("shards/*.ids"))) > manifest.count()
    stored = as_dicts(token_store.read_token_store(spark, str(tmp_path)))
    sorted_rows = sorted(stored, key=lambda row: row["start"])
    assert [row["ids"] for row in sorted_rows] == tokenize_full_texts(
        tokenizer, TEXTS, 2
    )
