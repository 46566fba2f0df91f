"""Tests for language identification, including accuracy on held-out documents."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm import queries
from scorebook.llm.language_id import (
    OneVsOneClassifier,
    fit_svm,
    extract_ngram_features,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import make_edge_case_rows, generate_prose
from tests.support import as_dicts, as_tuples

# Synthetic languages with real codes. Related languages differ in one syllable; families share none.
SYLLABLES = {
    "da": "ka lo mi øj",
    "nb": "ka lo mi øy",
    "sv": "ka lo mi ög",
    "ru": "да ле ни ый",
    "uk": "да ле ни ії",
    "unlisted": "zu qi xe wa",
}


def generate_language_text(language, seed, n_words=40):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )
    return " ".join(words)


def test_svm_converges_to_maximum_margin():
    features = np.array(
        [[2, 1], [2, -1], [9, 4], [-2, 1], [-2, -1], [-3, 7]], np.float32
    )
    weights, converged = fit_svm(features, np.array([1, 1, 1, -1, -1, -1]))
    assert converged and weights == pytest.approx([0.5, 0], abs=0.05)


def test_one_vs_one_predictions_match_brute_force_voting():
    rng = np.random.default_rng(0)
    svms = {pair: rng.normal(0, 0.3, 3) for pair in combinations(range(5), 2)}
    features = rng.normal(size=(300, 3))

    def score_class(x, class_id):
        class_svms = (
            (a, weights) for (a, b), weights in svms.items() if class_id in (a, b)
        )
        margins = [
            x @ weights * (1 if a == class_id else -1) for a, weights in class_svms
        ]
        return sum(margin > 0 for margin in margins), min(margins)

    predictions, _ = OneVsOneClassifier([[name] for name in "abcde"], svms).decide(
        features
    )
    assert predictions.tolist() == [
        max(range(5), key=lambda n: score_class(x, n)) for x in features
    ]


def test_logs_non_convergence_and_rejects_oversized_models(
    documents, monkeypatch, caplog
):
    labelled = documents(
        (0, generate_language_text(lang, n), lang, None)
        for lang in ("da", "nb")
        for n in (1, 2)
    )
    monkeypatch.setattr("scorebook.llm.language_id._MAX_PASSES", 1)
    train_language_model(labelled)
    assert "['da'] against ['nb'] has not settled" in caplog.text
    with pytest.raises(ValueError, match="4950 machines"):
        train_language_model(
            documents((n, "word", f"label {n}", None) for n in range(100))
        )


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = ["Ab c", "", "é", "zz top"]
    expected = np.concatenate(
        [extract_ngram_features(pa.array([text])) for text in texts]
    )
    assert (extract_ngram_features(pa.array(["x", *texts]).slice(1)) == expected).all()


def test_distinguishes_languages_within_a_family(documents):
    labelled = documents(
        (0, generate_language_text(lang, n), lang, None)
        for lang in SYLLABLES
        for n in range(90)
    )
    model = train_language_model(labelled, texts_per_language=20)
    assert model.families == ["germanic", "slavic", "unlisted"]
    assert [
        len(classifier.machines) for classifier in (model.between, *model.within)
    ] == [3, 3, 1, 0]

    true_labels = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [
        generate_language_text(lang, 1000 + n) for n, lang in enumerate(true_labels)
    ]
    texts.append(
        f"{generate_language_text('da', 0, 2000)} {generate_language_text('uk', 0, 30_000)}"
    )
    result = as_tuples(
        identify_languages(documents(enumerate(texts)), model), "doc_id", "lang_pred"
    )
    assert [language for _, language in result] == [*true_labels, "uk"]


def test_job_is_accurate_on_held_out_documents(spark, usual_docs, tmp_path):
    # Give held-out rows a sentinel label to detect leakage into training.
    label_expr = "if(crc32(string(doc_id)) % 4 = 2, 'leak', lang) AS lang"
    usual_docs.selectExpr("doc_id", "text", label_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    true_labels = dict(as_tuples(usual_docs, "doc_id", "lang"))
    result = as_dicts(queries.predicted_languages(spark, str(tmp_path)))
    assert len(result) == len(true_labels)
    for row in result:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["lang_pred"] != "leak" and 0 <= row["score"] <= 1
    correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in result
        if row["held_out"]
    ]
    assert np.mean(correct) > 0.98


def test_edge_case_rows_without_letters_are_undetermined(documents):
    docs = documents([*make_edge_case_rows(), (9, "12 + 7 = 19 🙂", "fr", None)])
    result = as_dicts(identify_languages(docs, train_language_model(docs)))
    assert len(result) == len(make_edge_case_rows()) + 1
    undetermined = [row for row in result if row["lang_pred"] not in ("de", "en")]
    expected = [(doc_id, "und", 0) for doc_id in (1, 2, 3, 9)]
    assert as_tuples(undetermined, "doc_id", "lang_pred", "score") == expected


@pytest.mark.parametrize(
    "labels, expected", [([], []), ([None], ["und"]), (["eu", None], ["eu"] * 2)]
)
def test_handles_fewer_than_two_languages(documents, labels, expected):
    docs = documents(
        (n, generate_prose(n), label, None) for n, label in enumerate(labels)
    )
    result = identify_languages(docs, train_language_model(docs))
    assert [row["lang_pred"] for row in as_dicts(result)] == expected
