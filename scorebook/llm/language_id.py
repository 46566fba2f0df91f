"""Language identification in two steps: first the family, then the language within it.

What sets French apart from German is of little use in telling it from Spanish. So one set of linear
support vector machines chooses the family, and each family has machines of its own, one for every
two of its languages, that are trained on those two alone.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.texts import (
    map_texts,
    slice_batches,
    texts_to_bytes,
    text_hash,
    sanitized_text,
)
from scorebook.operators.rows import lookup_join, top_n_per_group
from scorebook.session import share
from scorebook.sources.folders import Scratch

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 12
_GRAM_BYTES = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_BYTE_MAP = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32
)
_BATCH_LIMITS = {"max_bytes": 1 << 18, "max_rows": 128}
_MISCLASSIFICATION_COST = 10.0
_MAX_PASSES = 200
# The model is broadcast, and this many machines take 64 MB.
_MAX_SVMS = 4096
_GRADIENT_TOLERANCE = 0.05
# A text on a machine's margin gets 95% of its confidence.
_MARGIN_SCALE = 3.0


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """One row per text: the root frequencies of its hashed byte 1- to 3-grams, then a constant."""
    padding = " " * (_GRAM_BYTES - 1)
    lower = pc.utf8_lower(texts.cast(pa.string()))
    data, bounds = texts_to_bytes(pc.binary_join_element_wise(padding, lower, ""))
    letters = np.pad(_LETTER_BYTE_MAP[data], (0, len(padding)), constant_values=32)
    row_starts = np.repeat(np.arange(len(texts)) << _FEATURE_BITS, np.diff(bounds))
    counts = np.zeros(len(texts) << _FEATURE_BITS)
    grams = np.zeros(len(data), np.uint32)
    for skip in range(_GRAM_BYTES):
        grams = (grams << 8) | letters[skip : skip + len(data)]
        cells = row_starts + ((grams * _HASH_MULTIPLIER) >> (32 - _FEATURE_BITS))
        counts += np.bincount(cells, minlength=len(counts))
    shares = counts.reshape(len(texts), -1) / (_GRAM_BYTES * np.diff(bounds)[:, None])
    return np.pad(
        np.sqrt(shares, dtype=np.float32), ((0, 0), (0, 1)), constant_values=0.1
    )


def fit_svm(features: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, bool]:
    """The weights of a linear SVM, and whether they have settled.

    They are found by dual coordinate descent (Hsieh et al., 2008). The loss is the hinge, weighted
    so that the rows with sign +1 and with -1 count equally.
    """
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(signs))
    ceilings = _MISCLASSIFICATION_COST * len(signs) / (len(signs) + signs * signs.sum())
    norms = np.einsum("ij,ij->i", features, features)
    shuffler = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        steepest = 0.0
        for row in shuffler.permutation(len(signs)):
            gradient = signs[row] * (features[row] @ weights) - 1
            dual = min(max(duals[row] - gradient / norms[row], 0.0), ceilings[row])
            if dual != duals[row]:
                weights += np.float32((dual - duals[row]) * signs[row]) * features[row]
                duals[row], steepest = dual, max(steepest, abs(gradient))
        if steepest < _GRADIENT_TOLERANCE:
            return weights, True
    return weights, False


@dataclass
class OneVsOneClassifier:
    """A choice between `sides`, each some languages, with a machine for every two of them."""

    sides: list[list[str]]
    machines: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The side that wins the most duels for each row, and the confidence in its hardest one."""
        margins = np.full(
            (len(features), len(self.sides), len(self.sides)), np.inf, np.float32
        )
        for (a, b), weights in self.machines.items():
            margins[:, a, b] = features @ weights
            margins[:, b, a] = -margins[:, a, b]
        confidence = (1 + np.tanh(_MARGIN_SCALE * margins.min(axis=2) / 2)) / 2
        winners = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return winners, confidence[np.arange(len(features)), winners]


@dataclass
class LanguageModel:
    """A contest `between` the `families`, and one `within` each. A machine takes 16 KB."""

    families: list[str]
    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """The language, confidence and family of each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        families = np.full(len(texts), None, object)
        lettered = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
        if self.families and len(lettered):
            features = extract_ngram_features(texts.take(lettered))
            chosen, family_confidence = self.between.decide(features)
            for number in np.unique(chosen):
                contest, members = self.within[number], chosen == number
                winners, confidence = contest.decide(features[members])
                languages[lettered[members]] = [
                    contest.sides[side][0] for side in winners
                ]
                scores[lettered[members]] = family_confidence[members] * confidence
                families[lettered[members]] = self.families[number]
        return [languages, scores.round(4), families]


def train_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_language: int = 1000,
) -> LanguageModel:
    """Learn from `text` and `lang` alone. Rows without a label or a letter are passed over.

    The machines see a sample of at most `texts_per_language` distinct whole texts of a language or
    family, chosen by hash, so repeats and row order do not matter. Each is trained in a task, and
    one that does not settle is named in a warning. There is a machine for every two families, so
    over some ninety of them are refused: group the labels in `families`.
    """
    with Scratch("languages") as scratch:
        sample = scratch.hold(
            _sample_per_language(labelled, texts_per_language, scratch)
        )
        family_of = {
            code: family for family, codes in families.items() for code in codes
        }
        members = defaultdict(list)
        for (language,) in sorted(sample.select("lang").distinct().collect()):
            members[family_of.get(language, language)].append(language)
        within = [
            OneVsOneClassifier([[language] for language in related])
            for related in members.values()
        ]
        model = LanguageModel(
            list(members), OneVsOneClassifier(list(members.values())), within
        )
        _train_svms(sample, [model.between, *within], texts_per_language)
    return model


def _sample_per_language(
    labelled: DataFrame, per_language: int, scratch: Scratch
) -> DataFrame:
    usable = labelled.select("lang", text_hash(), sanitized_text())
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = scratch.hold(
        usable.groupBy("lang").agg(F.expr("approx_count_distinct(text_hash) n"))
    )
    # Only the lowest hashes can make the sample, and the other texts need not be shuffled.
    quantile = F.col("text_hash") / float(1 << 64) + 0.5
    likely = lookup_join(usable, counts, "lang", "text_hash")
    likely = likely.where(quantile * F.col("n") <= 2 * per_language + 30).drop("n")
    return top_n_per_group(likely.distinct(), ["lang"], ["text_hash"], per_language)


def _train_svms(
    sample: DataFrame, contests: Sequence[OneVsOneClassifier], per_side: int
) -> None:
    if (needed := sum(comb(len(contest.sides), 2) for contest in contests)) > _MAX_SVMS:
        raise ValueError(
            f"these labels would need {needed} machines; group them into families"
        )
    entrants = [
        (number, a, b, sign, language, -(-per_side // len(contest.sides[side])))
        for number, contest in enumerate(contests)
        for a, b in combinations(range(len(contest.sides)), 2)
        for side, sign in ((a, 1), (b, -1))
        for language in contest.sides[side]
    ]
    schema = "contest int, a int, b int, sign int, lang string, quota int"
    trained = (
        sample.join(sample.sparkSession.createDataFrame(entrants, schema), "lang")
        .where("place <= quota")
        .groupBy("contest", "a", "b")
        .applyInArrow(
            _train_pairwise_svm,
            "contest int, a int, b int, weights binary, settled boolean",
        )
    )
    for number, a, b, weights, settled in trained.collect():
        contests[number].machines[a, b] = np.frombuffer(weights, np.float32)
        if not settled:
            sides = contests[number].sides
            log.warning(
                "the machine for %s against %s has not settled", sides[a], sides[b]
            )


def _train_pairwise_svm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts turn into features as they arrive, so memory does not grow with their total length."""
    features, entrants = [], []
    for batch in slice_batches(batches, **_BATCH_LIMITS):
        features.append(extract_ngram_features(batch["text"]))
        entrants += batch.drop_columns(["text"]).to_pylist()
    rows = pa.Table.from_pylist(entrants, batch.drop_columns(["text"]).schema)
    order = pc.sort_indices(
        rows, [("text_hash", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    weights, settled = fit_svm(
        np.concatenate(features)[order], rows["sign"].to_numpy()[order]
    )
    duel = (
        rows.select(["contest", "a", "b"])
        .slice(0, 1)
        .append_column("settled", [[settled]])
    )
    yield from duel.append_column("weights", pa.array([weights.tobytes()])).to_batches()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For every row its `doc_id`, and `lang_pred`, `score` and `family` from its whole `text`.

    `score` runs from 0 to 1 and grows with the narrowest margin at each step. A text that is null
    or has no letter is `und` with score 0 and no family, as is every text if the model had nothing
    to learn from. Ties go to the first language by code point. `doc_id` is only passed on, so it
    may be null or repeat. Other columns are ignored, and an empty table gives no rows.
    """
    shared = share(docs.sparkSession, model)
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: shared.value.predict(texts),
        "lang_pred string, score double, family string",
        **_BATCH_LIMITS,
    )
