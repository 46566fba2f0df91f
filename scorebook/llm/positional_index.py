"""Positional inverted index and phrase search, implemented in Spark SQL.

The index is partitioned by document: each task sorts its own postings by term and writes them as
one Parquet segment, so building it requires no shuffle. A term's postings are stored together and
form its posting list.

A search generates a small set of candidate positions from each phrase's rarest term, then
intersects them with the posting list of the second rarest, shifted by the distance between the two.
Postings for all other terms are then only needed for the remaining candidate documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.texts import ascii_lower, text_hash, sanitized_text
from scorebook.operators.rows import fits_broadcast, lookup_join
from scorebook.sources.folders import Location, Scratch, materialize, write_and_read

# Runs of ASCII digits, lowercase ASCII letters and any non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Follows the last word, and its posting holds the document metadata. Real words are never empty.
_END_SENTINEL = ""
# Number of 64-bit cells in the bitmap used to prefilter postings by document or term.
_BITMAP_CELLS = 1 << 19


def terms() -> Column:
    """Split the `text` column into words, lowercasing A-Z. Null text yields an empty array."""
    return F.regexp_extract_all(ascii_lower(sanitized_text()), F.lit(_TERM_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """The stored postings of a corpus. Each corpus row is a document with a numeric id, `doc`."""

    stored: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> "PositionalIndex":
        """Index every word of `text` into a new `folder`, or application-scoped storage if None."""
        words = F.posexplode(F.concat(terms(), F.array(F.lit(_END_SENTINEL)))).alias(
            "position", "term"
        )
        numbered = docs.select(
            F.monotonically_increasing_id().alias("doc"), "doc_id", text_hash(), "text"
        )
        postings = numbered.select("doc", "doc_id", "text_hash", words).withColumns(
            {
                name: F.when(F.col("term") == _END_SENTINEL, F.col(name))
                for name in ("doc_id", "text_hash")
            }
        )
        # A single integer key enables radix sort, several times faster than sorting the strings.
        sorted_postings = postings.sortWithinPartitions(
            F.hash("term").bitwiseAND((1 << 24) - 1)
        )
        if folder is None:
            return cls(materialize(sorted_postings, "postings"))
        return cls(write_and_read(sorted_postings, Location(docs.sparkSession, folder)))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Load an index that `build` wrote to `folder`."""
        return cls(spark.read.parquet(folder))

    @property
    def postings(self) -> DataFrame:
        """The `term` at each zero-based `position` of each `doc`."""
        return self.stored.select("term", "doc", "position")

    @property
    def documents(self) -> DataFrame:
        """One row per `doc` with its `doc_id`, `text_hash` and `n_words`."""
        sentinels = self.stored.where(F.col("term") == _END_SENTINEL)
        return sentinels.selectExpr(
            "doc", "doc_id", "text_hash", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, each a unique `phrase` id with an array of `terms`.

        Terms must appear in order, with at most `slop` other words between them in total. Returns
        `phrase`, `doc`, `start` (the position of the first term) and `stop` (the exclusive end of
        the shortest match from `start`). A phrase with no terms never matches.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        with Scratch("search") as scratch:
            plans = scratch.hold(self._rarest_first(phrases, scratch))
            candidates = self._starts_by_rarest(plans, slop, scratch)
            candidates = scratch.hold(self._with_second_rarest(candidates, plans, slop))
            matches = self._with_all_terms(
                candidates, plans.select("phrase", "terms"), slop
            )
            return materialize(matches, "matches")

    def _lists_of(
        self, wanted: DataFrame, postings: DataFrame | None = None
    ) -> DataFrame:
        """Inner join the postings to `wanted` on `term`. `wanted` must have one row per term."""
        postings = self.postings if postings is None else postings
        if not (can_broadcast := fits_broadcast(wanted)):
            postings = _prefilter_postings(postings, wanted, "term")
        flagged = wanted.withColumn("wanted", F.lit(True))
        return (
            lookup_join(postings, flagged, "term", "doc", can_broadcast)
            .where("wanted")
            .drop("wanted")
        )

    def _rarest_first(self, phrases: DataFrame, scratch: Scratch) -> DataFrame:
        """Add the `rarest` and `second` rarest terms, dropping phrases with an unindexed term."""
        phrase_terms = phrases.select(
            "phrase", "terms", F.posexplode("terms").alias("offset", "term")
        )
        term_counts = (
            self._lists_of(phrase_terms.select("term").distinct())
            .groupBy("term")
            .count()
        )
        return (
            lookup_join(phrase_terms, scratch.hold(term_counts), "term", "phrase")
            .groupBy("phrase", "terms")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(count, offset, term))) AS ranked"
                )
            )
            .where("ranked[0].count IS NOT NULL")
            .selectExpr(
                "phrase",
                "terms",
                "ranked[0] AS rarest",
                "coalesce(get(ranked, 1), ranked[0]) AS second",
            )
        )

    def _starts_by_rarest(
        self, plans: DataFrame, slop: int, scratch: Scratch
    ) -> DataFrame:
        """Generate candidate start positions for each phrase from its rarest term."""
        anchors = plans.groupBy("rarest.term").agg(
            F.expr("collect_list(struct(phrase, rarest.offset, second)) AS anchored")
        )
        candidates = self._lists_of(scratch.hold(anchors)).select(
            "*", F.inline("anchored")
        )
        return _explode_drifts(candidates, slop).selectExpr(
            "phrase",
            "doc",
            "position - offset - drift AS start",
            "second.offset",
            "second.term",
        )

    def _with_second_rarest(
        self, candidates: DataFrame, plans: DataFrame, slop: int
    ) -> DataFrame:
        postings = self._lists_of(plans.select("second.term").distinct())
        return (
            _intersect_postings(candidates, postings, slop)
            .select("phrase", "doc", "start")
            .distinct()
        )

    def _with_all_terms(
        self, candidates: DataFrame, phrases: DataFrame, slop: int
    ) -> DataFrame:
        expected_terms = lookup_join(candidates, phrases, "phrase", "doc").select(
            *candidates.columns,
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        vocabulary = phrases.select(F.explode("terms").alias("term")).distinct()
        postings = self._lists_of(
            vocabulary, _prefilter_postings(self.postings, candidates, "doc")
        )
        # Greedily matching each term at its earliest valid position leaves most slop for the rest.
        greedy_match = """aggregate(
            sort_array(collect_list(struct(offset, drift))),
            named_struct('matched', 0, 'drift', 0),
            (so_far, found) -> if(
                found.offset = so_far.matched AND found.drift >= so_far.drift,
                named_struct('matched', found.offset + 1, 'drift', found.drift),
                so_far))"""
        return (
            _intersect_postings(expected_terms, postings, slop)
            .groupBy("phrase", "doc", "start", "length")
            .agg(F.expr(greedy_match).alias("walk"))
            .where("walk.matched = length")
            .selectExpr("phrase", "doc", "start", "start + length + walk.drift AS stop")
        )


def _explode_drifts(df: DataFrame, slop: int) -> DataFrame:
    """Emit a row per possible `drift`, the number of extra words before the term at `offset`."""
    max_drift = F.when(F.col("offset") == 0, 0).otherwise(slop)
    return df.withColumn(
        "drift", F.explode(F.sequence(F.lit(0), max_drift)) if slop else F.lit(0)
    )


def _intersect_postings(
    expected_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the rows whose `term` occurs at `start + offset + drift`, with each matching `drift`.

    Each position holds one term, so the join has no hot keys even for common terms or phrases.
    """
    shifted = _explode_drifts(expected_terms, slop).withColumn(
        "position", F.expr("start + offset + drift")
    )
    return shifted.hint("merge").join(postings, ["doc", "position", "term"])


def _prefilter_postings(
    postings: DataFrame, wanted: DataFrame, column: str
) -> DataFrame:
    """Keep the postings whose `column` value may be in `wanted`, without shuffling them.

    The broadcast bitmap has a fixed size, so the false positive rate grows as it fills up.
    """
    key_hash = F.xxhash64(column)
    cell = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_CELLS)).alias("cell")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = wanted.groupBy(cell).agg(F.bit_or(bit).alias("bits"))
    joined = postings.select("*", cell).join(F.broadcast(bitmap), "cell")
    return joined.where(F.col("bits").bitwiseAND(bit) != 0).select(postings.columns)
