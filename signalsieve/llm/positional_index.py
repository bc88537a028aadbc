"""A positional inverted index as a Parquet table, built and searched with DataFrame functions."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalsieve.llm import corpus
from signalsieve.operators.joins import join_lookup
from signalsieve.sources.scratch import scratch_folder

# All non-alphanumeric ASCII characters. Java regexes match a list faster than several ranges.
SEPARATORS = "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
# Sentinel term for each document's last posting, whose position equals the document's word count.
END_MARKER = ""
POSTING_SCHEMA = "term string, doc_id bigint, position int"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SEPARATORS}]+"), "")


def _lower_ascii(word: Column) -> Column:
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def extract_terms(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return F.transform(_words(text), _lower_ascii)


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one posting per word occurrence, built once and reused across test sets."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, by_term: bool = True
    ) -> "PositionalIndex":
        """Build the index and write it to a new ``path``, by default in the shared scratch folder.

        Each task indexes its own documents into a segment with postings clustered by term. This
        avoids a shuffle and spreads frequent terms across all segments. If ``by_term`` is false,
        postings stay in text order, which produces larger files but avoids an in-memory sort.
        """
        path = path or scratch_folder(docs.sparkSession, "postings")
        terminated_words = F.array_append(_words(F.col("text")), END_MARKER)
        exploded_words = F.posexplode_outer(terminated_words).alias("position", "word")
        words = corpus.select_texts(docs).select("doc_id", exploded_words)
        postings = words.select(
            _lower_ascii(F.col("word")).alias("term"), "doc_id", "position"
        )
        if by_term:
            postings = postings.sortWithinPartitions(F.hash("term"))
        postings.write.parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(POSTING_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document."""
        end_markers = self.postings.filter(F.col("term") == END_MARKER)
        return end_markers.select(
            "doc_id", F.col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases``, which must have ``terms`` and a unique ``phrase_id``.

        Each occurrence of a phrase's rarest term anchors the expected positions of its other terms.
        The phrase matches if every term is within ``slop`` of its expected position, and matches
        exactly if none is shifted. The posting lists of the two rarest terms are intersected first;
        the other lists are read only for the few remaining candidate documents.

        Returns ``phrase_id``, ``doc_id``, ``positions`` (zero-based positions of the matched words,
        in term order) and ``exact``.
        """
        terms = self._by_rarity(phrases)
        candidates = corpus.stored(self._rarest_two(terms, slop), "candidates")
        candidate_docs = corpus.broadcast_if_small(
            candidates.select("doc_id").distinct()
        )
        postings = self._lists(terms).join(candidate_docs, "doc_id", "left_semi")
        expected = join_lookup(candidates, terms, ["phrase_id"], "doc_id")
        term_matches = _explode_nearby_positions(
            expected, F.col("start") + F.col("offset"), slop
        ).join(postings, ["doc_id", "position", "term"])
        match_keys = ["phrase_id", "doc_id", "start", "length"]
        closest_shift = F.min_by(
            "shift", 2 * F.abs("shift") + (F.col("shift") > 0).cast("int")
        )
        closest_matches = term_matches.groupBy(*match_keys, "offset").agg(
            closest_shift.alias("shift")
        )
        words = F.sort_array(F.collect_list(F.struct("offset", "shift"))).alias("words")
        phrase_matches = (
            closest_matches.groupBy(*match_keys)
            .agg(words)
            .filter(F.size("words") == F.col("length"))
        )
        return phrase_matches.select(
            "phrase_id",
            "doc_id",
            F.transform("words", lambda w: F.col("start") + w.offset + w.shift).alias(
                "positions"
            ),
            F.forall("words", lambda w: w.shift == 0).alias("exact"),
        )

    def _lists(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the given terms."""
        vocabulary = terms.select("term").distinct()
        return join_lookup(self.postings, vocabulary, ["term"], "doc_id", "left_semi")

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its ``offset`` and ``rarity`` rank.

        Phrases with a term missing from the index cannot match and are dropped.
        """
        terms = phrases.select(
            "phrase_id",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        term_counts = corpus.stored(
            self._lists(terms).groupBy("term").count(), "term-counts"
        )
        phrase_window = Window.partitionBy("phrase_id")
        ranked = join_lookup(terms, term_counts, ["term"], "phrase_id").select(
            *terms.columns,
            F.row_number()
            .over(phrase_window.orderBy("count", "offset"))
            .alias("rarity"),
            F.count("*").over(phrase_window).alias("known"),
        )
        return corpus.stored(
            ranked.filter("known = length").drop("known"), "test-terms"
        )

    def _rarest_two(self, terms: DataFrame, slop: int) -> DataFrame:
        """Return ``phrase_id``, ``doc_id`` and ``start`` where a phrase's two rarest terms match.

        Overlapping phrases usually share this term pair, so each distinct pair is looked up once.
        """
        rarest = terms.filter("rarity = 1")
        rarest = rarest.selectExpr("phrase_id", "term AS rarest", "offset AS lead")
        second_rarest = terms.filter("rarity = least(2, length)")
        pair_keys = ["rarest", "term", "gap"]
        pairs = rarest.join(second_rarest, "phrase_id").withColumn(
            "gap", F.col("offset") - F.col("lead")
        )
        pairs = corpus.stored(
            pairs.select("phrase_id", "lead", *pair_keys), "term-pairs"
        )

        anchors = self.postings.selectExpr(
            "term AS rarest", "doc_id", "position AS anchor"
        )
        expected = join_lookup(
            anchors, pairs.select(*pair_keys).distinct(), ["rarest"], "doc_id"
        )
        pair_matches = _explode_nearby_positions(
            expected, F.col("anchor") + F.col("gap"), slop
        ).join(
            self._lists(second_rarest).hint("merge"),
            ["doc_id", "position", "term"],
            "left_semi",
        )
        candidates = join_lookup(pair_matches, pairs, pair_keys, "doc_id")
        return candidates.selectExpr("phrase_id", "doc_id", "anchor - lead AS start")


def _explode_nearby_positions(
    df: DataFrame, expected_position: Column, slop: int
) -> DataFrame:
    """Explode each row into one row per ``position`` within ``slop`` of ``expected_position``."""
    shifts = F.explode(F.lit(list(range(-slop, slop + 1)))) if slop else F.lit(0)
    return df.withColumn("shift", shifts).withColumn(
        "position", expected_position + F.col("shift")
    )
