"""Detect benchmark contamination in a training corpus using its positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.llm import corpus
from signalsieve.llm.positional_index import PositionalIndex, extract_terms
from signalsieve.operators.joins import join_lookup


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``terms`` for each sliding window of ``window`` words.

    A shorter item produces a single window, and an item with no words produces none. Identical
    windows share a ``phrase_id``, a 128-bit digest.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_terms(F.col("text")).alias("words")
    ).filter(F.array_size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = items.select("item_id", "words", F.explode(starts).alias("first")).select(
        "item_id", F.slice("words", F.col("first"), window).alias("terms")
    )
    return windows.withColumn("phrase_id", F.unhex(F.md5(F.array_join("terms", " "))))


def compute_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with benchmark n-grams of ``window`` words.

    A positive ``slop`` also allows approximate matches; see :meth:`PositionalIndex.search`.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any
    match), ``hit_positions``, ``item_ids`` (matched items, as sorted strings) and ``contaminated``.
    Null text is treated as empty in both inputs. Rows that share an ``item_id`` are all searched
    and reported as one item. A null ``item_id`` produces hits but is omitted from ``item_ids``,
    and an empty benchmark produces no hits. See :mod:`signalsieve.llm` for the handling of null
    or duplicate document ids, extra columns and empty corpora.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be at least 1, and slop at least 0")
    windows = build_benchmark_windows(benchmark, window)
    phrases = windows.select("phrase_id", "terms").distinct()
    matches = corpus.stored(index.search(phrases, slop), "matches")

    hits = matches.select("doc_id", F.explode("positions").alias("position"))
    phrase_items = windows.select("phrase_id", "item_id").distinct()
    matched_items = join_lookup(
        matches.select("doc_id", "phrase_id"), phrase_items, ["phrase_id"], "doc_id"
    )
    combined = (
        index.lengths()
        .unionByName(hits, True)
        .unionByName(matched_items.drop("phrase_id"), True)
    )
    report = combined.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set("position")).alias("hit_positions"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.size("hit_positions").cast("bigint")
    return report.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "hit_positions",
        "item_ids",
        (n_hit > 0).alias("contaminated"),
    )
