"""A quality filter with interpretable rules learned from labelled documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.llm import corpus, decision_list
from signalsieve.llm.decision_list import DecisionList
from signalsieve.llm.text_statistics import FEATURES, compute_text_statistics


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> DecisionList:
    """Learn rules over text statistics that identify documents with a ``quality`` label of 0.

    Samples at most ``max_examples`` labelled documents by id hash and collects only their
    statistics. Labels other than 0 and 1 and labels for unknown documents are ignored; conflicting
    labels resolve to 0. Returns no rules unless both classes have examples.
    """
    valid_labels = labels.select(F.col("doc_id").cast("bigint"), "quality").filter(
        "quality IN (0, 1)"
    )
    labelled = valid_labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"))
    sample_key = corpus.draw("doc_id", seed)
    fraction = 2 * max_examples / max(labelled.count(), 1)
    sample = F.broadcast(
        labelled.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )

    sampled_docs = docs.select("doc_id", "text").join(sample, "doc_id", "left_semi")
    examples = (
        compute_text_statistics(sampled_docs)
        .join(sample, "doc_id")
        .select(sample_key, "poor", *FEATURES)
    )
    rows = np.array(sorted(examples.collect()), dtype=float).reshape(
        -1, 2 + len(FEATURES)
    )
    return decision_list.learn_decision_list(
        dict(zip(FEATURES, rows.T[2:])), positive=rows[:, 1] == 1
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Apply two fixed rules and then the learned rules, in one pass of column expressions.

    Returns one row per document with the :func:`compute_text_statistics` columns, ``base_failed``
    (too few words, or too many in repeated runs), ``reason`` (the first matching learned rule, or
    null) and ``kept`` (passed both checks). A null or empty text has no words and therefore fails.
    See :mod:`signalsieve.llm` for the handling of null ids, duplicate ids, extra columns and empty
    tables.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    rule_cols = {
        "base_failed": (n_words < min_words) | is_repetitive,
        "reason": rules.first_reason(),
    }
    flagged = compute_text_statistics(docs).withColumns(rule_cols)
    return flagged.withColumn("kept", ~F.col("base_failed") & F.col("reason").isNull())
