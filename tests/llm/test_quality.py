"""Test quality metrics against brute-force counts, and learned rules on held-out examples."""

from collections import Counter

import numpy as np
import pytest

from signalsieve.llm import decision_list, quality
from signalsieve.llm.decision_list import Condition, DecisionList
from signalsieve.sources.tables import read_table, create_small_dataframe
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
    make_random_text,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def brute_force_quality_metrics(text):
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in text_bytes),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark):
    texts = make_corpus(
        "a a a",
        "a a a a",
        "a b c\na b c\n \n \na b c \n<#> 5% & $|*",
        "ab c d x a bc d",
        make_random_text(1, 49),
        make_random_text(1, 50),
        f"{make_random_text(2, 15)} {make_random_text(3, 30)} {make_random_text(2, 15)}",
        f"{make_random_text(2, 15)} {make_random_text(3, 29)} {make_random_text(2, 15)}",
        make_random_text(4, 100_000, vocabulary=60),
    )

    result_df = quality.apply_quality_rules(
        make_documents_df(spark, texts), DecisionList()
    )

    assert collect_by_id(result_df, *METRIC_COLUMNS) == {
        doc_id: brute_force_quality_metrics(text) for doc_id, text in texts.items()
    }


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    is_low_quality = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )

    model = decision_list.learn_decision_list(
        features, is_low_quality ^ (rng.random(6000) < 0.03)
    )

    rules = [
        {(c.feature, c.above, round(c.threshold, 1)) for c in rule}
        for rule in model.rules
    ]
    assert rules == [{("a", True, 0.8)}, {("b", False, 0.3), ("c", True, 0.6)}]


def test_reports_first_matching_rule_as_reason(spark):
    high_symbol_share = Condition("symbol_share", True, 0.1)
    high_capital_share = Condition("capital_share", True, 0.1)
    rules = DecisionList(
        ((high_symbol_share, Condition("n_words", False, 60)), (high_capital_share,))
    )
    texts = {
        1: make_random_text(1, 60),
        2: make_random_text(1, 60).replace("w", "W#"),
        3: make_random_text(1, 61).upper(),
        4: "few",
    }

    result_df = quality.apply_quality_rules(make_documents_df(spark, texts), rules)

    assert collect_by_id(result_df, "kept", "reason") == {
        1: (True, None),
        2: (False, "symbol_share > 0.1 AND n_words <= 60"),
        3: (False, "capital_share > 0.1"),
        4: (False, None),
    }


def test_learned_rules_classify_held_out_documents_without_python_udfs_or_shuffle(
    spark, small_dir
):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )

    rules = quality.learn_rules(
        docs_df, labels_df.filter("doc_id % 3 > 0"), max_examples=250
    )
    result_df = quality.apply_quality_rules(docs_df, rules)

    reasons = collect_by_id(result_df, "reason")
    true_labels = collect_by_id(labels_df.filter("doc_id % 3 = 0"), "quality")
    assert (
        np.mean(
            [
                (reasons[doc_id] is None) == label
                for doc_id, label in true_labels.items()
            ]
        )
        > 0.97
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 0), (9, 0), (2, 1)], [(1, 0), (1, 1)]]
)
def test_learns_no_rules_without_both_classes(spark, labels):
    docs_df = make_documents_df(spark, {1: "###", 2: make_random_text(1, 60)})

    assert (
        quality.learn_rules(
            docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
        )
        == DecisionList()
    )


def test_empty_input_returns_no_rows(spark):
    rules = quality.learn_rules(
        make_empty_documents_df(spark),
        create_small_dataframe(spark, [(1, 0)], LABELS_SCHEMA),
    )

    assert (
        quality.apply_quality_rules(make_empty_documents_df(spark), rules).collect()
        == []
    )
