"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from signalsieve.llm import queries
from signalsieve.llm.decontamination import compute_contamination
from signalsieve.llm.positional_index import PositionalIndex
from signalsieve.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
    make_random_text,
    read_texts,
)


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_decontamination(texts, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hits |= set(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        result[doc_id] = (
            len(words),
            sorted(hits),
            sorted(map(str, matched_ids - {None})),
            bool(hits),
        )
    return result


def test_contamination_matches_brute_force(spark):
    long_item = make_random_text(1, 30)
    repetitive_item = make_random_text(2, 40, vocabulary=3)
    items = [
        (9, long_item),
        (10, long_item.upper()),
        (10, "Ünïcödé, ÄÖÜ"),
        (11, "ünïcödé"),
        (12, "One!"),
        (12, "One!"),
        (13, "a " * 11),
        (14, None),
        (15, "?!"),
        (16, repetitive_item),
        (None, "12 34"),
    ]
    ten_words = long_item.split()[5:15]
    nine_words = long_item.split()[20:29]
    texts = make_corpus(
        f"{make_random_text(3, 20)} {long_item}",
        "-\n".join(ten_words) + "_" + " ".join(ten_words),
        " ".join(nine_words),
        " ".join(reversed(ten_words)),
        make_random_text(4, 50_000, vocabulary=3),
        *(f"{make_random_text(n, n)} {' '.join(ten_words)}" for n in range(30)),
    )
    benchmark_df = create_small_dataframe(
        spark, items, "item_id long, text string"
    ).selectExpr("*", "1 AS terms")

    report_df = compute_contamination(
        PositionalIndex.build(make_documents_df(spark, texts)), benchmark_df, window=10
    )

    actual = collect_by_id(
        report_df, "n_words", "hit_positions", "item_ids", "contaminated"
    )
    assert actual == brute_force_decontamination(texts, items, 10)


def test_persisted_index_finds_exact_and_near_matches(spark, tmp_path):
    texts = {
        1: "the rare big cat",
        2: "the rare very big cat",
        3: "cat big x x rare",
        4: "big cat",
    }
    PositionalIndex.build(make_documents_df(spark, texts), str(tmp_path / "index"))
    phrases_df = spark.sql(
        "SELECT 7 AS phrase_id, array('rare', 'big', 'cat') AS terms"
    )

    matches_df = PositionalIndex.load(spark, str(tmp_path / "index")).search(
        phrases_df, slop=1
    )

    assert sorted(matches_df.collect()) == [
        (7, 1, [1, 2, 3], True),
        (7, 2, [1, 3, 4], False),
    ]


@pytest.mark.parametrize("texts, items", [({}, [(1, "a b")]), ({1: "a b"}, [])])
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    index = PositionalIndex.build(
        make_documents_df(spark, texts) if texts else make_empty_documents_df(spark)
    )

    report_df = compute_contamination(
        index, create_small_dataframe(spark, items, "item_id bigint, text string")
    )

    assert collect_by_id(report_df, "n_words", "n_hit") == dict.fromkeys(texts, (2, 0))


def test_benchmark_overlap_reports_every_document(spark, small_dir):
    benchmark = pq.read_table(f"{small_dir}/benchmark.parquet").to_pydict()
    reference = brute_force_decontamination(
        read_texts(small_dir), zip(benchmark["item_id"], benchmark["text"]), 10
    )
    expected = {
        doc_id: (
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, hits, ids, contaminated) in reference.items()
    }

    result_df = queries.benchmark_overlap(spark, small_dir)

    assert collect_by_id(result_df, *result_df.columns[1:]) == expected
    assert any(row[-1] for row in expected.values())
