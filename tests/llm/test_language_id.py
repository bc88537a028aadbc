"""Test the CRF against brute-force enumeration, and the language tagger on held-out text."""

import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signalsieve.llm import crf, language_id, queries
from signalsieve.sources.tables import read_table
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
)


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return language_id.train(
        read_table(spark, small_dir, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen(small_dir):
    """Return a 60-word sample of held-out prose for each language."""
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    samples = [
        (row["lang"], row["text"].split()[100:160]) for row in rows if row["doc_id"] % 2
    ]
    return {lang: " ".join(words) for lang, words in samples if len(set(words)) > 45}


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    potentials = rng.random((4, 3))
    transitions = rng.random((3, 3))
    chains = [[2, 0], [], [1, 3, 3, 0, 2], [1], [0, 1]]
    codes = np.concatenate(chains).astype(int)
    offsets = np.cumsum([0, *map(len, chains)])

    marginals, pair_counts = crf.forward_backward(
        potentials, transitions, codes, offsets
    )

    expected = np.zeros_like(marginals)
    expected_pair_counts = np.zeros((3, 3))
    for start, chain in zip(offsets, chains):
        paths = [np.array(path, int) for path in product(range(3), repeat=len(chain))]
        weights = [
            potentials[chain, p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, probability in zip(paths, np.array(weights) / sum(weights)):
            expected[start + np.arange(len(chain)), path] += probability
            np.add.at(expected_pair_counts, (path[:-1], path[1:]), probability)
    assert marginals == pytest.approx(expected) and pair_counts == pytest.approx(
        expected_pair_counts
    )


def test_learned_transitions_favour_same_language(model):
    assert model.languages == ("de", "en", "es", "fr")
    assert model.field.transitions.argmax(axis=1).tolist() == [0, 1, 2, 3]


def test_identifies_language_spans_in_code_switched_text(spark, model, unseen):
    languages = ["fr", "en", "de", "en", "es"]
    true_labels = np.repeat(
        languages, [len(unseen[lang].encode()) + 1 for lang in languages]
    )
    docs_df = make_documents_df(
        spark, {0: "x", 1: " ".join(unseen[lang] for lang in languages)}
    )

    (row,) = (
        language_id.identify_languages(docs_df, model).filter("doc_id = 1").collect()
    )

    n_correct = sum(
        (true_labels[start:end] == lang).sum() for start, end, lang in row.spans
    )
    assert n_correct / len(true_labels) > 0.96
    assert row.lang_pred == "en" and row.score == pytest.approx(
        (true_labels == "en").mean(), abs=0.05
    )


def test_only_texts_without_letters_are_undetermined(spark, model, unseen):
    texts = make_corpus("😀 ¿ ²", " ".join([unseen["de"]] * 1000))

    predictions = collect_by_id(
        language_id.identify_languages(make_documents_df(spark, texts), model),
        "lang_pred",
        "score",
    )

    assert predictions.keys() == texts.keys() and predictions[2**62][0] == "de"
    for doc_id, (lang, score) in predictions.items():
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert lang in model.languages and 0.25 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0)), ("xx", ("xx", 1))])
def test_model_supports_zero_or_one_language(spark, lang, expected):
    docs_df = make_documents_df(spark, {1: "some words", 2: None}).withColumn(
        "lang", F.lit(lang)
    )

    result_df = language_id.identify_languages(docs_df, language_id.train(docs_df))

    assert collect_by_id(result_df, "lang_pred", "score") == {
        1: expected,
        2: ("und", 0),
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = make_empty_documents_df(spark)

    assert (
        language_id.identify_languages(docs_df, language_id.train(docs_df)).collect()
        == []
    )


def test_query_is_accurate_without_label_leakage(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_labels = [
        "zz" if doc_id in held_out_ids else lang for doc_id, lang in true_labels.items()
    ]
    table = table.drop_columns("lang").append_column("lang", [masked_labels])
    pq.write_table(table, tmp_path / "documents.parquet")

    predictions = collect_by_id(
        queries.predict_languages(spark, str(tmp_path)), "held_out", "lang_pred"
    )

    assert {
        doc_id for doc_id, (is_held_out, _) in predictions.items() if is_held_out
    } == held_out_ids
    assert {lang for _, lang in predictions.values()} <= {*true_labels.values(), "und"}
    assert (
        np.mean(
            [predictions[doc_id][1] == true_labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.97
    )
