"""Test word n-gram deduplication against a reference that counts every n-gram in memory."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from signalsieve.llm import count_min, queries
from signalsieve.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
    make_random_text,
    read_texts,
)


def brute_force_substring_dedup(texts, window_size):
    words_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    ngrams_by_doc = {
        doc_id: [
            b" ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    result = {}
    for doc_id, words in words_by_doc.items():
        starts = [
            start
            for start, ngram in enumerate(ngrams_by_doc[doc_id])
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        kept_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id] = (len(words), len(removed_positions), kept_bytes.decode())
    return result


@pytest.mark.parametrize("window", [1, 6, 35])
def test_dedup_matches_brute_force(spark, window):
    passage = make_random_text(1, 60)
    base_text = make_random_text(2, 400)
    texts = make_corpus(
        base_text,
        base_text,
        replace_random_words(base_text, 3, 4),
        base_text.upper(),
        f"{make_random_text(4, 35)}\n\t{make_random_text(4, 35)}",
        make_random_text(5, 34),
        make_random_text(5, 34),
        make_random_text(6, 60_000) + " " + passage,
        *(
            f"{make_random_text(10 + n, 20)} {passage} {make_random_text(90 + n, n)}"
            for n in range(40)
        ),
    )

    result_df = remove_repeated_windows(
        make_documents_df(spark, texts), window, block_bytes=20_000
    )

    assert collect_by_id(
        result_df, "n_words", "n_removed", "kept_text"
    ) == brute_force_substring_dedup(texts, window)


def test_removed_spans_are_maximal_and_respect_document_boundaries(spark):
    texts = {1: "a b c d x e f", 2: "c d y a b", 3: "e f", 4: "e", 5: "f"}

    spans = collect_by_id(
        remove_repeated_windows(make_documents_df(spark, texts), 2), "spans"
    )

    assert spans == {
        1: [(0, 4), (5, 7)],
        2: [(0, 2), (3, 5)],
        3: [(0, 2)],
        4: [],
        5: [],
    }


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    cells = np.unique(
        np.random.default_rng(0).integers(0, 2**32, 200_000, dtype=np.uint32)
    )
    cells = np.concatenate([cells, cells[:1000]])

    estimates = count_min.estimate_counts(cells, np.ones(len(cells), np.uint8))

    assert (estimates[:1000] >= 2).all() and (estimates >= 1).all()
    assert 0 < (estimates[1000:-1000] >= 2).mean() < 0.02


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(make_empty_documents_df(spark)).collect() == []


def test_query_hashes_every_deduplicated_document(spark, small_dir):
    expected = {
        doc_id: (n_words, n_removed, sha256(kept_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, kept_text) in brute_force_substring_dedup(
            read_texts(small_dir), 35
        ).items()
    }

    result_df = queries.repeated_words_removed(spark, small_dir)

    assert collect_by_id(result_df, "n_words", "n_removed", "kept_sha256") == expected
