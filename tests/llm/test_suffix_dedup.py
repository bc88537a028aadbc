"""Test suffix arrays against naive sorting, and deduplication against exact substring counts."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalsieve.llm import queries, suffix_array
from signalsieve.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
    make_random_text,
    read_texts,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes)


def brute_force_suffix_dedup(texts, min_length):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        text[start : start + min_length]
        for text in encoded_texts.values()
        for start in range(len(text) - min_length + 1)
    )
    result = {}
    for doc_id, text in encoded_texts.items():
        removed_mask = np.zeros(len(text), dtype=bool)
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        result[doc_id] = (
            len(text),
            removed_mask.sum(),
            list(zip(boundaries[::2], boundaries[1::2])),
            kept_bytes,
        )
    return result


@settings(database=None, deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, n_repeats):
    text = pattern * n_repeats
    data = np.frombuffer(text, np.uint8)

    suffix_order = suffix_array.sort_suffixes(data, len(text))
    lcp = suffix_array.compute_lcp_array(data, suffix_order)

    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_order] == suffixes
    adjacent_pairs = zip([b"", *suffixes], suffixes)
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


def test_sorts_shard_too_large_for_packed_keys():
    data = np.random.default_rng(0).integers(0, 40, 2**21 + 5, dtype=np.uint8)

    suffix_order = suffix_array.sort_suffixes(data, 10)

    prefixes = suffix_array.sliding_uint64(data, ">")[suffix_order]
    assert (prefixes[1:] >= prefixes[:-1]).all() and len(
        np.unique(suffix_order)
    ) == len(data)


def test_flags_duplicates_across_sorted_runs():
    strings = np.array([b"aa", b"cc", b"b\0", b"dd", b"aa", b"b\0", b"zz", b"ab"], "S2")

    is_duplicate = suffix_array.flag_cross_run_duplicates(
        strings, np.array([0, 2, 4, 7, 8])
    )

    assert is_duplicate.tolist() == [True, False, True, False, True, True, False, False]


@pytest.mark.parametrize(
    "length, shard_bytes", [(8, 4000), (50, 600), (400, 3000), (400, 2**20)]
)
def test_dedup_matches_brute_force_within_and_across_shards(spark, length, shard_bytes):
    passage = make_random_text(1, 90) + " é漢😀"
    base_text = make_random_text(2, 500)
    min_length_text = make_random_text(3, 200)[:length]
    texts = make_corpus(
        base_text,
        base_text,
        replace_random_words(base_text, 3, 3),
        f"<{min_length_text}>",
        f"[{min_length_text}]",
        f"({min_length_text[:-1]})",
        "abc" * 140,
        "\x00" * (length + 1),
        make_random_text(6, 15_000) + " " + passage,
        *(
            f"{make_random_text(10 + n // 2, 9)}{n} {passage} {make_random_text(90 + n % 7, n)}"
            for n in range(30)
        ),
    )

    result_df = remove_repeated_strings(
        make_documents_df(spark, texts), length, shard_bytes
    )

    assert collect_by_id(
        result_df, "n_bytes", "n_removed", "spans", "kept"
    ) == brute_force_suffix_dedup(texts, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(make_empty_documents_df(spark)).collect() == []


def test_query_hashes_every_deduplicated_document(spark, tiny_dir):
    expected = {
        doc_id: (n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in brute_force_suffix_dedup(
            read_texts(tiny_dir), 400
        ).items()
    }

    result_df = queries.remove_repeated_bytes(spark, tiny_dir)

    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
