"""Test sequence packing against direct tokenization of each full document."""

import string
import tracemalloc
import zlib
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signalsieve.llm import packing, queries, word_cache
from signalsieve.llm.packing import (
    Encoder,
    pack_documents,
    assemble_sequences,
    tokenizer_path,
)
from tests.llm.corpora import (
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
    make_random_text,
    read_texts,
)

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aAsSW'.,. \n1éÉİΣ<|!\xa0\x1c\x85\u030a\u0338",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = make_corpus(
    "It's  a <|endoftext|> test,isn't\tit? 's \u0301a \u2003 wide",
    make_random_text(1, 20_000),
    *(make_random_text(n, n) for n in range(30)),
)


def tokenize_documents(texts, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return {
        doc_id: tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        + [1]
        for doc_id in sorted(texts)
    }


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(tokenizer_path(WORD_ENDS)).read_text("utf-8"))


@settings(database=None, deadline=None, max_examples=1500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map("".join),
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))

    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert encoder.by_word
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(packing, "CACHE_BYTES", 0)

    for text in (make_random_text(seed, 200, vocabulary=400) for seed in range(3)):
        token_ids, _ = encoder.encode(pa.array([text]))

        assert (
            token_ids.tolist()
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert set(encoder.known) == set(text.encode().split())


@pytest.fixture
def new_encoder():
    return Encoder(Path(tokenizer_path(WORD_ENDS)).read_text("utf-8"))


def assert_same_token_ids(encoder, text):
    token_ids, _ = encoder.encode(pa.array([text]))

    assert encoder.by_word
    assert (
        token_ids.tolist()
        == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(database=None, deadline=None, max_examples=1500)
@given(
    st.text(
        f"adelstT  1{string.punctuation}ßẞöÉİıΣςя漢ǅﬁ가\u1100\u1161\u11a8\u212b\u0301\u0338"
    )
)
def test_unicode_letters_and_punctuation_match_full_text_encoding(encoder, text):
    assert_same_token_ids(encoder, text)


def test_only_punctuation_falls_back_to_full_tokenizer(new_encoder):
    spy = new_encoder.tokenizer = Mock(wraps=new_encoder.tokenizer)

    new_encoder.encode(pa.array(["Über größer;;; déjà слово one;;; two;;; three?!"]))

    assert [word for call in spy.encode.call_args_list for word in call.args[0]] == [
        ";;;",
        "?!",
    ]


def test_cache_memory_per_word_is_bounded(new_encoder):
    words = list(map("".join, product("aeinrst", repeat=5)))
    texts = pa.array([" ".join(words)])

    tracemalloc.start()
    new_encoder.encode(texts)
    allocated_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert set(new_encoder.known) >= set(map(str.encode, words))
    assert allocated_bytes < 50 * len(words)


def test_full_cache_retains_earliest_words(new_encoder, monkeypatch):
    monkeypatch.setattr(packing, "CACHE_BYTES", 20_000)
    assert_same_token_ids(new_encoder, "frequent")

    for seed in range(20):
        assert_same_token_ids(
            new_encoder, make_random_text(seed, 100, vocabulary=10**6)
        )

    assert b"frequent" in new_encoder.known and len(new_encoder.known) < 600


def test_hash_collisions_do_not_change_token_ids(new_encoder, monkeypatch):
    monkeypatch.setattr(
        word_cache, "_hashes", lambda words: np.zeros(len(words), np.int64)
    )

    for seed in range(3):
        assert_same_token_ids(new_encoder, make_random_text(seed, 200, vocabulary=50))


def test_matches_alphabetic_added_token_inside_words():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_ENDS))
    tokenizer.add_tokens(["größ"])

    assert_same_token_ids(Encoder(tokenizer.to_str()), "vergrößern GRÖßER")


def test_token_ids_over_16_bits_are_not_truncated(spark):
    expected = tokenize_documents({1: "jekyll"}, WORD_ENDS)[1][:-1] + [70_000]

    (segment,) = pack_documents(
        make_documents_df(spark, {1: "jekyll"}), tokenizer_path(WORD_ENDS), 70_000
    ).collect()

    assert np.frombuffer(segment.ids, "<u4").tolist() == expected


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_sequences_contain_all_tokens_in_order(spark, configure, name):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = tokenize_documents(TEXTS, name)
    token_stream = [token for token_ids in expected.values() for token in token_ids]

    segments_df = pack_documents(
        make_documents_df(spark, TEXTS), tokenizer_path(name), 1, sequence_length=100
    )
    rows = (
        assemble_sequences(segments_df, 100, pad_id=-1).orderBy("sequence_id").collect()
    )

    assert [row.sequence_id for row in rows] == list(
        range(-(-len(token_stream) // 100))
    )
    assert [
        token for row in rows for token in row.input_ids if token >= 0
    ] == token_stream
    assert all(
        min(row.input_ids) >= 0 and len(row.input_ids) == 100 for row in rows[:-1]
    )
    for row in rows:
        for offset, length, doc_id, start in row.boundaries:
            assert (
                row.input_ids[offset:][:length]
                == expected[doc_id][start : start + length]
            )


def test_unordered_packing_places_every_token_once_without_gaps(spark):
    segments_df = pack_documents(
        make_documents_df(spark, TEXTS), tokenizer_path(WORD_ENDS), 1, 64, by_id=False
    )

    position, actual = 0, {}
    for segment in segments_df.orderBy("sequence_id", "offset").collect():
        assert 64 * segment.sequence_id + segment.offset == position
        assert segment.start == len(actual.setdefault(segment.doc_id, []))
        actual[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
        position += segment.length
    assert actual == tokenize_documents(TEXTS, WORD_ENDS)


@pytest.mark.parametrize("documents, padded_length", [(4, 4), (5, 16)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, documents, padded_length
):
    docs_df = make_documents_df(spark, dict.fromkeys(range(documents)))

    (row,) = assemble_sequences(
        pack_documents(docs_df, tokenizer_path(WORD_ENDS), 1, 16), 16
    ).collect()

    assert row.input_ids == [1] * documents + [0] * (padded_length - documents)


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(
            pack_documents(make_empty_documents_df(spark), tokenizer_path(WORD_ENDS), 1)
        ).collect()
        == []
    )


def test_query_checksums_every_segment(spark, tiny_dir):
    expected = tokenize_documents(read_texts(tiny_dir), WORD_ENDS)

    segments = queries.pack_sequences(spark, tiny_dir).collect()

    assert sum(segment.length for segment in segments) == sum(
        map(len, expected.values())
    )
    for segment in segments:
        token_ids = np.array(expected[segment.doc_id], "<u4")
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        assert (
            segment.doc_tokens == len(token_ids)
            and segment.offset + segment.length <= 2048
        )
