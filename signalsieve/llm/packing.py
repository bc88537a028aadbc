"""Sequence packing: concatenate document tokens and split them into fixed-length sequences.

The first pass tokenizes each partition, records each document's offset within it, and materializes
the tokens. A prefix sum over the token totals (one row per partition) gives each partition's
global offset. The second pass adds the two offsets and splits documents at sequence boundaries,
without a shuffle.
"""

import os
import string
import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalsieve.llm import corpus, ragged
from signalsieve.llm.word_cache import WordCache
from signalsieve.llm.words import Words, split_words
from signalsieve.operators.joins import BROADCAST_BYTES, join_lookup

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 256
NON_LETTER_MARKER = "\n"
IS_PUNCTUATION = bytes(chr(code) in string.punctuation for code in range(256))
PROBE_TEXT = (
    " A Sample,\tisn't\nIT.\v\f\r  Éé 12 x.y,, unbelievably... "
    + " ".join(f"it{mark}s it{mark}" for mark in string.punctuation)
).encode()
TOKENIZED_SCHEMA = (
    "doc_id bigint, part int, part_offset bigint, doc_tokens bigint, ids binary"
)
SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class CharNormalizationTable(dict):
    """A ``str.translate`` table mapping each letter to the form the tokenizer's model receives.

    Spaces are preserved. Any other character that does not simply continue a word maps to
    ``NON_LETTER_MARKER``.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({ord(" "): " "})
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if not char.isalpha():
            return NON_LETTER_MARKER
        probe = self.normalizer.normalize_str(f"{char}a{char}")
        pre_tokens = [token for token, _ in self.splitter.pre_tokenize_str(probe)]
        normalized = pre_tokens[0][: len(pre_tokens[0]) // 2] if pre_tokens else ""
        self[code] = (
            normalized
            if pre_tokens == [f"{normalized}a{normalized}"]
            else NON_LETTER_MARKER
        )
        return self[code]


class Encoder:
    """Encodes batches of texts as token ids.

    If the tokenizer marks word endings, ignores case and drops whitespace, a text can be encoded
    word by word, so each distinct word is encoded once and cached. A probe text checks whether
    this holds; otherwise the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content.encode().lower() for token in added_tokens]
        self.known = WordCache()
        self.spelling = CharNormalizationTable(self.tokenizer)
        self.by_word = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        self.by_word &= None not in (
            self.tokenizer.normalizer,
            self.tokenizer.pre_tokenizer,
        )
        # The model is unaware of added tokens, so words that may contain one can't use it directly.
        self.straight = not any(token.content.isalpha() for token in added_tokens)
        self.by_word &= self.encode(pa.array([PROBE_TEXT]))[0].tobytes() == self._ids(
            PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, without special tokens, and the bounds of each text."""
        if not self.by_word:
            encoded = map(self._ids, texts.cast(pa.binary()).to_pylist())
            return ragged.flatten(pa.array(encoded, pa.large_binary()), ID_TYPE)
        self.known.shrink(CACHE_BYTES)
        words = self._words(texts)
        cache_indices = self.known.find(words.vocabulary)
        is_miss = cache_indices < 0
        if is_miss.any():
            cache_indices[is_miss] = self._learn(words.vocabulary[is_miss])
        encoded = self.known.ids.take(cache_indices).cast(pa.large_binary())
        ids, word_bounds = ragged.flatten(encoded.take(words.codes), ID_TYPE)
        return ids, word_bounds[words.bounds]

    def _ids(self, text: bytes) -> bytes:
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _words(self, texts: pa.Array) -> Words:
        """Split texts into lowercased words, separating any punctuation that follows them.

        This reduces the number of distinct words without changing the token ids.
        """
        data, bounds = ragged.flatten(texts)
        lowered = data.tobytes().lower()
        if any(token in lowered for token in self.added):
            # Added tokens are matched before any lowercasing or splitting.
            return split_words(texts)
        # Preserve case before a combining mark, since uppercase letters may compose differently.
        data = np.where(
            np.roll(data, -1) < 0x80, np.frombuffer(lowered, np.uint8), data
        )
        splits = (
            np.flatnonzero(np.frombuffer(lowered.translate(IS_PUNCTUATION), bool)[1:])
            + 1
        )
        splits = splits[(data[splits - 1] >= ord("a")) & (data[splits - 1] <= ord("z"))]
        spaced = np.insert(data, splits, ord(" "))
        return split_words(
            ragged.to_binary_array(spaced, bounds + np.searchsorted(splits, bounds))
        )

    def _learn(self, words: np.ndarray) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        text = b" ".join(words).decode(errors="replace")
        decoded = np.array(text.split(" "), object)
        normalized = np.array(text.translate(self.spelling).split(" "), object)
        # Letters that compose with each other, as in Hangul, can't be normalized individually.
        use_fast_path = self.straight & np.array(
            [
                NON_LETTER_MARKER not in normalized_word
                and unicodedata.is_normalized("NFKC", word)
                for word, normalized_word in zip(decoded, normalized)
            ]
        )
        encoded = [self._plain_ids(normalized[use_fast_path])]
        fallback_words = decoded[~use_fast_path].tolist()
        for start in range(0, len(fallback_words), WORDS_PER_CALL):
            encoded.append(
                self._word_ids(fallback_words[start : start + WORDS_PER_CALL])
            )
        order = np.argsort(~use_fast_path, kind="stable")
        cache_indices = np.empty(len(words), np.int64)
        cache_indices[order] = self.known.add(words[order], pa.concat_arrays(encoded))
        return cache_indices

    def _plain_ids(self, normalized_words: np.ndarray) -> pa.Array:
        """Encode alphabetic words directly with the model, which is several times faster."""
        ids, bounds = [], [0]
        for tokens in map(self.tokenizer.model.tokenize, normalized_words):
            ids += [token.id for token in tokens]
            bounds.append(len(ids))
        return ragged.to_binary_array(np.array(ids, ID_TYPE), bounds)

    def _word_ids(self, words: list[str]) -> pa.Array:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return ragged.to_binary_array(np.array(encoding.ids, ID_TYPE), bounds)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    by_id: bool = True,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split the token stream into sequences.

    Every sequence except the last is full. If ``by_id`` is true, the stream is ordered by
    ``doc_id`` regardless of the input partitioning. Otherwise the texts stay in their partitions
    and only their ids are shuffled.

    Returns one boundary record per document segment in a sequence: ``doc_id``, ``start`` (token
    offset in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence) and ``ids`` (little-endian uint32). A null or empty text produces only ``end_id``,
    and a long text spans multiple sequences. See :mod:`signalsieve.llm` for the handling of null
    ids, duplicate ids, extra columns and empty tables.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    if Path(tokenizer_file).stat().st_size > 2 * BROADCAST_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every executor")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    storage_dtype = _smallest_id_dtype(definition, end_id)
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in ragged.chunk_batches(batches, "text"):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = Encoder(
                    broadcast_state.value["definition"]
                )
            ids, bounds = broadcast_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "part_offset": batch_offset + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": ragged.to_binary_array(ids.astype(storage_dtype), bounds),
                }
            )
            batch_offset += len(ids)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.chunk_batches(batches, "ids"):
            yield _split_into_segments(batch, sequence_length, storage_dtype)

    texts = corpus.select_texts(docs)
    if by_id:
        texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with_partition_id = texts.withColumn("part", F.spark_partition_id())
    tokenized = corpus.stored(
        corpus.map_batches(with_partition_id, tokenize, TOKENIZED_SCHEMA), "tokens"
    )

    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_start = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    offsets = corpus.stored(
        totals.select("part", partition_start.alias("part_start")), "token-offsets"
    )
    with_offsets = join_lookup(tokenized, offsets, ["part"], "doc_id")
    position = (F.col("part_start") + F.col("part_offset")).alias("position")
    return corpus.map_batches(
        with_offsets.select("doc_id", position, "ids"), split_documents, SEGMENT_SCHEMA
    )


def to_boundary_records(segments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each segment's location, unsigned token checksum ``ids_crc32`` and ``extra_cols``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into sequences with ``sequence_id``, ``boundaries`` and ``input_ids``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """

    def pad_sequence(ids: np.ndarray) -> np.ndarray:
        pad_length = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
        return (
            np.pad(ids, (0, pad_length), constant_values=pad_id) if pad_length else ids
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.chunk_batches(batches, "ids"):
            ids, bounds = ragged.flatten(batch["ids"], "<i4")
            input_ids = pa.array(
                [pad_sequence(ids[start:end]) for start, end in pairwise(bounds)]
            )
            yield batch.drop_columns("ids").append_column("input_ids", input_ids)

    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = (
        segments.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(segment)).alias("pieces"))
        .select(
            "sequence_id",
            F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )
    boundary_type = (
        "struct<offset: bigint, length: bigint, doc_id: bigint, start: bigint>"
    )
    return corpus.map_batches(
        sequences,
        decode,
        f"sequence_id bigint, boundaries array<{boundary_type}>, input_ids array<int>",
    )


def _smallest_id_dtype(definition: str, end_id: int) -> np.dtype:
    """Return the smallest dtype that fits every token id, used to store ids between passes."""
    max_id = max([end_id, *Tokenizer.from_str(definition).get_vocab().values()])
    return np.min_scalar_type(max_id).newbyteorder("<")


def _split_into_segments(
    batch: pa.RecordBatch, sequence_length: int, storage_dtype: np.dtype
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, given their positions in the token stream."""
    ids, bounds = ragged.flatten(batch["ids"], storage_dtype)
    position = batch["position"].to_numpy()
    doc_lengths = np.diff(bounds)
    first_sequence = position // sequence_length
    segment_counts = (
        (position + doc_lengths - 1) // sequence_length - first_sequence + 1
    )
    sequence_ids = ragged.concat_ranges(first_sequence, segment_counts)
    doc_idx = ragged.parent_indices(ragged.lengths_to_bounds(segment_counts))
    start = np.maximum(position[doc_idx], sequence_ids * sequence_length)
    end = np.minimum(
        (position + doc_lengths)[doc_idx], (sequence_ids + 1) * sequence_length
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start - position[doc_idx],
            "length": end - start,
            "doc_tokens": doc_lengths[doc_idx],
            "sequence_id": sequence_ids,
            "offset": start % sequence_length,
            "ids": ragged.to_binary_array(
                ids.astype(ID_TYPE), ragged.lengths_to_bounds(end - start)
            ),
        }
    )
