"""Cross-document line deduplication using a single sort of line hashes.

Line hashes are range-partitioned and sorted by hash, document and position. Including the document
in the range key avoids skew: a line that makes up a third of the corpus is spread over a third of
the tasks. The sorted stream is processed batch by batch, and the first occurrence of a hash
determines which document keeps the line. Only the first and last hash of a batch can span other
batches; a later aggregation resolves those. Results are returned as compressed bitmaps, so the
text itself is never sorted.
"""

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalsieve.llm import corpus, ragged
from signalsieve.operators.joins import join_lookup

HASHED_LINES_SCHEMA = "doc_id bigint, n_lines bigint, lines array<struct<high:bigint, low:bigint, position:int>>"
FLAGGED_LINES_SCHEMA = "high bigint, low bigint, doc_id bigint, position int, settled boolean, witness boolean"
BITMAP_SCHEMA = "doc_id bigint, n_lines bigint, n_dropped bigint, keep_bitmap binary"
RESULT_SCHEMA = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_text string"


def compute_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep_in_largest: bool = True,
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased; keys are compared by 128-bit hash. If a key has at least
    ``min_length`` code points and appears in at least ``min_documents`` documents, only the
    document with the largest id (the smallest if ``keep_in_largest`` is false) keeps it. All
    occurrences within that document are kept.

    Returns one row per document with ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_bitmap``
    (see :func:`unpack_bitmap`). A null or empty text counts as one empty line. See
    :mod:`signalsieve.llm` for the handling of null ids, duplicate ids, extra columns and empty
    tables.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.chunk_batches(batches, "text"):
            yield _hash_lines(batch, min_length)

    def flag_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _flag_duplicate_lines(batch, min_documents)
            for batch in batches
            if len(batch)
        )

    texts = corpus.select_texts(docs)
    hashed = corpus.stored(
        corpus.map_batches(texts, hash_lines, HASHED_LINES_SCHEMA), "line-hashes"
    )
    sort_keys = [
        "high",
        "low",
        F.desc("doc_id") if keep_in_largest else "doc_id",
        "position",
    ]
    lines = hashed.select("doc_id", F.inline("lines")).select(
        "high", "low", "doc_id", "position"
    )
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    flagged = corpus.stored(
        sorted_lines.mapInArrow(flag_duplicates, FLAGGED_LINES_SCHEMA), "line-verdicts"
    )

    boundary_lines = flagged.filter(~F.col("settled"))
    canonical_id = F.max("doc_id") if keep_in_largest else F.min("doc_id")
    canonical_docs = (
        boundary_lines.filter("witness")
        .groupBy("high", "low")
        .agg(
            canonical_id.alias("keeper"), F.count_distinct("doc_id").alias("documents")
        )
        .filter(F.col("documents") >= min_documents)
    )
    boundary_duplicates = join_lookup(
        boundary_lines, canonical_docs, ["high", "low"], "doc_id"
    ).filter("doc_id != keeper")
    dropped = flagged.filter("settled").unionByName(
        boundary_duplicates.select(*flagged.columns)
    )
    dropped_by_doc = dropped.groupBy("doc_id").agg(
        F.collect_list("position").alias("dropped")
    )
    bitmap_inputs = hashed.select("doc_id", "n_lines").join(
        dropped_by_doc, "doc_id", "left"
    )
    return bitmap_inputs.mapInArrow(_pack_bitmaps, BITMAP_SCHEMA)


def unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a zlib-compressed bitmap into a keep mask. An empty bitmap keeps all lines."""
    if not bitmap:
        return np.ones(n_lines, dtype=bool)
    bits = np.frombuffer(zlib.decompress(bitmap), np.uint8)
    return np.unpackbits(bits, count=n_lines).view(bool)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines using its keep bitmap.

    Returns one row per document with ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text`` (the
    kept lines joined by line feeds) and ``others`` (a struct of all ``docs`` columns except the
    text). A document without a bitmap keeps all its lines. Only bitmaps that drop a line are
    joined, so the texts are not shuffled as long as those are small enough to broadcast.
    """
    changes = bitmaps.filter("n_dropped > 0").select("doc_id", "keep_bitmap")
    changes = corpus.broadcast_if_small(corpus.stored(changes, "line-bitmaps"))
    unique_docs = corpus.deduplicate_by_key(docs).select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct("*").dropFields("text").alias("others"),
    )
    schema = StructType.fromDDL(RESULT_SCHEMA).add(unique_docs.schema["others"])
    return corpus.map_batches(
        unique_docs.join(changes, "doc_id", "left"), _filter_lines, schema
    )


def _split_lines(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [text.split(b"\n") for text in batch["text"].cast(pa.binary()).to_pylist()]


def _hash_lines(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    documents = _split_lines(batch)
    digests, positions, bounds = [], [], [0]
    for lines in documents:
        for position, line in enumerate(lines):
            key = line.strip().lower()
            if len(key.decode(errors="replace")) >= min_length:
                digests.append(xxhash.xxh3_128_digest(key))
                positions.append(position)
        bounds.append(len(positions))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    hashed = ragged.to_struct_array(
        high=high, low=low, position=np.array(positions, np.int32)
    )
    columns = [
        batch["doc_id"],
        pa.array(map(len, documents)),
        ragged.to_list_array(hashed, bounds),
    ]
    return pa.record_batch(columns, ["doc_id", "n_lines", "lines"])


def _flag_duplicate_lines(batch: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Return the lines to drop from a sorted batch, plus all lines with its first or last hash.

    Those boundary hashes may span batches, so their lines have ``settled`` set to false.
    ``witness`` marks one line in each of a hash's first ``min_documents`` documents. Aggregating
    these rows across batches is enough to determine whether the hash meets the threshold and which
    document keeps it, regardless of how many lines it has.
    """
    high, low, doc_id = (batch[name].to_numpy() for name in ("high", "low", "doc_id"))
    bounds = ragged.run_bounds(high, low)
    group_idx = ragged.parent_indices(bounds)
    group_starts = bounds[:-1]
    is_new_doc = ragged.run_start_mask(group_idx, doc_id)
    doc_counts = np.add.reduceat(is_new_doc, group_starts, dtype=np.int64)
    doc_rank = np.cumsum(is_new_doc)
    is_witness = is_new_doc & (
        doc_rank - doc_rank[group_starts][group_idx] < max(min_documents, 1)
    )
    is_duplicate = (doc_counts >= min_documents)[group_idx] & (
        doc_id != doc_id[group_starts][group_idx]
    )
    is_resolved = (group_idx != 0) & (group_idx != group_idx[-1])
    flagged = batch.append_column("settled", pa.array(is_resolved))
    return flagged.append_column("witness", pa.array(is_witness)).filter(
        is_duplicate | ~is_resolved
    )


def _pack_bitmap(n_lines: int, dropped: list[int]) -> bytes:
    if not dropped:
        return b""
    keep_mask = np.ones(n_lines, dtype=bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask))


def _pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dropped = [positions or [] for positions in batch["dropped"].to_pylist()]
        bitmaps = pa.array(
            map(_pack_bitmap, batch["n_lines"].to_pylist(), dropped), pa.binary()
        )
        columns = [
            batch["doc_id"],
            batch["n_lines"],
            pa.array(map(len, dropped)),
            bitmaps,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_lines", "n_dropped", "keep_bitmap"]
        )


def _filter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.chunk_batches(batches, "text"):
        documents = _split_lines(batch)
        filtered_docs = [
            (
                list(compress(lines, unpack_bitmap(bitmap, len(lines))))
                if bitmap
                else lines
            )
            for lines, bitmap in zip(documents, batch["keep_bitmap"].to_pylist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_lines": [len(lines) for lines in documents],
                "n_dropped": [
                    len(lines) - len(kept_lines)
                    for lines, kept_lines in zip(documents, filtered_docs)
                ],
                "kept_text": pa.array(map(b"\n".join, filtered_docs), pa.binary()).view(
                    pa.string()
                ),
                "others": batch["others"],
            }
        )
