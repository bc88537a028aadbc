"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

Each step returns a DataFrame: archives, members, index entries and records. Filtering the entries,
for example by URL, avoids reading all other records. Indexes and records are partitioned by byte
range, so many tasks can read one large archive in parallel.
"""

import gzip
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalsieve.llm import corpus, ragged, warc_writer, zip_directory
from signalsieve.llm.zip_directory import DEFLATED, STORED, BrokenArchiveError
from signalsieve.operators.joins import join_lookup, get_shuffle_partitions
from signalsieve.sources import storage

ROW_BYTES = 1024
INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
MEMBER_SCHEMA = "archive string, name string, method int, offset bigint, size bigint, unpacked_size bigint"
INDEX_ENTRY_SCHEMA = (
    "url string, mime string, status string, digest string, "
    "filename string, offset string, length string"
)
# Maps output columns to their WARC header fields.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
RECORD_SCHEMA = (
    f"archive string, offset bigint, {', '.join(f'{name} string' for name in HEADER_COLUMNS)}, "
    "http_head string, payload binary, error string"
)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List ``archive`` paths from the manifest, falling back to all .wacz and .zip files."""
    storage.require_exists(spark, directory, "folder of archives")
    if storage.exists(spark, storage.join_path(directory, warc_writer.MANIFEST)):
        return warc_writer.read_manifest(spark, directory)
    files = spark.read.load(
        directory, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{wacz,zip}"
    )
    return files.select(F.col("path").alias("archive"))


def list_members(archives: DataFrame) -> DataFrame:
    """List the members of each archive with the byte range of their data.

    Archive paths are deduplicated and null paths are dropped. A file with no readable central
    directory or no index fails the job with its name, so records are never silently skipped.
    """
    paths = archives.select("archive").dropna()
    unique_paths = paths.repartition(
        get_shuffle_partitions(paths), "archive"
    ).distinct()
    return corpus.stored(
        _map_archives(unique_paths, _read_members, MEMBER_SCHEMA), "archive-members"
    )


def read_index_entries(members: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read all CDXJ index entries, each with the byte range of its record in the ``archive``.

    Returns ``url``, ``timestamp``, ``mime``, ``status``, ``digest``, ``offset`` and ``length``. The
    offset is null if the line is malformed, or its WARC file is missing or not a ``STORED`` member.
    Uncompressed indexes are read in splits of ``split_bytes``, compressed ones as a single stream.
    """
    is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    step = F.when(is_splittable, split_bytes).otherwise(F.col("size")).alias("step")
    indexes = members.where(
        F.col("name").rlike(INDEX_NAME_PATTERN) & (F.col("size") > 0)
    ).select("*", step)
    split_starts = F.sequence(F.lit(0), F.col("size") - 1, F.col("step"))
    splits = indexes.withColumn("first", F.explode(split_starts))
    splits = splits.repartition(
        get_shuffle_partitions(splits), "archive", "name", "first"
    )
    lines = _map_archives(splits, _read_index_lines, "archive string, line binary")

    parts = F.split(F.col("line").cast("string"), " ", 3)
    entry = F.from_json(F.get(parts, 2), INDEX_ENTRY_SCHEMA).alias("entry")
    entries = lines.select("archive", F.get(parts, 1).alias("timestamp"), entry)
    entries = entries.select("archive", "timestamp", "entry.*")
    files = members.where(
        F.col("name").startswith("archive/") & (F.col("method") == STORED)
    )
    files = files.selectExpr(
        "archive", "substr(name, 9) AS filename", "offset AS base", "size"
    )
    joined = join_lookup(entries, files, ["archive", "filename"], "offset", "left")
    offset = F.col("offset").try_cast("bigint")
    length = F.col("length").try_cast("bigint")
    in_bounds = (
        (offset >= 0) & (length > 0) & (F.try_add(offset, length) <= F.col("size"))
    )
    return joined.select(
        *["archive", "url", "timestamp", "mime", "status", "digest"],
        F.when(in_bounds, F.col("base") + offset).alias("offset"),
        F.when(in_bounds, length).alias("length"),
    )


def read_records(entries: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read each entry's record by byte range; see :data:`RECORD_SCHEMA` for the columns.

    ``payload`` is the de-chunked body for HTTP messages, and the whole content block otherwise.
    A record that can't be found or parsed produces a row with its ``url`` and an ``error``.
    """
    entries = corpus.stored(
        entries.select("archive", "url", "offset", "length"), "entries"
    )
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        get_shuffle_partitions(entries), math.ceil(total_bytes / (16 * split_bytes))
    )
    split_id = F.coalesce(F.floor(F.col("offset") / split_bytes), F.xxhash64("url"))
    ranges = entries.repartition(num_tasks, "archive", split_id).sortWithinPartitions(
        "archive", "offset"
    )
    return _map_archives(ranges, _read_archive_records, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's payload size and SHA-256, resolving revisits to the original response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (for
    a revisit, its response's ``page_id``), ``url`` and ``error``. If the referenced response is
    missing from ``records``, the columns derived from it are null.
    """
    is_revisit = F.col("record_type") == "revisit"
    payload_info = F.struct(
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "page_id",
    )
    location = F.concat_ws(" ", "archive", "offset", "url").alias("place")
    original_id = F.coalesce(
        F.when(is_revisit, F.col("refers_to")), "record_id", location
    ).alias("original")
    summaries = records.select(
        *["page_id", "record_type", "url", "error", location, original_id],
        F.when(~is_revisit, payload_info).alias("own"),
    )
    summaries = corpus.stored(summaries, "records")
    resolved = corpus.with_group_minimum(
        summaries, "original", "own", "response", "place"
    )
    resolved_info = F.coalesce("own", "response")
    return resolved.select(
        "page_id",
        resolved_info["payload_bytes"].alias("payload_bytes"),
        resolved_info["payload_digest"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, resolved_info["page_id"]).alias("refers_to"),
        "url",
        "error",
    )


def parse_record(data: bytes) -> dict:
    """Parse one WARC record, optionally gzipped, into a dict of column values."""
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _parse_headers(head)
    if not head.startswith(b"WARC/") or not 0 <= int(
        fields.get("content-length", -1)
    ) <= len(rest):
        raise ValueError("Not a whole WARC record")
    record = {column: fields.get(name) for column, name in HEADER_COLUMNS.items()}
    block = rest[: int(fields["content-length"])]
    if not fields.get("content-type", "").startswith("application/http"):
        return record | {"payload": block}
    http_head, _, body = block.partition(b"\r\n\r\n")
    if (
        body
        and "chunked" in _parse_headers(http_head).get("transfer-encoding", "").lower()
    ):
        body = b"".join(_iter_http_chunks(body))
    return record | {"http_head": http_head.decode("latin-1"), "payload": body}


def _parse_headers(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _iter_http_chunks(body: bytes) -> Iterator[bytes]:
    pos = 0
    while True:
        start = body.index(b"\r\n", pos) + 2
        size = int(body[pos:start].partition(b";")[0], 16)
        if size <= 0:
            return
        yield body[start : start + size]
        pos = start + size + 2


def _map_archives(
    df: DataFrame,
    read_fn: Callable[[pa.NativeFile, Iterable[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``read_fn`` to each archive and its consecutive rows, emitting small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffer_bytes = [], 0
        for archive, archive_rows in groupby(input_rows, lambda row: row["archive"]):
            try:
                with zip_directory.open_archive(archive) as file:
                    for row in read_fn(file, archive_rows):
                        buffer.append(row | {"archive": archive})
                        buffer_bytes += len(row.get("payload", b"")) + ROW_BYTES
                        if buffer_bytes >= ragged.CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                            buffer, buffer_bytes = [], 0
            except BrokenArchiveError as error:
                raise BrokenArchiveError(f"{archive}: {error}") from error
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(read_partition, schema)


def _read_members(file: pa.NativeFile, _: Iterable[dict]) -> Iterator[dict]:
    has_index = False
    for member in zip_directory.iter_members(file):
        has_index |= bool(re.match(INDEX_NAME_PATTERN, member.name))
        yield member._asdict()
    if not has_index:
        raise BrokenArchiveError("There is no index of its records")


def _read_index_lines(file: pa.NativeFile, splits: Iterable[dict]) -> Iterator[dict]:
    """Yield each split's lines. A line crossing a boundary belongs to the split it starts in."""
    for split in splits:
        if split["method"] not in (STORED, DEFLATED):
            raise BrokenArchiveError(f"{split['name']} is neither stored nor deflated")
        pos = max(split["first"] - 1, 0)
        end = split["first"] + split["step"]
        byte_range = split["offset"] + pos, split["offset"] + split["size"]
        stream = zip_directory.open_range(
            file, *byte_range, inflate=split["method"] == DEFLATED
        )
        if split["name"].endswith(".gz"):
            stream = gzip.GzipFile(fileobj=stream)
        if split["first"]:
            pos += len(stream.readline())
        while (pos < end or end >= split["size"]) and (line := stream.readline()):
            pos += len(line)
            if line.strip() and not line.startswith((b"!", b"@")):
                yield {"line": line}


def _read_archive_records(
    file: pa.NativeFile, entries: Iterable[dict]
) -> Iterator[dict]:
    """Yield parsed records, reading ahead on contiguous ranges to reduce storage requests."""
    start, buffer = -1, b""
    for entry in entries:
        offset, length = entry["offset"], entry["length"]
        if offset is None:
            yield {
                "url": entry["url"],
                "error": "The index names no range of a stored member",
            }
            continue
        if offset + length > start + len(buffer):
            read_ahead = (
                zip_directory.READ_AHEAD_BYTES if offset <= start + len(buffer) else 0
            )
            start = offset
            buffer = file.read_at(
                min(length + read_ahead, file.size() - offset), offset
            )
        try:
            record = parse_record(buffer[offset - start : offset - start + length])
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            record = {"url": entry["url"], "error": str(error)}
        yield record | {"offset": offset}
