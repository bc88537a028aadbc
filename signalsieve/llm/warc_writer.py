"""Write web pages as WARC records in indexed ZIP packages, using the WACZ 1.1 layout."""

import gzip
import hashlib
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalsieve.llm import corpus, ragged, zip_directory
from signalsieve.sources import storage

MANIFEST = "manifest"
RECORDS_FILE = "data.warc.gz"
# The WARC 1.1 profile for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Per-record overhead added to the payload size, which also bounds the size of an archive's index.
RECORD_BYTES = 4096
URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#:]*)([^/?#]*)([^#]*)")


def write_archives(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 1 << 29,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the ``archive`` paths.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response and the rest as revisits.
    Each task rolls over to a new archive after about ``archive_bytes`` of pages.

    Each task attempt writes its own files, and Spark commits the file list as a manifest. Orphaned
    files from a lost executor are therefore never read, and the write fails if a manifest already
    exists. Null HTML is treated as empty, and a missing URL becomes ``urn:page:<id>``. Null and
    duplicate ids, extra columns and empty inputs follow the rules of :mod:`signalsieve.llm`, with
    ``html`` as the text column.
    """
    spark = pages.sparkSession
    directory = storage.qualify_path(spark, directory)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    df = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload
    )
    df = corpus.deduplicate_by_key(df, "page_id", "payload")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            _iter_pages(batches), lambda page: page["before"] // archive_bytes
        ):
            name = f"pages-{uuid.uuid4().hex}.wacz"
            _write_archive(f"{directory}/{name}", group, captured_at)
            yield pa.record_batch({"name": [name]})

    revisits = corpus.broadcast_if_small(_find_revisits(df, min_revisit_bytes))
    manifest = corpus.map_batches(
        df.join(revisits, "page_id", "left"), write_partition, "name string"
    )
    manifest.write.parquet(storage.join_path(directory, MANIFEST))
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return the fully qualified path of each committed ``archive`` in ``directory``."""
    manifest = spark.read.schema("name string").parquet(
        storage.join_path(directory, MANIFEST)
    )
    prefix = storage.join_path(storage.qualify_path(spark, directory), "")
    return manifest.select(F.concat(F.lit(prefix), "name").alias("archive"))


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload, along with the id and URL of the lowest-id copy."""
    candidates = df.filter(F.length("payload") >= min_bytes)
    digests = candidates.select(
        "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    grouped = corpus.with_group_minimum(
        corpus.stored(digests, "payloads"),
        "digest",
        F.struct("page_id", "url"),
        "first",
        "page_id",
    )
    duplicates = grouped.filter("page_id != first.page_id")
    columns = ["page_id", "first.page_id AS first_id", "first.url AS first_url"]
    return corpus.stored(duplicates.selectExpr(*columns), "revisits")


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    cumulative_bytes = 0
    for batch in ragged.chunk_batches(batches, "payload"):
        for page in batch.to_pylist():
            yield page | {"before": cumulative_bytes}
            cumulative_bytes += len(page["payload"]) + RECORD_BYTES


def _target_uri(page_id: int, url: str | None) -> str:
    """Return a header-safe URI, percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _record_id(page_id: int, url: str | None, captured_at: str) -> str:
    name = f"{_target_uri(page_id, url)} {page_id} {captured_at}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, the reversed-host form used in web archive indexes."""
    match = URL_PATTERN.match(url.lower())
    if not match:
        return url.lower()
    host, port, path = match.groups()
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}"


def _serialize_record(page: dict, digest: str, captured_at: str) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    fields = {
        "WARC-Type": "response" if page["first_id"] is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], captured_at),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
    }
    if page["first_id"] is None:
        block += page["payload"]
    else:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            page["first_id"], page["first_url"], captured_at
        )
        fields["WARC-Refers-To-Target-URI"] = _target_uri(
            page["first_id"], page["first_url"]
        )
        fields["WARC-Refers-To-Date"] = captured_at
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _write_archive(path: str, pages: Iterable[dict], captured_at: str) -> None:
    """Stream individually gzipped records to a ``STORED`` member, then add index and metadata."""
    index: list[str] = []
    page_list = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]
    timestamp = re.sub(r"\D", "", captured_at)

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = _target_uri(page["page_id"], page["url"])
            digest = f"sha256:{hashlib.sha256(page['payload']).hexdigest()}"
            compressed = gzip.compress(
                _serialize_record(page, digest, captured_at), compresslevel=1, mtime=0
            )
            entry = {
                "url": url,
                "mime": "text/html" if page["first_id"] is None else "warc/revisit",
                "status": 200,
                "digest": digest,
                "filename": RECORDS_FILE,
                "offset": offset,
                "length": len(compressed),
            }
            index.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
            page_list.append(
                {"id": str(page["page_id"]), "url": url, "ts": captured_at}
            )
            offset += len(compressed)
            yield compressed

    filesystem, fs_path = zip_directory.resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    with filesystem.open_output_stream(fs_path) as file, zipfile.ZipFile(
        file, "w"
    ) as package:
        resources = [
            _add_member(package, f"archive/{RECORDS_FILE}", iter_records()),
            _add_member(package, "indexes/index.cdxj", _encode_lines(sorted(index))),
            _add_member(
                package, "pages/pages.jsonl", _encode_lines(map(json.dumps, page_list))
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])


def _encode_lines(lines: Iterable[str]) -> list[bytes]:
    return ["".join(f"{line}\n" for line in lines).encode()]


def _add_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    checksum = f"sha256:{digest.hexdigest()}"
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": checksum,
        "bytes": size,
    }
