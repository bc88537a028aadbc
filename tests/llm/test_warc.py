"""Test web archive round trips and interoperability with Python's zipfile module."""

import gzip
import json
import zipfile
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from signalsieve.llm import queries, zip_directory
from signalsieve.llm.warc_reader import (
    read_index_entries,
    list_archives,
    list_members,
    read_records,
    resolve_revisits,
)
from signalsieve.llm.warc_writer import write_archives
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
    make_random_text,
)


def documents_to_pages(docs_df):
    url = F.when(
        F.col("doc_id") % 2 == 0, "http://www.example.org/é x\r\nWARC-Type: other"
    )
    return docs_df.withColumn("url", url).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


def build_index_entries(spark, archive_dir, **options):
    return read_index_entries(
        list_members(list_archives(spark, str(archive_dir))), **options
    )


def summarize_pages(pages):
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    result, first_id_by_payload = {}, {}
    for page_id, payload in payloads.items():
        first_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = first_id != page_id and len(payload) >= 100
        record_metadata = ("revisit", first_id) if is_revisit else ("response", None)
        result[page_id] = (len(payload), sha256(payload).hexdigest(), *record_metadata)
    return result


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 10])
def test_reads_members_written_by_zipfile(tmp_path, monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "empty": b"",
        "dir/é.txt": b"PK\x05\x06" * 50,
        "packed": make_random_text(1, 400_000).encode(),
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.comment = b"PK\x05\x06 in a comment that goes on for a while"
        for name, data in contents.items():
            archive.writestr(name, data, zipfile.ZIP_DEFLATED * (name == "packed"))

    with zip_directory.open_archive(f"file:{tmp_path}/a.zip") as file:
        actual = {
            name: (
                zip_directory.open_range(
                    file, offset, offset + size, bool(method)
                ).read(),
                uncompressed_size,
            )
            for name, method, offset, size, uncompressed_size in zip_directory.iter_members(
                file
            )
        }

    assert actual == {name: (data, len(data)) for name, data in contents.items()}
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == (zip64_limit == 10)


def test_pages_round_trip_through_multiple_archives(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    # Synthetic payload that mimics the boundary between two WARC records.
    boundary_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    pages = make_corpus(
        *["é" * 50, "x" * 99, boundary_payload] * 15, make_random_text(1, 500_000)
    )

    write_archives(
        documents_to_pages(make_documents_df(spark, pages)),
        str(archive_dir),
        archive_bytes=30_000,
    )
    (archive_dir / "pages-of-a-lost-task.wacz").write_bytes(b"PK half written")
    records_df = read_records(
        build_index_entries(spark, archive_dir, split_bytes=700), split_bytes=2000
    )

    resolved_df = resolve_revisits(records_df).withColumns(
        {name: F.col(name).cast("bigint") for name in ("page_id", "refers_to")}
    )
    assert collect_by_id(resolved_df, *resolved_df.columns[1:5]) == summarize_pages(
        pages
    )
    archive_paths = [
        path for path in archive_dir.glob("*.wacz") if "lost" not in path.name
    ]
    assert len(archive_paths) > 3 and all(
        zipfile.ZipFile(path).testzip() is None for path in archive_paths
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(
            documents_to_pages(make_empty_documents_df(spark)), str(archive_dir)
        )


def test_reads_third_party_archives_and_reports_corrupt_records(spark, tmp_path):
    http_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    warc_header = (
        b"WARC/1.0\r\nwarc-target-uri: whole\r\nContent-Type: application/http\r\n"
    )
    record = warc_header + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(http_response),
        http_response,
    )
    byte_ranges = {
        "whole": (4, len(record)),
        "cut": (4, 120),
        "outside": (4, 999),
        "unwanted": (0, 4),
    }
    index = "\n".join(
        f"key 2020 {json.dumps(dict(url=url, filename='a.warc', offset=str(offset), length=size))}"
        for url, (offset, size) in byte_ranges.items()
    ).encode()
    indexes = {
        "index.cdx.gz": (gzip.compress(index), zipfile.ZIP_STORED),
        "index.cdxj": (index, zipfile.ZIP_DEFLATED),
    }
    for name, (data, method) in indexes.items():
        with zipfile.ZipFile(tmp_path / f"{name} 100%.wacz", "w") as archive:
            archive.writestr(f"indexes/{name}", data, method)
            archive.writestr("archive/a.warc", b"junk" + record)

    records = read_records(
        build_index_entries(spark, tmp_path).filter("url != 'unwanted'")
    ).collect()

    expected = [("cut", None, True), ("outside", None, True), ("whole", b"abc", False)]
    actual = [(row.url, row.payload, bool(row.error)) for row in records]
    assert sorted(actual) == sorted(expected * 2)


def test_missing_central_directory_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.wacz").write_bytes(b"PK\x03\x04")

    with pytest.raises(PythonException, match="cut.wacz: There is no end"):
        build_index_entries(spark, tmp_path)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents_to_pages(make_empty_documents_df(spark)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_query_summarizes_every_page(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/pages.parquet").to_pydict()

    result_df = queries.archived_pages(spark, tiny_dir)

    expected = summarize_pages(dict(zip(table["page_id"], table["html"])))
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected
