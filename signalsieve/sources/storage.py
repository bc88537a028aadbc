"""File operations using the Hadoop FileSystem API, for any storage backend Spark supports."""

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches data files, partition directories, markers, checksums and leftovers of interrupted writes.
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-[0-9].*|\w+=.*|_.*|\..*\.crc|\.spark-staging.*"
)


class MissingInputError(FileNotFoundError):
    """Raised when a required input path doesn't exist."""


class OverlapError(ValueError):
    """Raised when an output would overwrite an input, another output or unrelated files."""


def join_path(path: str, *parts: str) -> str:
    """Append components to ``path``. Unlike ``pathlib``, this preserves ``scheme://``."""
    return "/".join([str(path).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _open_input_stream(spark: SparkSession, path: str) -> closing:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return closing(fs.open(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file or directory, or a glob that matches one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if ``path`` doesn't exist, describing the input as ``what``."""
    if not exists(spark, path):
        raise MissingInputError(f"The {what} is missing: nothing at {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against its filesystem and working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _as_folder(spark: SparkSession, path: str) -> str:
    return join_path(qualify_path(spark, path), "")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any two paths are equal or nested, since overwriting one would destroy the other."""
    seen: list[str] = []
    for path in paths:
        qualified_path = _as_folder(spark, path)
        for other in seen:
            if qualified_path.startswith(other) or other.startswith(qualified_path):
                raise OverlapError(
                    f"{qualified_path} and {other} overlap; give each its own location"
                )
        seen.append(qualified_path)


def require_replaceable(path: str, by: DataFrame) -> None:
    """Raise unless ``path`` is missing, empty or holds only Spark output that ``by`` doesn't read.

    Spark's overwrite mode deletes everything at the target path before reading its input.
    """
    names = list_names(by.sparkSession, path)
    if not names:
        return
    for name in names:
        if not SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise OverlapError(
                f"{path} holds {name}, which is no earlier output; not replacing it"
            )
    output_uri = urlsplit(quote(_as_folder(by.sparkSession, path), safe=":/@"))
    for input_uri in map(urlsplit, by.inputFiles()):
        if input_uri[:2] == output_uri[:2] and unquote(f"{input_uri.path}/").startswith(
            unquote(output_uri.path)
        ):
            raise OverlapError(
                f"{path} holds the input, so it can't be replaced by the output"
            )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of files at ``path`` without reading them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    checksum = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(checksum)).first()[0] or "empty"


class ManagedFolder:
    """A uniquely named directory that is safe to delete. Cleanup only ever removes these."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self._spark = spark
        self.path = join_path(parent, f"{purpose}-{uuid.uuid4().hex}")

    def close(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def staging_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory next to ``path`` (same filesystem), deleted on exit."""
    parent = qualify_path(spark, path).rpartition("/")[0]
    with closing(ManagedFolder(spark, parent, ".staging")) as folder:
        yield folder.path


def atomic_replace(spark: SparkSession, staged: str, path: str) -> None:
    """Atomically replace ``path`` with the ``staged`` file so readers never see a partial write."""
    if exists(spark, path) and not is_file(spark, path):
        raise OverlapError(f"{path} is a folder; not replacing it by a file")
    (fs, source), (_, target) = (
        _get_filesystem_and_path(spark, qualify_path(spark, p)) for p in (staged, path)
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    if fs.getUri().getScheme() == "file":
        # Hadoop's local overwrite isn't atomic. Move the file and its checksum sidecar directly.
        checksum_paths = [
            hadoop.Path(p.getParent(), f".{p.getName()}.crc") for p in (source, target)
        ]
        for src, dst in ((source, target), checksum_paths):
            if os.path.exists(src.toUri().getPath()):
                os.replace(src.toUri().getPath(), dst.toUri().getPath())
        return
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, options)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content).encode())


def replace_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically replace a small JSON file, keeping the old content readable during the write."""
    with staging_beside(spark, path) as staging_dir:
        write_json(spark, join_path(staging_dir, "next.json"), content)
        atomic_replace(spark, join_path(staging_dir, "next.json"), path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file. Return None if it is missing or truncated by an interrupted write."""
    if not is_file(spark, path):
        return None
    with _open_input_stream(spark, path) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None
