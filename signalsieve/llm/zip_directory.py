"""List the members of a ZIP or ZIP64 file and read their byte ranges, on any filesystem."""

import io
import re
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Signatures and struct formats from the ZIP specification; "x" skips unused fields.
END_OF_CENTRAL_DIR = b"PK\x05\x06", "<10xHIIH"
ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", "<32xQQQ"
CENTRAL_HEADER = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
LOCAL_HEADER = b"PK\x03\x04", "<26xHH"
ZIP64_EXTRA_FIELD_ID = 0x0001
ZIP64_SENTINEL = 0xFFFFFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x0001, 0x0800
STORED, DEFLATED = 0, 8
MAX_COMMENT_BYTES = 0xFFFF

READ_AHEAD_BYTES = 1 << 20


class BrokenArchiveError(ValueError):
    """Raised when a file is not a readable ZIP archive."""


class Member(NamedTuple):
    """A ZIP member occupying ``size`` bytes at ``offset``, with its compression ``method``."""

    name: str
    method: int
    offset: int
    size: int
    unpacked_size: int


class ByteRangeReader(io.RawIOBase):
    """A stream over a byte range of a file, with optional DEFLATE decompression."""

    def __init__(
        self, file: pa.NativeFile, start: int, end: int, inflate: bool = False
    ):
        self.file = file
        self.position = start
        self.end = end
        self.inflater = zlib.decompressobj(-zlib.MAX_WBITS) if inflate else None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflated(len(buffer)) if self.inflater else self._next(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def _next(self, size: int) -> bytes:
        size = min(size, self.end - self.position)
        data = self.file.read_at(size, self.position) if size > 0 else b""
        self.position += len(data)
        return data

    def _inflated(self, size: int) -> bytes:
        while not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self._next(size)
            if data := self.inflater.decompress(compressed, size):
                return data
            if not compressed and not self.inflater.eof:
                raise BrokenArchiveError("A deflated member is cut short")
        return b""


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def open_archive(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def open_range(
    file: pa.NativeFile, start: int, end: int, inflate: bool = False
) -> io.BufferedReader:
    """Open a byte range for sequential reads with a 1 MiB buffer."""
    return io.BufferedReader(
        ByteRangeReader(file, start, end, inflate), READ_AHEAD_BYTES
    )


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory without reading their data."""
    num_members, size, start = _locate_central_directory(file)
    directory = open_range(file, start, start + size)
    for _ in range(num_members):
        header = _unpack_record(
            CENTRAL_HEADER, directory.read(_record_size(CENTRAL_HEADER))
        )
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = header
        name = directory.read(name_size).decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        file_size, compressed_size, header_offset = _apply_zip64_extra(
            (file_size, compressed_size, header_offset), directory.read(extra_size)
        )
        directory.read(comment_size)
        if flags & ENCRYPTED_FLAG:
            raise BrokenArchiveError(f"{name} is encrypted")
        # The local header's name and extra field lengths can differ from the central directory's.
        offset = (
            header_offset
            + _record_size(LOCAL_HEADER)
            + sum(_read_record(LOCAL_HEADER, file, header_offset))
        )
        yield Member(name, method, offset, compressed_size, file_size)


def _record_size(layout: tuple[bytes, str]) -> int:
    return struct.calcsize(layout[1])


def _unpack_record(layout: tuple[bytes, str], data: bytes) -> tuple[int, ...]:
    if not data.startswith(layout[0]) or len(data) < _record_size(layout):
        raise BrokenArchiveError(f"Expected a record with the signature {layout[0]!r}")
    return struct.unpack_from(layout[1], data)


def _read_record(
    layout: tuple[bytes, str], file: pa.NativeFile, offset: int
) -> tuple[int, ...]:
    return _unpack_record(
        layout,
        file.read_at(_record_size(layout), offset) if offset < file.size() else b"",
    )


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's member count, size and offset."""
    max_tail_size = (
        _record_size(ZIP64_LOCATOR)
        + _record_size(END_OF_CENTRAL_DIR)
        + MAX_COMMENT_BYTES
    )
    tail = file.read_at(
        min(file.size(), max_tail_size), max(file.size() - max_tail_size, 0)
    )
    # The signature can also appear inside a comment. The real record's comment ends at EOF.
    for match in re.finditer(
        re.escape(END_OF_CENTRAL_DIR[0]),
        tail[
            : len(tail) - _record_size(END_OF_CENTRAL_DIR) + len(END_OF_CENTRAL_DIR[0])
        ],
    ):
        pos = match.start()
        *directory_info, comment_size = _unpack_record(
            END_OF_CENTRAL_DIR, tail[pos : pos + _record_size(END_OF_CENTRAL_DIR)]
        )
        if pos + _record_size(END_OF_CENTRAL_DIR) + comment_size == len(tail):
            locator = tail[max(pos - _record_size(ZIP64_LOCATOR), 0) : pos]
            if locator.startswith(ZIP64_LOCATOR[0]):
                return _read_record(
                    ZIP64_END_OF_CENTRAL_DIR,
                    file,
                    *_unpack_record(ZIP64_LOCATOR, locator),
                )
            return tuple(directory_info)
    raise BrokenArchiveError("There is no end of a central directory")


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace overflowed values, in order, with the 64-bit values from the ZIP64 extra field."""
    while ZIP64_SENTINEL in values:
        if len(extra) < 4:
            raise BrokenArchiveError("A member lacks its ZIP64 field")
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(ZIP64_SENTINEL)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + size :]
    return values
