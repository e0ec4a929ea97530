"""List the members of a ZIP file from its central directory, on any file system."""

import zlib
from collections.abc import Iterable, Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

STORED, DEFLATED = 0, 8

# Struct formats of the ZIP records. Fields the reader does not need are skipped as padding.
_EOCD = "<4s6xHLLH"
_ZIP64_LOCATOR = "<4s4xQ4x"
_ZIP64_EOCD = "<4s28xQQQ"
_DIRECTORY_ENTRY = "<4s4xHH8xLLHHH8xL"
_LOCAL_HEADER = "<4s22xHH"
_EXTRA_HEADER = "<HH"

_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFF_FFFF
_ENCRYPTED, _UTF8_NAME = 0x001, 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1024**2


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support range reads."""


class Member(NamedTuple):
    """A file in a ZIP archive, with the offset and size of its stored bytes."""

    name: str
    method: int
    offset: int
    size: int


def resolve_filesystem_and_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path for use in a task."""
    if uri.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_archive(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_filesystem_and_path(uri)
    return file_system.open_input_file(path)


def _fields(
    fmt: str, signature: bytes, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) < offset + calcsize(fmt) or not data.startswith(signature, offset):
        raise ArchiveError(f"a ZIP record {signature!r} is missing or cut off")
    return unpack_from(fmt, data, offset)[1:]


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    length = min(
        file.size(), calcsize(_ZIP64_LOCATOR) + calcsize(_EOCD) + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(length, file.size() - length)
    # The comment may contain the EOCD signature, so validate each match by its comment length.
    eocd_pos = len(tail) - calcsize(_EOCD) + 1
    while eocd_pos > 0 and (eocd_pos := tail.rfind(b"PK\5\6", 0, eocd_pos + 3)) >= 0:
        *directory_info, comment_length = _fields(_EOCD, b"PK\5\6", tail, eocd_pos)
        if eocd_pos + calcsize(_EOCD) + comment_length != len(tail):
            continue
        locator_pos = eocd_pos - calcsize(_ZIP64_LOCATOR)
        if locator_pos < 0 or not tail.startswith(b"PK\6\7", locator_pos):
            return tuple(directory_info)
        (offset,) = _fields(_ZIP64_LOCATOR, b"PK\6\7", tail, locator_pos)
        return _fields(
            _ZIP64_EOCD, b"PK\6\6", file.read_at(calcsize(_ZIP64_EOCD), offset)
        )
    raise ArchiveError("there is no ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while _SEE_ZIP64 in values:
        if len(extra) < calcsize(_EXTRA_HEADER):
            raise ArchiveError("a ZIP64 extra field is missing")
        header_id, size = unpack_from(_EXTRA_HEADER, extra)
        if header_id == _ZIP64_EXTRA:
            fmt = f"<{values.count(_SEE_ZIP64)}Q"
            zip64_values = iter(unpack_from(fmt, extra, calcsize(_EXTRA_HEADER)))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[calcsize(_EXTRA_HEADER) + size :]
    return values


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield every member listed in the central directory."""
    num_entries, size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(num_entries):
        flags, method, size, uncompressed_size, *lengths, header_offset = _fields(
            _DIRECTORY_ENTRY, b"PK\1\2", directory, pos
        )
        name_pos = pos + calcsize(_DIRECTORY_ENTRY)
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset], extra
        )
        # The local header has its own name and extra field, which may differ in length.
        local_lengths = _fields(
            _LOCAL_HEADER,
            b"PK\3\4",
            file.read_at(calcsize(_LOCAL_HEADER), header_offset),
        )
        yield Member(
            name,
            method,
            header_offset + calcsize(_LOCAL_HEADER) + sum(local_lengths),
            size,
        )


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated deflate or gzip streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's uncompressed bytes in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    chunks = (
        file.read_at(
            min(_CHUNK_BYTES, member.size - bytes_read), member.offset + bytes_read
        )
        for bytes_read in range(0, member.size, _CHUNK_BYTES)
    )
    return (
        chunks
        if member.method == STORED
        else decompress_chunks(chunks, -zlib.MAX_WBITS)
    )
