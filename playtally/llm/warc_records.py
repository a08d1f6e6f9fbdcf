"""Encode and read WARC 1.1 records, either uncompressed or as one gzip member per record."""

import io
import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

# Gzip header prefix with an "sl" extra field. The member's compressed and uncompressed sizes
# follow it, so a reader can seek to the next record without decompressing this one.
SKIPPABLE_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
SIZES = "<II"
MEMBER_HEAD = len(SKIPPABLE_GZIP_HEADER) + 8

# Read sizes in bytes for headers and content blocks. Headers use small reads to avoid
# decompressing much of the block that follows.
HEADER_STEP, CHUNK = 512, 2**16


class CorruptArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def encode_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record, percent-encoding line breaks in headers to prevent header injection."""
    lines = [
        f"{name}: {value}" for name, value in (*headers, ("Content-Length", len(block)))
    ]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member that stores its own size in the header."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(SIZES, zlib.crc32(record), len(record))
    body = compressor.compress(record) + compressor.flush() + trailer
    return (
        SKIPPABLE_GZIP_HEADER
        + struct.pack(SIZES, MEMBER_HEAD + len(body), len(record))
        + body
    )


class RecordReader:
    """Reads a seekable WARC file. Call ``next_headers``, then ``read_block`` or ``skip_block``."""

    def __init__(self, file: BinaryIO):
        is_gzipped = file.read(2) == SKIPPABLE_GZIP_HEADER[:2]
        file.seek(0)
        self.stream = _GzipStream(file) if is_gzipped else _UncompressedStream(file)
        self.block_size = 0

    def next_headers(self) -> dict[str, str] | None:
        """Return the next record's headers keyed by lowercase name, or None at end of file."""
        while (line := self.stream.readline()).isspace():
            pass
        if not line:
            return None
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("A record does not start with a WARC version.")
        headers, name = {}, None
        while line := self.stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record has no length.")
        self.block_size = int(headers["content-length"])
        return headers

    def read_block(self) -> bytes:
        block = self.stream.read(self.block_size)
        if len(block) < self.block_size:
            raise CorruptArchiveError("The last record is cut off.")
        return block

    def skip_block(self) -> None:
        self.stream.skip(self.block_size)


class _UncompressedStream:
    def __init__(self, file: BinaryIO):
        self.file = file
        self.read = file.read
        self.readline = file.readline

    def skip(self, size: int) -> None:
        self.file.seek(size, io.SEEK_CUR)


class _GzipStream:
    """A stream over concatenated gzip members that decompresses only on demand."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.ready = bytearray()
        self.inflater = None
        self.packed = b""
        # The current member's end offset and bytes left to decompress, if its header stores sizes.
        self.member_end, self.member_left = None, 0

    def readline(self) -> bytes:
        search_start = 0
        while (end := self.ready.find(b"\n", search_start)) < 0:
            search_start = len(self.ready)
            if not self._inflate(HEADER_STEP):
                return self.read(search_start)
        return self.read(end + 1)

    def read(self, size: int) -> bytes:
        while len(self.ready) < size and self._inflate(size - len(self.ready)):
            pass
        data = bytes(self.ready[:size])
        del self.ready[:size]
        return data

    def skip(self, size: int) -> None:
        if self.member_end and len(self.ready) + self.member_left == size + len(
            BLANK_LINE
        ):
            self.file.seek(self.member_end)
            self.ready.clear()
            self.inflater = self.member_end = None
            return
        while size and (skipped := self.read(min(size, CHUNK))):
            size -= len(skipped)

    def _inflate(self, size: int) -> bool:
        """Decompress up to ``size`` bytes into the ``ready`` buffer. Return False at end of file."""
        if (self.inflater is None or self.inflater.eof) and not self._open_member():
            return False
        compressed = self.packed or self.file.read(min(size, CHUNK) + HEADER_STEP)
        try:
            decompressed = self.inflater.decompress(compressed, size)
        except zlib.error as error:
            raise CorruptArchiveError("A gzip member is corrupt.") from error
        if not (compressed or decompressed or self.inflater.eof):
            raise CorruptArchiveError("The last gzip member is cut off.")
        self.ready += decompressed
        self.packed = self.inflater.unconsumed_tail
        self.member_left -= len(decompressed)
        return True

    def _open_member(self) -> bool:
        start = self.file.seek(
            -len(self.inflater.unused_data) if self.inflater else 0, io.SEEK_CUR
        )
        header = self.packed = self.file.read(MEMBER_HEAD)
        self.inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        self.member_end = None
        if (
            len(header) == MEMBER_HEAD
            and header[3] & 4
            and header[10:16] == SKIPPABLE_GZIP_HEADER[10:]
        ):
            compressed_size, self.member_left = struct.unpack(
                SIZES, header[len(SKIPPABLE_GZIP_HEADER) :]
            )
            self.member_end = start + compressed_size
        return bool(header)
