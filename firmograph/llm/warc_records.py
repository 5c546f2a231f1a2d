"""Read and write the records of a WARC file (ISO 28500), parsing headers before payloads."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

# A gzip header with one extra field, "ML", that holds the total member length. Standard gzip
# readers ignore it; this reader uses it to skip a record without decompressing its payload.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0ML\x08\0"
_LENGTH_BYTES = 8
_GZIP_MAGIC = b"\x1f\x8b"

# Guard against decompression bombs, which some sites serve to crawlers.
MAX_INFLATED_BYTES = 64 << 20


class CorruptArchive(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


READ_ERRORS = (CorruptArchive, EOFError, gzip.BadGzipFile, zlib.error)


class Content(NamedTuple):
    """A record's payload. ``payload_encoding`` is set only if the payload is still compressed."""

    http_status: int | None
    payload_type: str | None
    payload: bytes
    payload_encoding: str | None = None


class Record(NamedTuple):
    """A record with headers keyed by lowercase name and its block still unread in ``stream``."""

    headers: dict[str, str]
    length: int
    stream: BinaryIO

    def content(self, max_inflated_bytes: int = MAX_INFLATED_BYTES) -> Content:
        """Read the block and decode its HTTP message. A non-HTTP block is used as the payload."""
        block = self.stream.read(self.length)
        if len(block) < self.length:
            raise CorruptArchive("a record is cut off")
        if not self.headers.get("content-type", "").startswith("application/http"):
            return Content(None, self.headers.get("content-type"), block)
        message = io.BytesIO(block)
        raw_status = b"".join(message.readline().split()[1:2])
        http_headers = _read_fields(message)
        status = (
            int(raw_status) if len(raw_status) == 3 and raw_status.isdigit() else None
        )
        body = message.read()
        encoding = http_headers.get("content-encoding", "").lower()
        if "chunked" in http_headers.get("transfer-encoding", "").lower():
            body = _decode_chunked(body)
        decompressed = _decompress_body(body, encoding, max_inflated_bytes)
        payload_and_encoding = (
            (body, encoding) if decompressed is None else (decompressed, None)
        )
        return Content(status, http_headers.get("content-type"), *payload_and_encoding)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read and unfold header fields up to the next blank line, keeping the last value per name."""
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip(" \t")
    return fields


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body as is if the crawler already did."""
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def _decompress_body(body: bytes, encoding: str, max_bytes: int) -> bytes | None:
    """Decompress an HTTP body.

    Return None if the encoding is unsupported, the data is corrupt or the output exceeds
    ``max_bytes``.
    """
    if not body or encoding in ("", "identity"):
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Servers may send DEFLATE data with a gzip header, a zlib header or no header.
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                decompressor = zlib.decompressobj(wbits)
                if (
                    len(data := decompressor.decompress(body, max_bytes + 1))
                    <= max_bytes
                    and decompressor.eof
                ):
                    return data
    return None


def _read_next_record(stream: BinaryIO) -> Record | None:
    while (version := stream.readline(64)) in (b"\r\n", b"\n"):
        continue
    if not version:
        return None
    headers = _read_fields(stream) if version.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchive(f"no valid record begins at {version!r}")
    return Record(headers, int(headers["content-length"]), stream)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a plain or gzipped file, skipping blocks the caller does not read."""
    while (prefix := file.read(len(_GZIP_MEMBER_HEADER) + _LENGTH_BYTES))[
        :-_LENGTH_BYTES
    ] == _GZIP_MEMBER_HEADER:
        size = int.from_bytes(prefix[-_LENGTH_BYTES:], "little")
        member = prefix + file.read(max(size - len(prefix), 0))
        if len(member) != size:
            raise CorruptArchive("a record is cut off")
        if record := _read_next_record(gzip.GzipFile(fileobj=io.BytesIO(member))):
            yield record

    file.seek(-len(prefix), io.SEEK_CUR)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_GZIP_MAGIC)
        else file
    )
    while record := _read_next_record(stream):
        block_end = stream.tell() + record.length
        yield record
        stream.seek(block_end - 1)
        if not stream.read(1):
            raise CorruptArchive("a record is cut off")


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, percent-encoding line breaks in headers to prevent header injection."""
    fields = (f"{name}: {value}" for name, value in headers.items())
    lines = (field.replace("\r", "%0D").replace("\n", "%0A") for field in fields)
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress data into a standalone gzip member with the member length in its header."""
    compressed = zlib.compress(data, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(data), len(data) % (1 << 32))
    size = len(_GZIP_MEMBER_HEADER) + _LENGTH_BYTES + len(compressed) + len(trailer)
    return b"".join(
        [
            _GZIP_MEMBER_HEADER,
            size.to_bytes(_LENGTH_BYTES, "little"),
            compressed,
            trailer,
        ]
    )
