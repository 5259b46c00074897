"""Encode and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_START = b"\x1f\x8b\x08"
PLAIN_START = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
RECORD_START = re.compile(re.escape(GZIP_START) + b"|" + PLAIN_START)
GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 4
MAX_HEADER_BYTES = 1 << 20
READ_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


def encode_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, adding the block digest and content length to the given header fields."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in header_fields.items())]
    )
    record = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    if not compress:
        return record
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def iter_spans(archive: BinaryIO) -> Iterator[tuple[int, int, WarcRecord | None]]:
    """Yield ``(offset, length, record)`` for consecutive spans covering the archive, loading one at a time.

    Corrupt bytes are reported as a span with a ``None`` record that extends to the next valid record.
    """
    archive_size, offset = archive.seek(0, 2), 0
    while offset < archive_size:
        if parsed := _read_record_at(archive, offset, archive_size):
            end, record = parsed
        else:
            valid_offsets = (
                start
                for start in _iter_candidate_offsets(archive, offset + 1)
                if _read_record_at(archive, start, archive_size)
            )
            end = next(valid_offsets, archive_size)
            record = None
        yield offset, end - offset, record
        offset = end


def span_digest(archive: BinaryIO, offset: int, length: int) -> str:
    """Return the SHA-256 hex digest of a span's bytes as stored in the archive."""
    digest = hashlib.sha256()
    archive.seek(offset)
    for bytes_read in range(0, length, READ_BYTES):
        digest.update(archive.read(min(READ_BYTES, length - bytes_read)))
    return digest.hexdigest()


def _iter_candidate_offsets(archive: BinaryIO, offset: int) -> Iterator[int]:
    archive.seek(offset)
    while chunk := archive.read(READ_BYTES + len(PLAIN_START)):
        yield from (
            offset + match.start()
            for match in RECORD_START.finditer(chunk)
            if match.start() < READ_BYTES
        )
        if len(chunk) <= READ_BYTES:
            return
        offset = archive.seek(offset + READ_BYTES)


def _read_record_at(
    archive: BinaryIO, offset: int, archive_size: int
) -> tuple[int, WarcRecord] | None:
    """Return ``(end, record)`` for the record at ``offset``, or None if it is malformed or fails its digest check."""
    archive.seek(offset)
    data = archive.read(READ_BYTES)
    is_compressed = data.startswith(GZIP_START)
    if is_compressed:
        data, end = _inflate(archive, data)
    if not data.startswith(PLAIN_START):
        return None
    if not is_compressed and BLANK_LINE not in data:
        data += archive.read(MAX_HEADER_BYTES)

    header, _, body = data.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    length = int(fields["content-length"])
    if not is_compressed:
        end = offset + len(header) + length + 2 * len(BLANK_LINE)
        if end > archive_size:
            return None
        body += archive.read(max(end - archive.tell(), 0))
    record = WarcRecord(fields, body[:length])
    return (
        (end, record)
        if body.startswith(BLANK_LINE, length) and _has_valid_digest(record)
        else None
    )


def _inflate(archive: BinaryIO, data: bytes) -> tuple[bytes, int]:
    """Decompress the gzip member starting with ``data`` and return its content (empty if corrupt) and end offset."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    try:
        chunks = [decompressor.decompress(data)]
        while not decompressor.eof and (data := archive.read(READ_BYTES)):
            chunks.append(decompressor.decompress(data))
    except zlib.error:
        return b"", 0
    return b"".join(chunks) if decompressor.eof else b"", archive.tell() - len(
        decompressor.unused_data
    )


def _has_valid_digest(record: WarcRecord) -> bool:
    algorithm, _, expected = (
        record.fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm not in ("sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, record.block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
