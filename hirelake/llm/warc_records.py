"""Serialize and parse individual WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from hirelake.llm.warc_http import parse_message

# Magic bytes at the start of a record: the WARC version line or a gzip member header.
MAGIC = (b"WARC/1.", b"\x1f\x8b\x08")

_VERSION = re.compile(rb"WARC/1\.\d\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_LINE_BYTES = 1 << 24


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting header fields that are None and adding Content-Length."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_TERMINATOR
    )
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS) if compress else record


def find_record_end(file: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return the end offset of the record at `offset`, or None if no complete record starts there."""
    file.seek(offset)
    is_uncompressed = file.read(1) == b"W"
    file.seek(offset)
    if not is_uncompressed:
        return _find_gzip_member_end(file)
    fields = _read_header_fields(file)
    if (
        fields is None
        or (
            end := file.tell() + int(fields["content-length"]) + len(_RECORD_TERMINATOR)
        )
        > file_size
    ):
        return None
    file.seek(end - len(_RECORD_TERMINATOR))
    return end if file.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR else None


def parse_records(raw_bytes: bytes) -> Iterator[tuple[dict[str, str], bytes] | None]:
    """Yield (fields, payload) per record, with lowercase field names. On a malformed record, yield None and stop.

    For an HTTP message, the HTTP headers are merged into the fields and the body is the payload. Otherwise the
    payload is the entire content block.
    """
    content = (
        raw_bytes
        if raw_bytes.startswith(b"W")
        else zlib.decompress(raw_bytes, _GZIP_WBITS)
    )
    file = io.BytesIO(content)
    while file.tell() < len(content):
        fields = _read_header_fields(file)
        block = (
            file.read(min(int(fields["content-length"]), len(content)))
            if fields
            else b""
        )
        if fields is None or file.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            yield None
            return
        is_http = fields.get("content-type", "").startswith("application/http")
        headers, payload = parse_message(block) if is_http else ({}, block)
        yield fields | headers, payload


def _read_header_fields(file: BinaryIO) -> dict[str, str] | None:
    """Parse a record header up to the content block. Return None if it is malformed or lacks a valid Content-Length."""
    if not _VERSION.fullmatch(file.readline(16)):
        return None
    fields, name = {}, None
    while (line := file.readline(_MAX_LINE_BYTES)) != b"\r\n":
        if field_match := _FIELD.fullmatch(line):
            name = field_match[1].decode().lower()
            fields[name] = field_match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    return (
        fields
        if re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _find_gzip_member_end(file: BinaryIO) -> int | None:
    """Decompress a gzip member in chunks and return its end offset, or None if it is invalid or lacks the WARC prefix."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof and (chunk := file.read(4096)):
        try:
            prefix = (prefix + decompressor.decompress(chunk))[: len(MAGIC[0])]
        except zlib.error:
            return None
        if not MAGIC[0].startswith(prefix):
            return None
    return (
        file.tell() - len(decompressor.unused_data)
        if decompressor.eof and prefix == MAGIC[0]
        else None
    )
