"""Parse and decode the raw HTTP messages (RFC 9112) that crawlers store in WARC records."""

from __future__ import annotations

import codecs
import re
import zlib
from contextlib import suppress

# WARC field names can't contain a colon, so prefixed names never collide with them.
HTTP_PREFIX = "http:"

_END_OF_HEADERS = re.compile(rb"\n\r?\n")
_STATUS = re.compile(r"HTTP/[\d.]+ +(\d{3})")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# The HTML standard requires a charset declaration within this many bytes, and treats ASCII and Latin-1 as Windows-1252.
_CHARSET_SNIFF_BYTES = 1024
_CHARSET_SUPERSETS = {"ascii": "cp1252", "iso8859-1": "cp1252"}
# Servers send "deflate" both with and without a zlib header. The first option also handles gzip.
_ZLIB_WBITS_OPTIONS = (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the status and headers, keyed by HTTP_PREFIX plus the lowercase name, and the dechunked body."""
    raw_headers, body, *_ = *_END_OF_HEADERS.split(message, maxsplit=1), b""
    start_line, *lines = raw_headers.decode("latin-1").split("\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if status_match := _STATUS.match(start_line):
        headers["status"] = status_match[1]
    is_chunked = "chunked" in headers.get("transfer-encoding", "").lower()
    return {HTTP_PREFIX + name: value for name, value in headers.items()}, (
        _decode_chunked_body(body) if is_chunked else body
    )


def decode_page(
    body: bytes,
    content_type: str | None,
    content_encoding: str | None,
    max_inflated: int,
) -> str | None:
    """Decompress an HTTP body and decode it to text.

    Return None if the compression is unsupported or corrupt, or the body decompresses to more than `max_inflated`
    bytes. Charsets are tried in order: byte order mark, Content-Type header, in-page declaration, then UTF-8.
    """
    content = _inflate(body, (content_encoding or "identity").lower(), max_inflated)
    if content is None:
        return None
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(
        (content_type or "").encode()
    ) + _CHARSET.findall(content[:_CHARSET_SNIFF_BYTES])
    for label in [*bom_charsets, *map(bytes.decode, declared_charsets)]:
        with suppress(LookupError, UnicodeError):
            charset = codecs.lookup(label).name
            return (
                content.decode(_CHARSET_SUPERSETS.get(charset, charset), "replace")
                .encode(errors="replace")
                .decode()
            )
    return content.decode(errors="replace")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body with no leading chunk size is returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _inflate(body: bytes, encoding: str, max_inflated: int) -> bytes | None:
    if encoding == "identity":
        return body
    for wbits in (
        _ZLIB_WBITS_OPTIONS if encoding in ("gzip", "x-gzip", "deflate") else ()
    ):
        decompressor = zlib.decompressobj(wbits)
        with suppress(zlib.error):
            content = decompressor.decompress(body, max_inflated + 1)
            return (
                content if decompressor.eof and len(content) <= max_inflated else None
            )
    return None
