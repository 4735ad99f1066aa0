"""Decode HTTP response bodies and extract their visible text, title and links.

The regexes never backtrack, and unclosed constructs extend to the end of the input as they do in a
browser, so parsing takes linear time on any input.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from html import unescape
from itertools import pairwise
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"?+|=\s*+'[^']*+'?+|=)*+"""
_HIDDEN_TAGS = "script|style|noscript|template|title"
# Hidden elements can be self-closing in XHTML and SVG. Ignore "/>" if the next tag of that name is an end tag.
_SELF_CLOSING = r"(?<=/)>(?!(?:[^<]++|<(?!/?\1))*+</\1)"
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:{_SELF_CLOSING}|>?(.*?)(?:</\1\s*+>|\Z))"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,12}) *(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_TRAILERS = re.compile(rb"(?:[\w-]++:[^\n]*+\n)*+\s*+")
_GZIP_MAGIC = b"\x1f\x8b"
# zlib copies any input past the end of a gzip member, so small chunks keep payloads with many members fast.
_INFLATE_CHUNK_BYTES = 1 << 13

# Elements that start a new line of text.
BLOCK_TAGS = """address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr li main nav ol option p pre section table tr ul""".split()
_SEPARATORS = {
    f"{prefix}{name}": "\0" for name in BLOCK_TAGS for prefix in ("", "/")
} | {"td": " ", "th": " "}
# Maps each link element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


class Page(NamedTuple):
    """A parsed page. ``links`` holds (tag, unresolved URL) pairs; ``meta`` holds (name, content) pairs of meta tags."""

    text: str
    title: str | None = None
    language: str | None = None
    meta: tuple[tuple[str, str], ...] = ()
    links: tuple[tuple[str, str], ...] = ()


def parse_html(html: str) -> Page:
    """Extract the visible text, metadata and links from an HTML document.

    The text has one line per block element, with entities decoded and whitespace collapsed outside ``pre``.
    """
    parts = _MARKUP.split(html.replace("\0", "�"))
    tags = [tag and tag.lower() for tag in parts[3::5]]
    fragments = [""] * (2 * len(tags) + 1)
    fragments[::2], fragments[1::2] = parts[::5], [
        _SEPARATORS.get(tag, "") for tag in tags
    ]
    text = "\n".join(filter(None, _iter_text_lines(fragments, tags, parts[4::5])))

    titles = (
        content
        for name, content in zip(parts[1::5], parts[2::5])
        if content and name.lower() == "title"
    )
    title = next(titles, None)
    language = None
    meta = []
    links = []
    for tag, raw_attributes in zip(tags, parts[4::5]):
        if tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(raw_attributes).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append((tag, url))
        elif tag == "meta" and "name" in (
            attributes := _parse_attributes(raw_attributes)
        ):
            meta.append((attributes["name"], attributes.get("content", "")))
        elif tag == "html":
            language = language or _parse_attributes(raw_attributes).get("lang")
    return Page(
        text,
        title and _collapse_whitespace(unescape(title)),
        language,
        tuple(meta),
        tuple(links),
    )


def decode_payload(payload: bytes, content_type: str) -> str:
    """Decode a payload using its byte order mark, then the header or page charset, falling back to UTF-8."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        payload, 0, 1024
    )
    if (
        charset_match
        and not payload.startswith(codecs.BOM_UTF8)
        and charset_match[1].lower() != b"utf-8"
    ):
        try:
            return (
                payload.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            pass
    return payload.decode("utf-8-sig", "replace")


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning non-chunked bodies unchanged.

    Crawlers often decode the body without updating the header. A body is therefore treated as chunked
    only if it is well-formed through to the end, or up to a truncation after the first chunk.
    """
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks) if _TRAILERS.fullmatch(body, end) else body
        chunks.append(body[size_match.end() : end])
        if not (terminator := _CHUNK_END.match(body, end)):
            return b"".join(chunks) if end >= len(body) and chunks[1:] else body
        pos = terminator.end()
    return b"".join(chunks) if pos == len(body) else body


def decompress_payload(
    payload: bytes, content_encoding: str, limit: int | None = None
) -> bytes | None:
    """Decode the listed content encodings in reverse order. Return None if one is unsupported or corrupt.

    If ``limit`` is set, decompression stops after ``limit + 1`` bytes of output.
    """
    for encoding in map(str.strip, reversed(content_encoding.split(","))):
        if encoding in ("gzip", "x-gzip", "deflate"):
            inflated = _inflate(payload, 32 + zlib.MAX_WBITS, limit)
            payload = (
                _inflate(payload, -zlib.MAX_WBITS, limit)
                if inflated is None
                else inflated
            )
            if payload is None or limit is not None and len(payload) > limit:
                break
        elif encoding not in ("", "identity"):
            return None
    return payload


def _inflate(payload: bytes, wbits: int, limit: int | None) -> bytes | None:
    """Decompress a stream and any gzip members that follow it. Other trailing bytes are ignored as padding."""
    output = bytearray()
    pos = 0
    decompressor = zlib.decompressobj(wbits)
    while chunk := payload[pos : pos + _INFLATE_CHUNK_BYTES]:
        try:
            output += decompressor.decompress(
                chunk, 0 if limit is None else limit + 1 - len(output)
            )
        except zlib.error:
            return None
        pos += len(chunk) - len(decompressor.unused_data)
        if (
            limit is not None
            and len(output) > limit
            or decompressor.eof
            and not payload.startswith(_GZIP_MAGIC, pos)
        ):
            return bytes(output)
        if decompressor.eof:
            decompressor = zlib.decompressobj(wbits)
    return None


def _iter_text_lines(
    fragments: list[str], tags: list[str | None], attributes: list[str | None]
) -> Iterator[str]:
    """Yield lines of visible text. ``fragments`` alternates text and tag separators, with NUL marking a line break."""
    bounds, pre_depth = [0], 0
    for tag_index, tag in enumerate(tags if "pre" in tags else ()):
        opens_pre = tag == "pre" and not attributes[tag_index].endswith("/")
        closes_pre = tag == "/pre" and pre_depth > 0
        pre_depth += opens_pre - closes_pre
        if (opens_pre and pre_depth == 1) or (closes_pre and pre_depth == 0):
            bounds.append(2 * tag_index + 1)
    for segment_index, (start, end) in enumerate(pairwise([*bounds, len(fragments)])):
        segment = unescape("".join(fragments[start:end]))
        if segment_index % 2:
            yield segment.replace("\r\n", "\n").replace("\0", "\n").strip("\n")
        else:
            yield from map(_collapse_whitespace, segment.split("\0"))


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): unescape(double_quoted or single_quoted or unquoted).strip()
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _collapse_whitespace(line: str) -> str:
    return (
        line.strip()
        if line.isprintable() and "  " not in line
        else " ".join(line.split())
    )
