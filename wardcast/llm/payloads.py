"""Extract plain text from HTTP payloads and, for HTML, the title, meta tags and links.

Every regex in this module runs in linear time, even on markup with unclosed tags.
"""

import codecs
import html
import math
import re
import zlib

import zstandard

PAGE_SCHEMA = (
    "text string, title string, metas array<struct<name: string, content: string>>, "
    "links array<struct<url: string, text: string>>, error string"
)

# HTML elements that start a new line in the extracted text.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure "
    "footer form h[1-6] header hr li main nav ol option p pre section table td th title tr ul"
)
_REST_OF_TAG = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""

_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template)(?![^<>]*/>)[\s>].*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{_BLOCK_ELEMENTS.replace(' ', '|')})(?![\w-]){_REST_OF_TAG}", re.I
)
_TAG = re.compile(rf"<[/!?]?[A-Za-z]{_REST_OF_TAG}")
_TITLE = re.compile(rf"<title\b{_REST_OF_TAG}([^<]*)", re.I)
_META = re.compile(rf"<meta\s({_REST_OF_TAG})", re.I)
_LINK = re.compile(rf"<a\s({_REST_OF_TAG})((?:[^<]++|<(?!/?a[\s>]))*+)", re.I)
_ATTRIBUTE = re.compile(
    r"""([^\s=]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_CHUNK_SIZE = re.compile(rb"\s*+([0-9A-Fa-f]++)[^\n]*+\n")

# Decompress in chunks of this size so the output limit is enforced before it is far exceeded.
_DECOMPRESS_CHUNK_BYTES = 1 << 10
# Magic bytes that mark the start of another gzip member or Zstandard frame.
_MAGIC_NUMBERS = (b"\x1f\x8b", b"\x28\xb5\x2f\xfd")


def read_payload(
    payload: bytes | None,
    content_type: str | None,
    codings: str | None,
    max_inflated_bytes: float = math.inf,
) -> dict:
    """Parse an HTML or plain-text payload into the fields of :data:`PAGE_SCHEMA`.

    Other media types return no fields. A truncated payload returns both partial text and an error.
    """
    media_type = (content_type or "text/html").partition(";")[0].strip().lower()
    if payload is None:
        return {"error": "the HTTP header does not end"}
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return {}
    warning = {}
    try:
        for encoding in reversed(re.findall(r"[\w-]+", (codings or "").lower())):
            payload, is_complete = _strip_encoding(
                payload, encoding, max_inflated_bytes
            )
            if not is_complete:
                warning = {"error": f"the {encoding} payload is cut off"}
        page = _decode_text(payload, content_type or "")
        return (
            {"text": page} if media_type == "text/plain" else _parse_html(page)
        ) | warning
    except (ValueError, zlib.error, zstandard.ZstdError) as error:
        return {"error": str(error)}


def _strip_encoding(
    payload: bytes, encoding: str, max_bytes: float
) -> tuple[bytes, bool]:
    """Decode one content or transfer encoding; return the result and whether it is complete."""
    if encoding == "identity" or not payload:
        return payload, True
    if encoding != "chunked":
        return _decompress(payload, encoding, max_bytes)
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(payload, position):
        if not int(size_match[1], 16):
            return b"".join(chunks), True
        position = min(size_match.end() + int(size_match[1], 16), len(payload))
        chunks.append(payload[size_match.end() : position])
    # Some crawlers de-chunk the body but leave the Transfer-Encoding header in place.
    return (b"".join(chunks), False) if chunks else (payload, True)


def _decompress(payload: bytes, encoding: str, max_bytes: float) -> tuple[bytes, bool]:
    output = bytearray()
    position = 0
    decompressor = _make_decompressor(payload, encoding)
    while not decompressor.eof and (
        chunk := payload[position : position + _DECOMPRESS_CHUNK_BYTES]
    ):
        output += decompressor.decompress(chunk)
        position += len(chunk) - len(decompressor.unused_data)
        if len(output) > max_bytes:
            raise ValueError("the payload inflates beyond the limit")
        if decompressor.eof and payload.startswith(_MAGIC_NUMBERS, position):
            decompressor = _make_decompressor(payload, encoding)
    return bytes(output), decompressor.eof


def _make_decompressor(payload: bytes, encoding: str):
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().decompressobj()
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported coding {encoding}")
    # Some servers send raw deflate without the RFC 1950 header (always a multiple of 31).
    has_header = payload[0] & 15 == 8 and int.from_bytes(payload[:2]) % 31 == 0
    is_raw = (
        encoding == "deflate"
        and not has_header
        and not payload.startswith(_MAGIC_NUMBERS)
    )
    return zlib.decompressobj(-zlib.MAX_WBITS if is_raw else zlib.MAX_WBITS | 32)


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode like a browser: by BOM, then header charset, then a charset in the first kilobyte."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    if payload.startswith(codecs.BOM_UTF8):
        return payload.decode("utf-8-sig", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        payload, 0, 1024
    )
    try:
        page = payload.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        page = payload.decode(errors="replace")
    # Some charsets can produce lone surrogates, which UTF-8 cannot encode.
    return page.encode(errors="replace").decode()


def _parse_html(page: str) -> dict:
    visible = _HIDDEN.sub("", page).replace("\n", " ")
    lines = map(
        _normalise_text, _TAG.sub("", _BLOCK_TAG.sub("\n", visible)).split("\n")
    )
    title = _TITLE.search(visible)
    metas = map(_parse_attributes, _META.findall(visible))
    links = (
        (_parse_attributes(tag).get("href"), label)
        for tag, label in _LINK.findall(visible)
    )
    return {
        "text": "\n".join(filter(None, lines)),
        "title": title and _normalise_text(title[1]),
        "metas": [
            (
                meta.get("name") or meta.get("property") or meta.get("http-equiv"),
                meta["content"],
            )
            for meta in metas
            if "content" in meta
        ],
        "links": [
            (url, _normalise_text(_TAG.sub("", label))) for url, label in links if url
        ],
    }


def _parse_attributes(tag: str) -> dict[str, str]:
    pairs = reversed(_ATTRIBUTE.findall(tag))
    return {name.lower(): html.unescape("".join(values)) for name, *values in pairs}


def _normalise_text(text: str) -> str:
    return text and " ".join(html.unescape(text).split())
