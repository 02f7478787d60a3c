"""Parse an archived HTTP response into headers, digests, page text and links."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import zlib

Headers = list[tuple[str, str]]

# Maximum decompressed body size. Responses that exceed it are reported as errors.
MAX_BODY_BYTES = 256 << 20

# HTML elements that start a new line.
BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h[1-6] header hr li "
    "main nav ol option p pre section table td th title tr ul"
).split()

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_START = re.compile(rb"\s*+([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
# Each pattern also matches at the end of input, so an unclosed element is scanned only once.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
_TITLE = re.compile(rf"<title\b{_ATTRIBUTES}>?([^<]*)", re.I)
_ANCHOR = re.compile(rf"<a(\s{_ATTRIBUTES})", re.I)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.I)
_BLOCK_TAG = re.compile(rf"</?(?:{'|'.join(BLOCK_ELEMENTS)})\b{_ATTRIBUTES}>?", re.I)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_ATTRIBUTES}>?")


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, ordered headers and body."""
    blank_line = _HEAD_END.search(message)
    if not blank_line:
        raise ValueError("headers do not end")
    header_text = re.sub(
        r"\r?\n[ \t]+", " ", message[: blank_line.start()].decode(errors="replace")
    )
    start_line, *lines = header_text.split("\n")
    headers = [
        (name.strip(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    return start_line.strip(), headers, message[blank_line.end() :]


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def describe_response(record: bytes | None) -> dict:
    """Parse a response record. On failure, return the fields parsed so far with the error in `problem`."""
    result: dict = {}
    try:
        _parse_response(record or b"", result)
    except (ValueError, zlib.error) as error:
        result["problem"] = str(error)
    return result


def _parse_response(record: bytes, result: dict) -> None:
    if not record.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    _, headers, warc_body = split_message(record)
    warc_headers = headers_to_dict(headers)
    result.update(
        type=warc_headers.get("warc-type"),
        id=warc_headers.get("warc-record-id"),
        uri=warc_headers.get("warc-target-uri"),
    )
    content_length = warc_headers.get("content-length", "")
    if result["type"] != "response" or not result["id"]:
        raise ValueError("not a response with a record id")
    if not content_length.isdecimal() or int(content_length) > len(warc_body):
        raise ValueError("record is cut short")
    block = warc_body[: int(content_length)]
    result.update(headers=headers, date=warc_headers.get("warc-date"))
    result["block_digest"], result["digests_match"] = _verify_digest(
        block, warc_headers.get("warc-block-digest")
    )

    if not block.startswith(b"HTTP/"):
        raise ValueError("not an HTTP response")
    result["status_line"], result["http_headers"], body = split_message(block)
    http_headers = headers_to_dict(result["http_headers"])
    payload = (
        _decode_chunked(body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else body
    )
    declared_digest = warc_headers.get("warc-payload-digest")
    result["payload_digest"], digest_matches = _verify_digest(payload, declared_digest)
    # Crawlers differ on whether the payload digest includes the chunk framing.
    result["digests_match"] &= (
        digest_matches or _verify_digest(body, declared_digest)[1]
    )
    result.update(_parse_page(payload, http_headers))


def _verify_digest(content: bytes, declared_digest: str | None) -> tuple[str, bool]:
    """Return the declared digest and whether it matches `content`. Compute a SHA-1 digest if none is declared."""
    if not declared_digest:
        return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode(), True
    label, _, value = declared_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return declared_digest, False
    digest = hashlib.new(algorithm, content).digest()
    return declared_digest, value.upper().rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (chunk_header := _CHUNK_START.match(body, offset)) and (
        size := int(chunk_header[1], 16)
    ):
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks) if chunk_header or chunks else body


def _parse_page(payload: bytes, headers: dict[str, str]) -> dict:
    """Extract the text, title and links from HTML, or only the text from plain text. Skip other content types."""
    content_type = headers.get("content-type", "text/html")
    content_encoding = headers.get("content-encoding", "").lower()
    is_html = "html" in content_type.lower()
    if not is_html and not content_type.lower().startswith("text/plain"):
        return {}
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        payload = _decompress_payload(payload, content_encoding)
    elif content_encoding not in ("", "identity"):
        raise ValueError(f"unknown content encoding {content_encoding}")
    page = _decode_text(payload, content_type)
    if not is_html:
        return {"text": page}

    visible_html = _HIDDEN.sub("", page)
    title_match = _TITLE.search(visible_html)
    href_matches = filter(None, map(_HREF.search, _ANCHOR.findall(visible_html)))
    lines = html.unescape(
        _TAG.sub("", _BLOCK_TAG.sub("\n", visible_html.replace("\n", " ")))
    ).split("\n")
    return {
        "title": title_match and " ".join(html.unescape(title_match[1]).split()),
        "links": [html.unescape(match[match.lastindex]) for match in href_matches],
        "text": "\n".join(filter(None, (" ".join(line.split()) for line in lines))),
    }


def _decompress_payload(payload: bytes, content_encoding: str) -> bytes:
    """Decompress gzip or deflate. Like browsers, accept the raw deflate (no zlib wrapper) some servers send."""
    try:
        body = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
            payload, MAX_BODY_BYTES + 1
        )
    except zlib.error:
        if content_encoding != "deflate":
            raise
        body = zlib.decompressobj(-zlib.MAX_WBITS).decompress(
            payload, MAX_BODY_BYTES + 1
        )
    if len(body) > MAX_BODY_BYTES:
        raise ValueError("body is too large to inflate")
    return body


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to one in the first kilobyte (as browsers do), then UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    try:
        page = payload.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        page = payload.decode(errors="replace")
    # Some charsets can decode to unpaired surrogates, which are invalid in UTF-8.
    return page.encode(errors="replace").decode("utf-8-sig")
