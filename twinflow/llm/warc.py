"""WARC derivatives: metadata and plain-text conversion records of captured pages."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinflow.llm.common import by_text_size

#: What a reader does not see. A head has no other text, and may lack its end tag, so it
#: is not removed as a whole.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)", re.S | re.I)
# A tag without an end reaches to the end of the page, so each byte is read once.
BREAK = re.compile(r"</?(?:head|body|p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|blockquote|pre|hr)\b[^>]*(?:>|\Z)", re.I)
TAG = re.compile(r"</?[A-Za-z!?][^>]*(?:>|\Z)")
TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)(.*?)(?:</title|\Z)", re.S | re.I)
LINKING = re.compile(r"<(a|img|link|iframe)\b([^>]*)(?:>|\Z)", re.I)
ADDRESS = re.compile(r"""\s(href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"[^\S\n]+")
COLUMNS = ("record_id", "warc_type", "refers_to", "target_uri", "header", "content", "source_digest", "block_digest")


def digest(block: bytes) -> str:
    """The form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def plain_text(page: str) -> str:
    """What a reader sees, one line per block element."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page))))
    lines = (SPACE.sub(" ", line).strip() for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def one_line(value: str) -> str:
    return " ".join(value.split())


def page_facts(page: str, uri: str, headers: list[tuple[str, str]]) -> str:
    """Fields of a metadata record: source headers, title and outgoing links."""
    visible = re.sub(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", " ", page, flags=re.S | re.I)
    fields = [(f"http-{name.lower()}", value) for name, value in headers]
    if title := TITLE.search(visible):
        fields.append(("title", html.unescape(title[1])))
    for tag, attributes in LINKING.findall(visible):
        if not (address := ADDRESS.search(attributes)):
            continue
        attribute, *values = address.groups()
        target = html.unescape(next((v for v in values if v), ""))
        try:
            target = urljoin(uri, target)
        except ValueError:  # such as an unclosed IPv6 address; the link stays as written
            pass
        fields.append(("outlink", f"{target} L {tag.lower()}/@{attribute.lower()}"))
    return "".join(f"{name}: {one_line(value)}\r\n" for name, value in fields)


def split_response(block: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """HTTP headers and body of a response block; without headers it is all body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return [], block
    lines = head.decode("latin-1").split("\r\n")[1:]
    return [(n.strip(), v.strip()) for n, colon, v in (line.partition(":") for line in lines) if colon], body


def without_chunks(body: bytes) -> bytes:
    """The body of a chunked message; what is cut off or damaged ends it."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return b"".join(parts) if parts else body  # stored without its chunks
        if size <= 0:
            break
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    else:
        if not parts:
            return body
    return b"".join(parts)


def unpacked(body: bytes, coding: str) -> bytes | None:
    """The body without one content coding, as far as it can be read; None for an unknown coding."""
    if coding in ("", "identity"):
        return body
    if coding == "zstd":
        reader = zstandard.ZstdDecompressor().decompressobj()
    elif coding in ("gzip", "x-gzip", "deflate"):
        # "deflate" comes with and without a zlib header.
        bare = coding == "deflate" and (len(body) < 2 or body[0] & 15 != 8 or int.from_bytes(body[:2], "big") % 31)
        reader = zlib.decompressobj(-15 if bare else 47)
    else:
        return None
    parts = []
    try:
        for at in range(0, len(body), 1 << 16):
            parts.append(reader.decompress(body[at:at + (1 << 16)]))
            if reader.eof:
                break
    except (zlib.error, zstandard.ZstdError):
        if not parts:
            return body  # stored without its coding
    return b"".join(parts)


def readable(body: bytes, fields: dict[str, str]) -> tuple[str, bool] | None:
    """The text of a body, and whether it is a page with tags; None if it is neither."""
    kind = fields.get("content-type", "").split(";")[0].strip().lower()
    if kind and not kind.startswith("text/") and kind != "application/xhtml+xml":
        return None
    for coding in reversed(fields.get("content-encoding", "").lower().split(",")):
        body = unpacked(body, coding.strip())
        if body is None:
            return None
    charset = re.search(r"charset=[\"']?([\w-]+)", fields.get("content-type", ""), re.I)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    return text, kind in ("", "text/html", "application/xhtml+xml")


def derive(record_id: str, uri: str, date: str, block: bytes) -> list[tuple]:
    """The metadata and, if it has text, the conversion record of one response."""
    headers, body = split_response(block)
    fields = {n.lower(): v for n, v in headers}
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = without_chunks(body)
    text, tagged = readable(body, fields) or (None, False)
    source, rows = digest(body), []
    for kind, content_type, content in (("metadata", "application/warc-fields", page_facts(text if tagged else "", uri, headers)),
                                        ("conversion", "text/plain; charset=UTF-8", plain_text(text) if tagged else text)):
        if content is None:
            continue
        data = content.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>"
        fields = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", record_id), ("WARC-Target-URI", one_line(uri)),
                  ("WARC-Date", date), ("WARC-Refers-To-Payload-Digest", source), ("WARC-Block-Digest", digest(data)),
                  ("Content-Type", content_type), ("Content-Length", str(len(data)))]
        header = "WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in fields if v)
        rows.append((own, kind, record_id, uri, header, data.decode(), source, digest(data)))
    return rows


def record_bytes(header: str, content: str) -> bytes:
    """A row of :func:`derivatives` as it stands in a WARC file."""
    return header.encode() + b"\r\n" + content.encode() + b"\r\n\r\n"


def derivatives(responses: DataFrame) -> DataFrame:
    """Records of each response: ``metadata``, and ``conversion`` if it is a page or plain text.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` (text) and ``block``, the
    HTTP response in bytes. Both records refer to the response by its ID and
    carry its payload digest; the metadata record also has its HTTP headers. IDs
    follow from the response's, so a repeated run makes the same records.
    Chunks and content codings are undone (gzip, deflate, zstd); the digest is that of the
    body without chunks. Other media types and codings have no conversion record.
    Nulls count as empty; equal responses give equal records.
    """
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "block"):
            rows = [r for source in zip(*(c.to_pylist() for c in batch.columns)) for r in derive(*source)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], list(COLUMNS))

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("record_id", "target_uri", "warc_date")]
    block = F.coalesce(F.col("block").cast("binary"), F.lit(b"")).alias("block")
    return responses.select(*text, block).mapInArrow(made, ", ".join(f"{c} string" for c in COLUMNS))
