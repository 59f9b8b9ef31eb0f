"""Derived WARC records: links to the source, digests and readable text."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time
import zlib

from twinflow.llm import warc

PAGE = ('<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><script>var t="</p>";</script>'
        '<p>One <b>two</b>&nbsp;three</p><a data-href="x" href="/next?a=1&amp;b=2">Go</a><br>5 < 6</body></html>')
HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Made-Up: 1\r\n\r\n"


def test_records_refer_to_their_source(spark):
    rows = [("<urn:uuid:1>", "http://h.example/p", "2026-01-05T00:00:00Z", (HEAD + PAGE).encode()), (None, None, None, None),
            ("<urn:uuid:2>", "http://[bad", "2026-01-05T00:00:00Z", b'<a href="x">\xff</a>' + b"<p>" * 20_000)]
    got = warc.derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary")).collect()
    assert len(got) == 6
    facts, text = got[0], got[1]
    assert (facts.warc_type, text.warc_type) == ("metadata", "conversion")
    assert text.content == "One two three\nGo\n5 < 6"
    assert facts.content == ("http-content-type: text/html; charset=utf-8\r\nhttp-x-made-up: 1\r\ntitle: A & B\r\n"
                             "outlink: http://h.example/next?a=1&b=2 L a/@href\r\n")
    source = "sha1:" + base64.b32encode(hashlib.sha1(PAGE.encode()).digest()).decode()
    for row in (facts, text):
        assert row.refers_to == "<urn:uuid:1>" and row.source_digest == source
        head, _, rest = warc.record_bytes(row.header, row.content).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[:int(fields["Content-Length"])]
        assert rest[len(block):] == b"\r\n\r\n" and block.decode() == row.content
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Block-Digest"] == warc.digest(block)
    assert len({r.record_id for r in got}) == 6


def test_head_without_end_tag():
    """HTML lets a page leave out the end of its head, and the start of its body."""
    head = '<html><head><meta charset="utf-8"><title>Not shown</title><style>p{}</style>'
    for rest in ("<body><p>One</p>two", "<p>One</p>two", "</head><body><p>One</p>two", "One<br>two"):
        assert warc.plain_text(head + rest) == "One\ntwo"


def conversion(fields: str, body: bytes) -> list[str]:
    """Contents of the conversion records of a response made up for the test."""
    block = f"HTTP/1.1 200 OK\r\n{fields}\r\n\r\n".encode() + body
    return [r[5] for r in warc.derive("<urn:uuid:1>", "http://h.example/", "", block) if r[1] == "conversion"]


def test_bodies_as_captured():
    page = "<p>One</p>two é".encode()
    packed = gzip.compress(page)
    chunks = b"".join(b"%x;made=up\r\n%s\r\n" % (len(packed[i:i + 7]), packed[i:i + 7]) for i in range(0, len(packed), 7)) + b"0\r\n\r\n"
    assert conversion("Content-Encoding: gzip", packed) == ["One\ntwo é"]
    assert conversion("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunks) == ["One\ntwo é"]
    assert conversion("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page) == ["One\ntwo é"]
    for deflated in (zlib.compress(page), zlib.compress(page)[2:-4]):
        assert conversion("Content-Encoding: deflate", deflated) == ["One\ntwo é"]
    assert conversion("Content-Type: text/plain", b"if a <b and c> d") == ["if a <b and c> d"]
    assert conversion("Content-Type: image/png", b"\x89PNG") == conversion("Content-Encoding: made-up", page) == []


def test_unclosed_tags_take_linear_time():
    began = time.process_time()
    for tag in ("<a ", "<p ", "<title>", "<a href", "<!-- "):
        warc.derive("", "", "", tag.encode() * 200_000)
    assert time.process_time() - began < 10
