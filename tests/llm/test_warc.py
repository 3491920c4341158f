"""Records derived from web responses. The responses are made up for the test, some damaged on purpose."""

from __future__ import annotations

import gzip
import json
import time

import pyarrow as pa
import pytest

from tripcast.llm import warc

PAGE = (
    "<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style><script>var t='</p>';</script></head><body>"
    "<p>One <b>two</b>\nthree<p>Caf&eacute;<br>x<!-- no <p>text</p> --><a href='/y?a=1&amp;b=2'>link</a></body>"
)


def response(body, kind="response", charset="utf-8", media="text/html", more=""):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {media}; charset={charset}\r\nX-A: 1\r\nX-A: 2\r\n{more}\r\n".encode() + body
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: http://x/\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_records_are_linked_and_keep_their_source(spark):
    rows = [(1, response(PAGE.encode())), (2, None), (3, response(b"", "request")), (4, b"damaged"), (5, response(b"")), (6, response("é".encode("latin-1"), charset="latin-1")), (7, response(b"<p", charset="none-such")), (None, response(b"<a<a<script>x"))]
    table = spark.createDataFrame([(*r, 0) for r in rows], "id long, record binary, content int")
    out = {(r.id, r.warc_type): r for r in warc.derive_records(table, "id").collect()}
    assert set(out) == {(i, t) for i in (1, 5, 6, 7, None) for t in ("metadata", "conversion")}
    text, about = out[1, "conversion"], out[1, "metadata"]
    assert text.content == "One two three\nCafé\nx\nlink"
    assert text.refers_to == about.refers_to == "<urn:a>" and text.record_id != about.record_id
    about = json.loads(about.content)
    assert about["title"] == "A & B" and about["links"] == ["/y?a=1&b=2"]
    assert about["headers"][1:] == [["X-A", "1"], ["X-A", "2"]] and about["status"] == "HTTP/1.1 200 OK"
    assert [out[i, "conversion"].content for i in (5, 6, 7, None)] == ["", "é", "", "x"]
    _, headers, block = warc.split_headers(bytes(text.record))
    headers = dict(headers)
    assert headers["WARC-Refers-To"] == "<urn:a>" and headers["WARC-Source-Payload-Digest"] == "sha1:ABC"
    assert block[: int(headers["Content-Length"])].decode() == text.content
    assert warc.derive_records(table.limit(0), "id").count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>x</title><body>text",
        "<head><meta charset=utf-8><title>a <b> c</title><style>p{}</style><p>text</p>",
        "<title>x</title><script>'</head>'</script>text",
        "<head><title>never closed<body>text<svg><title>x</title></svg>",
        "<head><title>x</title></head><template-card>text",
    ],
)
def test_text_after_a_head_that_is_not_closed(page):
    assert warc.plain_text(page) == "text"


GZIP = gzip.compress(PAGE.encode())


@pytest.mark.parametrize(
    ("raw", "text"),
    [
        *((response("<p>é".encode(), charset=c), "é") for c in ("undefined", "idna", "hex", "x" * 99)),
        (response(b"a +2AA- b", charset="utf-7"), "a"),
        (response(b"a \\ud800 b", charset="unicode_escape"), "a ? b"),
        (response(b"\x89PNG\r\n\x1a\n\0\0\0", media="image/png"), None),
        (response(b"a < b\r\n\r\nc", media="text/plain"), "a < b\nc"),
        (response(GZIP, more="Content-Encoding: gzip\r\n"), "One two three\nCafé\nx\nlink"),
        (response(PAGE.encode(), more="Content-Encoding: gzip\r\n"), "One two three\nCafé\nx\nlink"),
        (response(b"%x;a=b\r\n%b\r\n3\r\n" % (len(GZIP) - 3, GZIP[:-3]) + GZIP[-3:] + b"\r\n0\r\n\r\n", more="Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"), "One two three\nCafé\nx\nlink"),
        (response(b"stored unpacked", more="Transfer-Encoding: chunked\r\n"), "stored unpacked"),
        (response(b"?", more="Content-Encoding: br\r\n"), None),
        (response(b"x").replace(b"Content-Length: ", b"Content-Length: " + b"9" * 5000), "x"),
    ],
)
def test_odd_headers_and_bodies(raw, text):
    found = {kind: content for kind, _, _, _, _, content, _ in warc.derived(raw)}
    assert "metadata" in found
    if text == "a":  # what the damaged character becomes is left open
        assert found["conversion"].startswith("a ") and found["conversion"].endswith(" b")
    else:
        assert found.get("conversion") == text
    "".join(found.values()).encode()


@pytest.mark.parametrize("part", ["<a ", "<a '", "<title>", "<a href", "<!--", "<script>", "&#", "<a \"<a '"])
def test_damaged_markup_takes_no_longer_by_the_square(part):
    start = time.perf_counter()
    assert len(list(warc.derived(response(part.encode() * 300_000)))) == 2
    assert time.perf_counter() - start < 20


def test_batches_are_bounded():
    """Many records of middling size are not held together."""
    page = response(b"x" * 1_000_000)
    rows = pa.RecordBatch.from_pydict({"id": list(range(40)), "record": [page] * 40})
    out = list(warc.record_batches(iter([rows]), "id"))
    assert sum(b.num_rows for b in out) == 80 and max(b.nbytes for b in out) < 30_000_000
