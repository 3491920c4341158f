"""Derive metadata and plain-text records from archived web responses.

Each WARC response gives two records that refer to it by its id: ``metadata`` with its HTTP status and headers,
title and links, and ``conversion`` with its plain text, if it has text. Both keep the address, date and payload digest of the
source, and are whole WARC records: written one after another they make an archive.
"""

from __future__ import annotations

import contextlib
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

HIDDEN = ("script", "style", "template")
INLINE = frozenset("a abbr b bdi bdo cite code data em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# A hidden element that is not closed goes on to the end, a title only to the next tag. A head needs no rule: nothing
# in it but these has text, and its end tag may be left out. No part of a page is read more than twice.
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN)})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<title(?=[\s/>])[^>]*+>(?:[^<]*+(?:<(?!/?title\b)[^<]*+)*+</title\s*>|[^<]*)"
    r"|</?([a-z][a-z0-9]*)[^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
_TITLE = re.compile(r"<title(?=[\s/>])[^>]*+>((?:[^<]|<(?!/title\b))*+)(</title)?", re.I)
_ANCHOR = re.compile(r"""<a(?=[\s/])(?:[^<>"']|"[^"]*+"|'[^']*+')*+""", re.I)
_LINK = re.compile(r"""\bhref\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_SIZE = re.compile(r"[0-9]{1,18}", re.A)
MARKED_UP = ("text/html", "application/xhtml+xml", "application/xml", "text/xml", "")
#: A compressed body that grows beyond this many bytes is taken as unreadable.
MOST_BYTES = 1 << 28


def dechunked(body: bytes) -> bytes:
    """The body without the marks of chunked transfer; as it is if a mark is damaged, as when it was stored without."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at, at + 4096)
        size = body[at:line].partition(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
            return b"".join(out) if out and at >= len(body) else body
        n = int(size, 16)
        if n == 0:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + n])
        at = line + 2 + n + 2


def inflated(body: bytes, coding: str) -> bytes | None:
    """The body before it was compressed; as it is if it was not, as in archives that store it so. NULL if unreadable."""
    for name in reversed([c.strip() for c in coding.lower().split(",") if c.strip()]):
        if name in ("gzip", "x-gzip") and body[:2] == b"\x1f\x8b":
            windows = (31,)
        elif name == "deflate":
            windows = (15, -15)
        elif name in ("identity", "gzip", "x-gzip"):
            continue
        else:
            return None
        for window in windows:
            with contextlib.suppress(zlib.error):
                expand = zlib.decompressobj(window)
                out = expand.decompress(body, MOST_BYTES)
                if expand.unconsumed_tail:
                    return None
                body = out
                break
    return body


def decoded(body: bytes, charset: str | None) -> str:
    """Text under the character set named, or UTF-8 if there is none by that name or it does not hold text."""
    try:
        page = body.decode(charset or "utf-8", "replace")
    except (LookupError, ValueError):
        page = body.decode("utf-8", "replace")
    return page if page.isascii() else page.encode("utf-8", "replace").decode("utf-8")


def plain_text(page: str) -> str:
    """Visible text of a page, a line for each block; white space is collapsed."""
    bare = _TAG.sub(lambda m: "" if m[2] and m[2].lower() in INLINE else "\n", page.replace("\n", " ").replace("\r", " "))
    lines = (" ".join(line.split()) for line in html.unescape(bare).split("\n"))
    return "\n".join(line for line in lines if line)


def split_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers in order (repeated ones too) and what follows the empty line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs], rest


def record(kind: str, source: dict[str, str], content_type: str, block: bytes, digest: str) -> tuple[str, bytes]:
    """Id and bytes of a record derived from ``source``. The same source gives the same id each time."""
    rid = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + ' ' + source.get('warc-record-id', ''))}>"
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", rid),
        ("WARC-Refers-To", source.get("warc-record-id")),
        ("WARC-Target-URI", source.get("warc-target-uri")),
        ("WARC-Date", source.get("warc-date")),
        ("WARC-Source-Payload-Digest", digest),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    return rid, head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derived(raw: bytes) -> Iterator[tuple]:
    """(type, id, refers to, address, payload digest, text, record) of both records; none if this is no response."""
    version, pairs, rest = split_headers(raw)
    source = {k.lower(): v for k, v in pairs}
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return
    size = source.get("content-length", "")
    status, http, body = split_headers(rest[: int(size)] if _SIZE.fullmatch(size) else rest)
    digest = source.get("warc-payload-digest") or f"sha256:{hashlib.sha256(body).hexdigest()}"
    header: dict[str, str] = {}
    for name, value in http:
        header.setdefault(name.lower(), value)
    if "chunked" in header.get("transfer-encoding", "").lower():
        body = dechunked(body)
    kind = header.get("content-type", "").partition(";")[0].strip().lower()
    page, content = "", inflated(body, header.get("content-encoding", ""))
    readable = content is not None and (kind in MARKED_UP or kind.startswith("text/")) and (kind != "" or b"\0" not in content[:1024])
    if readable:
        charset = _CHARSET.search(header.get("content-type", ""))
        page = decoded(content, charset and charset[1])
    marked_up = readable and kind in MARKED_UP
    title = _TITLE.search(page) if marked_up else None
    about = {
        "status": status,
        "headers": http,
        "title": " ".join(html.unescape(title[1]).split()) if title and title[2] else None,
        "links": [html.unescape(m[1] or m[2] or m[3] or "") for a in _ANCHOR.finditer(page) if (m := _LINK.search(a[0]))] if marked_up else [],
    }
    text = plain_text(page) if marked_up else "\n".join(line for x in page.splitlines() if (line := " ".join(x.split())))
    records = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
    if readable:
        records.append(("conversion", "text/plain; charset=utf-8", text))
    for kind, content_type, text in records:
        rid, out = record(kind, source, content_type, text.encode("utf-8", "replace"), digest)
        yield kind, rid, source.get("warc-record-id"), source.get("warc-target-uri"), digest, text, out


FIELDS = ["warc_type", "record_id", "refers_to", "target_uri", "payload_digest", "content", "record"]


def record_batches(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The derived records, in batches of bounded size."""
    kinds = [*[pa.string()] * 6, pa.binary()]
    for batch in batches:
        rows, out, size = [], [], 0
        for row, raw in enumerate(batch.column("record")):
            for found in derived(raw.as_buffer().to_pybytes()) if raw.is_valid else ():
                rows.append(row)
                out.append(found)
                size += len(found[-1])
            if out and (size > 1 << 23 or row == batch.num_rows - 1):
                columns = [pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows)), *columns], [key, *FIELDS])
                rows, out, size = [], [], 0


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """The metadata and conversion record of every WARC response.

    ``responses`` needs ``record`` (binary, a whole WARC record with its headers) and the column named ``key``,
    which is carried along; other columns are ignored. Returns one or two rows per response: key, warc_type, record_id,
    refers_to, target_uri, payload_digest, content (JSON or plain text) and record (binary). Chunked and
    compressed bodies are unpacked first. A body that is not text, or in an unknown compression, gives metadata only.
    NULL records and records of other types give none; a response without a body gives empty text; repeated ones are
    repeated. A character set that is unknown or unfit counts as UTF-8, and what cannot be decoded is replaced.
    """
    kind = responses.schema[key].dataType.simpleString()
    return responses.select(key, "record").mapInArrow(
        partial(record_batches, key=key),
        f"{key} {kind}, warc_type string, record_id string, refers_to string, target_uri string, payload_digest string, content string, record binary",
    )
