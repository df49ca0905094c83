"""Derivative records of a web archive: for every stored HTTP response a
``metadata`` record with what the archive knows about it, and for every textual
one a ``conversion`` record with its plain text.  Both refer to the response by
its record id, and keep its target, date and digests."""

from __future__ import annotations

import codecs
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.common import text_slices

HIDING = re.compile(r"<!--|<(script|style|template|noscript|head)\b", re.I)
BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|blockquote|pre|hr)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
TITLE = re.compile(r"<title[^<>]*>", re.I)
TITLE_END = re.compile(r"</title", re.I)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
# Python's own codecs that are no character sets of pages.
NO_CHARSETS = ("idna", "punycode", "undefined", "unicode-escape", "raw-unicode-escape")
LINK = re.compile(r"<a\s[^<>]*?href\s*=\s*[\"']([^\"'>]+)", re.I)


def one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def shown(page: str) -> str:
    """``page`` without comments, scripts and other elements that are not shown.

    One scan forward: an end tag found missing once is not looked for again, so
    pages of unclosed tags take no longer than others.
    """
    kept, at, missing = [], 0, set()
    for found in HIDING.finditer(page):
        tag = (found[1] or "").lower()
        if found.start() < at or tag in missing:
            continue
        end = re.compile(rf"</{tag}\s*>" if tag else "-->", re.I).search(page, found.end())
        if end:
            kept += [page[at:found.start()], " "]
            at = end.end()
        else:
            missing.add(tag)
    return "".join([*kept, page[at:]])


def without(tags: re.Pattern[str], text: str, instead: str) -> str:
    """``text`` with its tags replaced; behind the last ``>`` there can be none."""
    last = text.rfind(">") + 1
    return tags.sub(instead, text[:last]) + text[last:]


def plain_text(page: str) -> str:
    """The text a reader sees, one line for each block of the page."""
    lines = (one_line(without(TAG, line, "")) for line in without(BREAK, shown(page), "\n").split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str | None:
    start = TITLE.search(page)
    end = start and TITLE_END.search(page, start.end())
    return one_line(page[start.end():end.start()]) if end else None


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields (names in lower case, repeated ones kept) and body."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *fields = head.decode("latin-1").split("\r\n")
    return status, [(k.strip().lower(), v.strip()) for k, sep, v in (f.partition(":") for f in fields) if sep], body


def unpacked(fields: dict[str, str], body: bytes) -> bytes:
    """The body without chunk marks and compression; as it is if they are broken."""
    try:
        if "chunked" in fields.get("transfer-encoding", "").lower():
            parts, at = [], 0
            while size := int(body[at:(start := body.index(b"\r\n", at))].split(b";")[0], 16):
                parts.append(body[start + 2:start + 2 + size])
                at = start + 4 + size
            body = b"".join(parts)
        for name in reversed(fields.get("content-encoding", "").lower().split(",")):
            if name.strip() in ("gzip", "x-gzip", "deflate"):
                raw = name.strip() == "deflate" and body[:1] != b"\x78"
                body = zlib.decompress(body, -15 if raw else 47)
    except (ValueError, zlib.error):
        pass
    return body


def decoded(body: bytes, charset: str) -> str:
    """The body as text; UTF-8 if the named character set is unknown."""
    try:
        codec = codecs.lookup(charset)
        return body.decode("utf-8" if codec.name in NO_CHARSETS else charset, "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def derive(headers: dict[str, str], block: bytes) -> list[tuple[str, dict[str, str], bytes]]:
    """``type, headers, block`` of the records made from one response."""
    status, listed, body = split_response(block)
    fields = dict(reversed(listed))
    body, kind = unpacked(fields, body), fields.get("content-type", "")
    charset = CHARSET.search(kind) or CHARSET.search(body[:1024].decode("latin-1"))
    text = decoded(body, charset[1] if charset else "utf-8")
    page = "html" in kind.lower()
    title = page_title(text) if page else None
    facts = [("http-status", status), *((f"http-{k}", v) for k, v in listed), *((f"source-{k.lower()}", v) for k, v in headers.items()),
             *([("title", title)] if title is not None else []), *(("outlink", one_line(x)) for x in (LINK.findall(text) if page else []))]
    made = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts).encode("utf-8", "replace"))]
    if page or kind.lower().startswith("text/"):
        made.append(("conversion", "text/plain; charset=utf-8", (plain_text(text) if page else text).encode("utf-8", "replace")))
    source = headers.get("WARC-Record-ID", "")
    kept = {k: headers[k] for k in ("WARC-Target-URI", "WARC-Date") if k in headers}
    records = []
    for name, content_type, out in made:
        records.append((name, {
            "WARC-Type": name, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}')}>", "WARC-Refers-To": source, **kept,
            **({"WARC-Source-Payload-Digest": headers["WARC-Payload-Digest"]} if "WARC-Payload-Digest" in headers else {}),
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(out).hexdigest()}", "Content-Type": content_type, "Content-Length": str(len(out))}, out))
    return records


def derivatives(responses: DataFrame, id_col: str = "page_id", headers_col: str = "headers", block_col: str = "block") -> DataFrame:
    """``id, type, headers, block``: one metadata record per response and one
    conversion record per response of a text type.

    ``headers`` maps WARC header names to values, ``block`` holds the HTTP
    response.  Record ids follow from the source's id, so a repeated run makes
    the same records, and repeated rows make repeated records.  A null block is
    an empty response, null headers are none.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
        for part in text_slices(batches, 2):
            rows = [
                (key, kind, list(made.items()), out)
                for key, headers, block in zip(*(part.column(i).to_pylist() for i in range(3)))
                for kind, made, out in derive({k: v for k, v in headers or [] if v is not None}, block or b"")]
            columns = zip(*rows) if rows else ([] for _ in kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "type", "headers", "block"])

    narrow = responses.select(F.col(id_col).cast("long"), F.col(headers_col).cast("map<string,string>"), F.col(block_col).cast("binary"))
    return narrow.mapInArrow(run, "id long, type string, headers map<string,string>, block binary")


def record_bytes(records: DataFrame) -> DataFrame:
    """``records`` with a column ``record``: the bytes of each WARC/1.1 record,
    ready to be written one after the other."""
    lines = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e.key, F.lit(": "), e.value, F.lit("\r\n"))), "")
    head = F.encode(F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n")), "UTF-8")
    return records.withColumn("record", F.concat(head, F.col("block"), F.encode(F.lit("\r\n\r\n"), "UTF-8")))
