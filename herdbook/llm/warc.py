"""Derived WARC records: for every response, a metadata record and a plain-text conversion record.

Both name the response they come from, which links them. The metadata record keeps the HTTP headers, the digest of the source and the
page's title and links; the conversion record has its text. Record ids follow from the response's id, so a rerun
writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags whose contents are not shown, and tags that begin a new line.
HIDDEN = frozenset({"script", "style", "noscript", "template", "head"})
BREAKS = frozenset("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table article section header footer nav blockquote pre hr".split())
TAG = re.compile(r"<(?:(!--)|/?([a-zA-Z][a-zA-Z0-9]*)|[!/?])")
HREF = re.compile(r"""(?i)\bhref\s*=\s*["']?([^"'>\s]+)""")
TITLE = re.compile(r"(?i)<title\b")
CHARSET = re.compile(r"(?i)charset\s*=\s*\"?([\w.:-]+)")


class Page:
    """An HTML page, read once from start to end, so that the time grows with its size whatever is left open in it."""

    def __init__(self, page: str):
        self.page = page
        self.absent: set[str] = set()
        parts, self.links, at = [], [], 0
        while tag := TAG.search(page, at):
            parts.append(page[at:tag.start()])
            name, closing = (tag[2] or "").lower(), page[tag.start() + 1] == "/"
            if tag[1]:
                at = self._after("-->", tag.end()) or self._after(">", tag.end())
                parts.append(" ")
            elif name in HIDDEN and not closing and (end := self._after(f"</{name}", tag.end())):
                at = self._after(">", end)
                parts.append(" ")
            else:
                at = self._after(">", tag.end())
                if name in BREAKS:
                    parts.append("\n")
                elif name == "a" and not closing and at and (link := HREF.search(page, tag.end(), at)):
                    self.links.append(html.unescape(link[1]))
            if not at:  # a tag that never ends is text
                parts.append(tag[0])
                at = tag.end()
        lines = html.unescape("".join([*parts, page[at:]])).split("\n")
        #: The visible text, one line per block.
        self.text = "\n".join(line for line in (" ".join(x.split()) for x in lines) if line)

    def _after(self, end: str, start: int) -> int:
        """The place after the next ``end``, or 0 if there is none. What was once sought in vain isn't sought again."""
        if end in self.absent:
            return 0
        found = re.compile(re.escape(end) + (r"\b" if end[-1].isalpha() else ""), re.IGNORECASE).search(self.page, start)
        if not found:
            self.absent.add(end)
            return 0
        return found.end()

    def title(self) -> str:
        """The text of the first title that is closed."""
        self.absent, opened = set(), TITLE.search(self.page)
        start = opened and self._after(">", opened.end())
        end = start and self._after("</title", start)
        return " ".join(html.unescape(self.page[start:end - len("</title")]).split()) if end else ""


def whole_body(body: bytes) -> bytes:
    """A body that was sent in chunks, put together; as it is from where its marks make no sense."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at, at + 100)) > 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + size + 4
    return b"".join([*parts, body[at:]])


def unpacked(payload: bytes, encoding: str) -> bytes:
    """A compressed payload's content, as far as it can be read; nothing for methods other than gzip and deflate."""
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return b""
    for window in (47, -15):  # with a header, or bare
        reader = zlib.decompressobj(window)
        parts = []
        try:
            for at in range(0, len(payload), 1 << 16):
                parts.append(reader.decompress(payload[at:at + (1 << 16)]))
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return b""


def split_response(message: bytes) -> tuple[list[str], str, bytes]:
    """Status and header lines of an HTTP message, its text, and its payload as it was compressed."""
    head, gap, payload = message.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        head, payload = b"", message
    lines = head.decode("latin-1").split("\r\n") if head else []
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in reversed(lines[1:]))}
    if fields.get("transfer-encoding", "").lower().endswith("chunked"):
        payload = whole_body(payload)
    content = unpacked(payload, fields.get("content-encoding", "").lower())
    name = CHARSET.search(fields.get("content-type", ""))
    try:
        return lines, content.decode(name[1] if name else "utf-8", "replace"), payload
    except LookupError:
        return lines, content.decode("utf-8", "replace"), payload


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_records(response_id: str, uri: str, date: str, message: bytes) -> list[dict[str, str]]:
    """The metadata and the conversion record of one response."""
    lines, text, payload = split_response(message)
    page = Page(text)
    fields = [("source-status", lines[0])] if lines else []
    fields += [("source-header", line) for line in lines[1:]]
    fields += [("source-payload-digest", digest(payload)), ("title", page.title())]
    fields += [("outlink", link) for link in page.links]
    contents = {"metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields)),
                "conversion": ("text/plain; charset=utf-8", page.text)}
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response_id} {kind}')}>" for kind in contents}
    records = []
    for kind, (content_type, text) in contents.items():
        content = text.encode("utf-8", "replace")
        header = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": response_id,
                  "WARC-Target-URI": uri, "WARC-Date": date, "WARC-Block-Digest": digest(content),
                  "Content-Type": content_type, "Content-Length": str(len(content))}
        records.append({"record_id": ids[kind], "warc_type": kind, "refers_to": response_id, "target_uri": uri,
                        "block_digest": header["WARC-Block-Digest"], "content": content.decode(),
                        "header": "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items() if v)})
    return records


def derive(responses: DataFrame) -> DataFrame:
    """Two records per row of ``responses(record_id, target_uri, date, message)``; other columns are not used.

    ``message`` is the HTTP response as bytes; one without HTTP headers is taken as the payload alone. A row without a
    record id is left out, since nothing could refer to it; other nulls count as empty. Repeated rows give repeated
    records.
    """
    schema = "record_id string, warc_type string, refers_to string, target_uri string, block_digest string, content string, header string"
    columns = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                records = [record for row in batch.slice(first, 200).to_pylist() for record in derived_records(
                    row["record_id"], row["target_uri"] or "", row["date"] or "", row["message"] or b"")]
                yield pa.RecordBatch.from_pylist(records, schema=pa.schema([(c, pa.string()) for c in columns]))

    return responses.where("record_id is not null").select("record_id", "target_uri", "date", "message").mapInArrow(run, schema)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as uncompressed WARC files, one per partition."""
    (records.select(F.concat("header", F.lit("\r\n"), "content"))
     .write.option("lineSep", "\r\n\r\n").text(path))
