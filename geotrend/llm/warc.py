"""WARC archives with a two-level capture index.

:func:`write` stores pages as gzipped WARC records, one member each, in archives under a shared
folder; of equal payloads one record is the response and the others revisit it.  :func:`index`
sorts the captures by reversed-host URL key into compressed blocks of ``BLOCK`` lines and keeps a
sparse directory with the first key of each block.  :func:`lookup` finds captures by binary search
in the directory, reads only the blocks that can hold them, and :func:`read` fetches records by
byte range.

Tasks write files of their own under unique names, and the tables of captures and index parts
name only the files of tasks that finished.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrend.functions.fence import once
from geotrend.llm.tables import column_type, text_of, written
from geotrend.session import new_run_dir

#: Captures in a block of the index.
BLOCK = 3000
#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 0
CAPTURES = ("key string, page_id {kind}, record_type string, archive string, offset long, length long")


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def url_key(url: Column) -> Column:
    """``http://www.example.org/a`` as ``org,example,www)/a``; null is empty."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?|[\x00-\x20]", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_replace(rest, r"^[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def capture_key(url: Column, page_id: Column) -> Column:
    """A capture's place in the index: its URL key, then its id."""
    return F.concat(url_key(url), F.lit(" "), F.coalesce(F.lpad(page_id.cast("string"), 20, "0"), F.lit("-")))


def record(url: str | None, page_id: object, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Page-ID: {json.dumps(page_id)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To-Page-ID: {json.dumps(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC headers, HTTP headers and payload."""
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    head, rest = data.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def write(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", revisit_bytes: int = REVISIT_BYTES,
          html: str = "html", url: str = "url", page_id: str = "page_id") -> DataFrame:
    """Write a record per row of ``pages`` under ``folder``; returns the captures.

    The payload is the html in UTF-8, null is empty.  Of equal payloads of at least
    ``revisit_bytes`` bytes, the page with the smallest id is the response (each of its rows, if
    it repeats) and the others revisit it.  Rows without an id revisit as well, unless none has one.
    """
    kind = column_type(pages, page_id)
    body = text_of(pages, html)
    rows = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), body.alias("html"),
                        once(F.sha1(body.cast("binary"))).alias("digest"), capture_key(pages[url], pages[page_id]).alias("key"))
    first = (rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id")))
    linked = rows.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", "key",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        system.create_dir(root, recursive=True)
        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                at, size, kinds = [], [], []
                for number, link, html_, digest, refers in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                    base32 = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                    data = gzip.compress(record(link.as_py(), number.as_py(), html_.as_py().encode("utf-8", "replace"), base32,
                                                refers.as_py(), date), 1)
                    out.write(data)
                    at.append(offset)
                    size.append(len(data))
                    kinds.append("revisit" if refers.is_valid else "response")
                    offset += len(data)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("page_id"), pa.array(kinds, pa.string()),
                     pa.array([name] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(size, pa.int64())],
                    names=["key", "page_id", "record_type", "archive", "offset", "length"])

    return written(linked.mapInArrow(run, CAPTURES.format(kind=kind)), "captures")


def index(captures: DataFrame, folder: str, block: int = BLOCK) -> DataFrame:
    """Write the sorted blocks under ``folder``; returns the index parts (first_key, last_key, part, directory, length).

    A part is one file: its blocks, then its directory, which lists each block's first key and
    byte range.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        system.create_dir(root, recursive=True)
        name, directory, lines, offset, last = f"index-{uuid.uuid4().hex}.cdx.gz", [], [], 0, ""
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            def flush() -> None:
                nonlocal offset, lines
                data = zlib.compress(json.dumps(lines).encode())
                out.write(data)
                directory.append((lines[0][0], offset, len(data)))
                offset, lines = offset + len(data), []

            for batch in batches:
                for line in zip(*(batch.column(c).to_pylist() for c in ("key", "archive", "offset", "length"))):
                    lines.append(line)
                    last = line[0]
                    if len(lines) == block:
                        flush()
            if lines:
                flush()
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
        if directory:
            yield pa.RecordBatch.from_pylist([{"first_key": directory[0][0], "last_key": last, "part": name,
                                               "directory": offset, "length": len(data)}])

    ordered = captures.repartitionByRange("key", "archive", "offset").sortWithinPartitions("key", "archive", "offset")
    return written(ordered.mapInArrow(run, "first_key string, last_key string, part string, directory long, length long"), "index-parts")


def lookup(keys: DataFrame, parts: DataFrame, folder: str) -> DataFrame:
    """Captures whose index key starts with a ``key`` of ``keys``: query, key, archive, offset, length.

    Give :func:`url_key` plus a space to find every capture of a URL, :func:`capture_key` for one.
    """
    # One row per index file, of which there are as many as index tasks.
    files = sorted(tuple(r) for r in parts.select("first_key", "last_key", "part", "directory", "length").collect())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        held: dict[tuple[str, int], list] = {}

        def fetch(part: str, offset: int, length: int) -> list:
            if (part, offset) not in held:
                if len(held) >= 8:  # queries come sorted, so old blocks are not needed again
                    held.pop(next(iter(held)))
                with system.open_input_file(f"{root}/{part}") as file:
                    held[part, offset] = json.loads(zlib.decompress(file.read_at(length, offset)))
            return held[part, offset]

        for batch in batches:
            found = []
            for query in batch.column("key").to_pylist():
                end = query + "\U0010ffff"
                for first, last, part, offset, length in files:
                    if first > end or last < query:
                        continue
                    directory = fetch(part, offset, length)
                    starts = [d[0] for d in directory]
                    for _, at, size in directory[max(0, bisect_left(starts, query) - 1):bisect_right(starts, end)]:
                        lines = fetch(part, at, size)
                        low = bisect_left(lines, query, key=lambda line: line[0])
                        while low < len(lines) and lines[low][0].startswith(query):
                            found.append((query, *lines[low]))
                            low += 1
            yield pa.RecordBatch.from_pylist([dict(zip(("query", "key", "archive", "offset", "length"), f)) for f in found], schema=shape)

    shape = pa.schema([("query", pa.string()), ("key", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    queries = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return queries.mapInArrow(run, "query string, key string, archive string, offset long, length long")


def read(found: DataFrame, folder: str, kind: str = "long") -> DataFrame:
    """Fetch records by byte range: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    A revisit has no payload of its own (null); its digest and length are those of the response.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        name, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for archive, offset, length in zip(*(batch.slice(start, 256).column(c).to_pylist() for c in ("archive", "offset", "length"))):
                    if archive != name:
                        name, file = archive, system.open_input_file(f"{root}/{archive}")
                    warc, http, payload = parsed(gzip.decompress(file.read_at(length, offset)))
                    revisit = warc["WARC-Type"] == "revisit"
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record in {archive} at {offset}")
                    rows.append({"page_id": json.loads(warc["WARC-Page-ID"]), "url": warc.get("WARC-Target-URI"),
                                 "record_type": warc["WARC-Type"], "refers_to": json.loads(warc.get("WARC-Refers-To-Page-ID", "null")),
                                 "payload_digest": digest, "payload_bytes": int(http["Content-Length"]),
                                 "payload": None if revisit else payload})
                yield pa.RecordBatch.from_pylist(rows, schema=shape)

    number = {"int": pa.int32(), "string": pa.string()}.get(kind, pa.int64())
    shape = pa.schema([("page_id", number), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", number),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    near = found.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return near.mapInArrow(run, f"page_id {kind}, url string, record_type string, refers_to {kind}, payload_digest string, "
                                "payload_bytes long, payload binary")


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives and their index in the shared folder."""
    return new_run_dir(pages.sparkSession, "warc")
