"""Write web pages to WARC archives with an index, and read chosen records back.

Every task writes an archive of its own and returns one index row per record:
file, offset, length, URL and payload digest.  The index is a table, so a
selection is an ordinary query over it; only the byte ranges of the selected
records are read, neighbouring ones together.  Records are compressed one by
one, as the format asks, and a payload that occurs again becomes a ``revisit``
record that refers to its first page.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import aggregate_for_join
from ..session import scratch_path, stored
from .text import utf8

MIN_REVISIT_BYTES = 100
# Neighbouring ranges are read together across gaps of this many bytes, up to this many in all.
MAX_GAP = 64 * 1024
MAX_READ = 8 * 1024 * 1024
# Compressed bytes that one task reads, about.
TASK_BYTES = 1 << 24
COMPRESSION = 5

INDEX = (
    "page_id long, url string, file string, offset long, length long, "
    "payload_digest string, record_type string, refers_to long"
)
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the response's header lines but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    is_revisit = refers_to is not None
    block = http if is_revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.insert(3, f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if is_revisit:
        lines.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.insert(3, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The ``RECORDS`` columns of one uncompressed record, except the URL, which the index has."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.decode().rsplit("Content-Length: ", 1)[1])
    number = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    kind = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return number("WARC-Record-ID"), kind, number("WARC-Refers-To"), digest, size, payload if kind == "response" else None


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def _with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``, the smallest ``page_id`` with the same payload if that is another page."""
    small = pages.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    small = stored(small, "payload-digests")
    large = small.where(F.col("size") >= MIN_REVISIT_BYTES)
    first = aggregate_for_join(large, "digest", F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = large.join(first.where("n > 1"), "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    hashed = pages.withColumn("digest", F.sha2("payload", 256))
    return hashed.join(stored(revisits, "revisits"), ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, date: datetime | None = None) -> DataFrame:
    """Write all pages (``page_id``, ``url``, ``html``) and return the index of the records.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` is a response and the others revisit it; shorter
    payloads are always responses, as are pages without an id.  NULL html is
    an empty payload.  Archives lie in the shared checkpoint folder.  A task
    that is run again writes a new file, and the index names only files of
    tasks that finished.
    """
    root = scratch_path(pages.sparkSession, "warc")
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = _file_system(root)
        system.create_dir(folder, recursive=True)
        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, payload, digest, refers_to in batch.itertuples(index=False):
                    packed = gzip.compress(_record(page_id, url, payload, digest, refers_to, stamp), COMPRESSION, mtime=0)
                    out.write(packed)
                    kind = "response" if refers_to is None else "revisit"
                    ids = [None if i is None else int(i) for i in (page_id, refers_to)]
                    rows.append((ids[0], url, f"{root}/{name}", offset, len(packed), digest, kind, ids[1]))
                    offset += len(packed)
                yield _typed(rows, INDEX)

    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), utf8(F.col("html")).alias("payload"))
    # Ids travel as text: pandas would round whole numbers in a column with missing ones.
    ready = _with_revisits(source).select(
        F.col("page_id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string")
    )
    return stored(ready.mapInPandas(write, INDEX), "warc-index")


def _typed(rows: list[tuple], schema: str) -> pd.DataFrame:
    """A pandas frame whose whole numbers stay exact where some are missing."""
    names, kinds = zip(*[column.split() for column in schema.split(", ")], strict=True)
    frame = pd.DataFrame(rows, columns=list(names), dtype=object)
    return frame.astype({n: "Int64" for n, kind in zip(names, kinds, strict=True) if kind == "long"})


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that an index, or any selection of its rows, points at.

    Rows are sorted by place, and ranges that lie close together in one file
    are fetched by one read.  Returns ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` (of the full payload,
    also for revisits) and ``payload`` (NULL for revisits).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.reset_index(drop=True)
            first = 0
            while first < len(rows):
                file, begin = rows["file"][first], int(rows["offset"][first])
                last, end = first, begin
                while last < len(rows) and rows["file"][last] == file and rows["offset"][last] - end <= MAX_GAP and (
                    last == first or rows["offset"][last] + rows["length"][last] - begin <= MAX_READ
                ):
                    end = max(end, int(rows["offset"][last] + rows["length"][last]))
                    last += 1
                system, path = _file_system(file)
                with system.open_input_file(path) as source:
                    source.seek(begin)
                    data = source.read(end - begin)
                found = []
                for url, offset, length in rows.iloc[first:last][["url", "offset", "length"]].itertuples(index=False):
                    page_id, *rest = parse_record(gzip.decompress(data[offset - begin : offset - begin + length]))
                    found.append((page_id, url, *rest))
                yield _typed(found, RECORDS)
                first = last

    places = index.select("url", "file", "offset", "length")
    # The index is small, so the size of what it points at decides how many tasks read.
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, RECORDS)
