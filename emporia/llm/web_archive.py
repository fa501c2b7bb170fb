"""Web captures as WARC files, and a globally ordered index of them by external merging.

Writing: each capture becomes a WARC/1.1 record in gzipped files that Spark's own writer
commits, so a lost task leaves no half-written archive; offsets count unpacked bytes.  Of captures with equal payloads
of at least ``REVISIT_BYTES`` bytes, the one with the largest id is stored in full and
the others are revisit records that refer to it.

Indexing: every archive file is parsed once and leaves a run of index entries sorted by
URL key and time.  The runs are cut at common boundaries, and a loser tree merges the
pieces of each key range, which gives capture histories in global order without sorting
them anew.  Boundaries come from a bounded sample of entries and fall between single
captures, so one much-captured URL spreads over several ranges.

Null payloads count as empty, null URLs as the empty URL.  Rows with equal ids and equal
payloads get equal records.  Line breaks in URLs are written as spaces.
A capture without an id is left out, one without a time is dated 1970-01-01, in UTC as all
dates.  Ids may be any whole numbers.  Records are written and read one at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.tables import stage
from emporia.session import run_dir

REVISIT_BYTES = 1000
RECORDS_PER_FILE = 4_000
BYTES_PER_FILE = 256 * 1024 * 1024
ENTRIES_PER_RANGE = 50_000
BOUNDARY_SAMPLE = 20_000
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = ("url_key string, captured string, capture_id long, url string, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, file string, offset long, record_bytes long")


def write_archives(captures: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", captured: str | None = None) -> None:
    """Write one record per row; without a ``captured`` time column, ids alone give the order."""
    rows = captures.select(
        F.col(key).cast("long").alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", " ").alias("url"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
        F.coalesce(F.col(captured) if captured else F.lit(None), F.timestamp_seconds(F.lit(0))).alias("at"),
    ).where("id is not null").withColumn("digest", F.sha1("payload"))
    repeated = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("first") != F.col("id")
    line = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts], F.lit("\r\n"))
    size = F.octet_length("payload").cast("string")
    http = F.concat(line("HTTP/1.1 200 OK"), line("Content-Type: text/html; charset=utf-8"), line("Content-Length: ", size), F.lit("\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    kind = F.when(revisit, "revisit").otherwise("response")
    record = F.concat(
        line("WARC/1.1"), line("WARC-Type: ", kind), line("WARC-Record-ID: <urn:capture:", F.col("id").cast("string"), ">"),
        line("WARC-Target-URI: ", F.col("url")), line("WARC-Date: ", F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest: sha1:", F.col("digest")), line("Content-Type: application/http; msgtype=response"),
        F.when(revisit, F.concat(line("WARC-Profile: " + IDENTICAL), line("WARC-Refers-To: <urn:capture:", F.col("first").cast("string"), ">"))).otherwise(""),
        line("Content-Length: ", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    # Files have a bounded number of records and, by their mean length, of bytes.
    length = rows.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    records = max(1, min(RECORDS_PER_FILE, int(BYTES_PER_FILE / (length + 500))))
    # A record ends with two line ends, which the writer sets after each row.
    (rows.select(F.coalesce(record, F.lit("")).alias("value")).write.option("lineSep", END)
     .option("maxRecordsPerFile", records).option("compression", "gzip").text(folder))


def url_key(url: str) -> str:
    """Sort key with the host's labels reversed: ``com,example,www)/path``."""
    rest = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.strip(), flags=re.I)
    host, path = re.match(r"([^/?#]*)(.*)", rest, re.S).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + path.partition("#")[0]


def read_records(archive: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header fields and block of each record, one record at a time."""
    at = 0
    while line := archive.readline():
        fields, size = {}, len(line)
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError(f"the record at {at} has no end")
            name, _, value = line.decode()[:-2].partition(": ")
            fields[name], size = value, size + len(line)
        block = archive.read(int(fields["Content-Length"]))
        size += len(line) + len(block) + len(archive.read(len(END)))
        yield at, size, fields, block
        at += size


def _number(urn: str | None) -> int | None:
    return int(urn[len("<urn:capture:"):-1]) if urn else None


def _entry(file: str, at: int, size: int, fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != length):
        raise ValueError(f"damaged record at {at} of {file}")
    url = fields["WARC-Target-URI"]
    return (url_key(url), fields["WARC-Date"], _number(fields["WARC-Record-ID"]), url, fields["WARC-Type"], length, digest,
            _number(fields.get("WARC-Refers-To")), file, at, size)


def _table(entries: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*entries) if entries else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


ARROW_ENTRY = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in ENTRY.split(", "))])


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """A run of index entries per archive file, sorted by URL key, time and id."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                file = path.as_py()
                yield _table(sorted(_entry(file, *r) for r in read_records(gzip.open(BytesIO(content.as_py())))), ARROW_ENTRY)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(parse, ENTRY)


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, the root's winner leaves.

    After a winner leaves, only the matches on its own path to the root are played again.
    """

    def __init__(self, runs: list[list]):
        self.runs = [r for r in runs if r]
        self.at = [0] * len(self.runs)
        self.losers = [-1] * len(self.runs)
        self.winner = self._play(1) if self.runs else -1

    def _beats(self, a: int, b: int) -> bool:
        if self.at[a] >= len(self.runs[a]) or self.at[b] >= len(self.runs[b]):
            return self.at[a] < len(self.runs[a])
        return self.runs[a][self.at[a]] <= self.runs[b][self.at[b]]

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        if not self._beats(a, b):
            a, b = b, a
        self.losers[node] = b
        return a

    def __iter__(self) -> Iterator:
        while self.runs and self.at[self.winner] < len(self.runs[self.winner]):
            yield self.runs[self.winner][self.at[self.winner]]
            self.at[self.winner] += 1
            node = (self.winner + len(self.runs)) // 2
            while node:
                if not self._beats(self.winner, self.losers[node]):
                    self.winner, self.losers[node] = self.losers[node], self.winner
                node //= 2


def merge_runs(runs: DataFrame) -> DataFrame:
    """All entries in global order of ``range`` and ``place``: capture histories by URL key and time."""
    n = runs.count()
    order = ["url_key", "captured", "capture_id"]
    bounds = []
    if n > ENTRIES_PER_RANGE:
        sample = runs.where(F.pmod(F.xxhash64(*order), F.lit(1_000_000)) < int(1_000_000 * min(1, BOUNDARY_SAMPLE / n)) + 1).select(*order)
        keys = sorted(tuple(r) for r in sample.collect())
        ranges = min(-(-n // ENTRIES_PER_RANGE), len(keys))
        bounds = [keys[i * len(keys) // ranges] for i in range(1, ranges)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_left
        for batch in batches:
            own = list(zip(*(batch.column(c).to_pylist() for c in order)))
            yield batch.append_column("range", pa.array([bisect_left(bounds, k) for k in own], pa.int32()))

    def merge(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        file, offsets = rows["file"].to_pylist(), list(zip(*(rows[c].to_pylist() for c in order)))
        own: dict[str, list] = {}
        for i, (f, k) in enumerate(zip(file, offsets)):
            own.setdefault(f, []).append((*k, i))
        for run in own.values():
            run.sort()  # restores the run's order where the exchange mixed its pieces; linear on sorted input
        picked = [k[-1] for k in LoserTree(list(own.values()))]
        return rows.take(pa.array(picked, pa.int64())).append_column("place", pa.array(np.arange(len(picked)), pa.int64()))

    return runs.mapInArrow(cut, ENTRY + ", range int").groupBy("range").applyInArrow(merge, ENTRY + ", range int, place long")


def archive_and_index(captures: DataFrame, **columns) -> DataFrame:
    """Write ``captures`` to archives in the shared folder, read them back and merge their index."""
    spark = captures.sparkSession
    folder = run_dir(spark, "web_archive")
    write_archives(captures, folder, **columns)
    return merge_runs(stage(index_runs(spark, folder), "web_archive"))
