"""Positional inverted index over documents, and the benchmark passages found in it.

Documents are packed into segments of about ``SEGMENT_WORDS`` words.  A segment stores,
for every term, the sorted positions at which it occurs.  Segments are split by document,
so building the index moves no posting between machines, and a frequent word is spread
over all segments.

A test passage is looked up as windows of ``WINDOW`` words.  In each segment, a window's
posting lists are shifted by the words' offsets and intersected from the rarest term on,
which gives exact phrase matches; windows with a term the segment lacks are dropped at
once.  A proximity match needs each word within ``NEAR`` words of the rarest one.

Null documents have no words.  Test items without an id or a word take no part; repeated
items count once.  Test items are sent out in blocks of ``ITEMS_PER_BLOCK``.  Each row of
the documents gives one row, also where ids repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import stage

WINDOW = 10
NEAR = 15
SEGMENT_WORDS = 300_000
ITEMS_PER_BLOCK = 5_000

_random = np.random.default_rng(11)
# A random 64-bit value for each word byte, upper-case letters as lower-case; 0 for others.
BYTE_VALUES = _random.integers(1, 2**63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0
STEP = np.uint64(0x9E3779B97F4A7C15)

SEGMENT = "doc_ids binary, doc_starts binary, terms binary, term_starts binary, positions binary"
FOUND = "segment long, number int, doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>, near array<string>"


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts, and where each text's words start."""
    raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    values = BYTE_VALUES[raw]
    inside = np.concatenate([[False], values > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate([[0], np.searchsorted(starts, text_ends)]) if texts else np.zeros(1, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    values = values[values > 0]
    at = np.cumsum(lengths) - lengths
    place = np.arange(len(values)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(lengths.max(), STEP))
    mixed = np.add.reduceat(values * powers[place], at)
    mixed ^= mixed >> np.uint64(31)
    return mixed * STEP, first


def _segment(ids: list[int], texts: list[bytes]) -> list:
    terms, first = word_hashes(texts)
    order = np.argsort(terms, kind="stable").astype(np.uint32)
    ordered = terms[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    return [np.array(ids, np.int64), first.astype(np.uint32), ordered[heads], np.append(heads, len(ordered)).astype(np.uint32), order]


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: its documents, terms and postings as packed arrays."""
    schema = pa.schema([(c.split()[0], pa.binary()) for c in SEGMENT.split(", ")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in _segment(ids, texts)], schema=schema)
        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append((body.as_py() or "").encode())
                held += len(texts[-1])
                if held >= 6 * SEGMENT_WORDS:
                    yield flush()
                    ids, texts, held = [], [], 0
        if ids:
            yield flush()

    return docs.select(F.col(key).cast("long"), F.col(text)).where(F.col(key).isNotNull()).mapInArrow(pack, SEGMENT)


class TestWindows:
    """The windows of a block of test items, as hashed terms."""

    def __init__(self, items: list[tuple[str, str]]):
        hashes, first = word_hashes([text.encode() for _, text in items])
        found: dict[tuple, set[str]] = {}
        for (name, _), start, end in zip(items, first, first[1:]):
            own = hashes[start:end].tolist()
            for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
                found.setdefault(tuple(own[i:i + WINDOW]), set()).add(name)
        self.windows, self.items = list(found), [sorted(s) for s in found.values()]
        self.terms = np.unique(hashes)
        flat = np.searchsorted(self.terms, np.array([t for w in self.windows for t in w], np.uint64))
        self.starts = np.cumsum([0, *map(len, self.windows)])
        self.flat = flat


def _has(postings: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
    return postings[at] == wanted


def search_segment(tests: TestWindows, terms: np.ndarray, term_starts: np.ndarray, positions: np.ndarray, doc_starts: np.ndarray):
    """Yield (window number, exact start positions, positions of proximity matches)."""
    if not len(terms) or not tests.windows:
        return
    at = np.minimum(np.searchsorted(terms, tests.terms), len(terms) - 1)
    there = terms[at] == tests.terms
    frequency = np.where(there, term_starts[at + 1] - term_starts[at], 0)
    complete = np.minimum.reduceat(frequency[tests.flat], tests.starts[:-1]) > 0
    for w in np.flatnonzero(complete):
        own = tests.flat[tests.starts[w]:tests.starts[w + 1]]
        lists = [positions[term_starts[at[t]]:term_starts[at[t] + 1]] for t in own]
        rarest_first = np.argsort(frequency[own], kind="stable")
        r = rarest_first[0]
        begin = near = lists[r]
        begin = begin[begin >= r] - r
        for k in rarest_first[1:]:
            if len(begin):
                begin = begin[_has(lists[k], begin + k)]
            if len(near):
                after = np.minimum(np.searchsorted(lists[k], near), len(lists[k]) - 1)
                gap = np.minimum(np.abs(lists[k][after] - near), np.abs(lists[k][np.maximum(after - 1, 0)] - near))
                near = near[gap <= NEAR]
            elif not len(begin):
                break
        if len(begin):  # a phrase lies in one document
            doc = np.searchsorted(doc_starts, begin, "right")
            begin = begin[begin + len(own) <= doc_starts[doc]]
        if len(begin) or len(near):
            yield w, begin, near


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def search_index(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document: words, spans of matched words, items found as phrases and nearby."""
    spark = index.sparkSession
    items = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).where("item is not null and text is not null").distinct()
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    schema = pa.schema([
        ("segment", pa.int64()), ("number", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string()))])

    def search(tests) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    part = [np.frombuffer(batch.column(k)[i].as_buffer(), kind) for k, kind in enumerate(("<i8", "<u4", "<u8", "<u4", "<u4"))]
                    ids, starts, terms, term_starts, positions = (a.astype(np.int64) if a.dtype == np.uint32 else a for a in part)
                    spans, found, near = {}, {}, {}
                    for w, begin, close in search_segment(tests.value, terms, term_starts, positions, starts):
                        size = len(tests.value.windows[w])
                        for p, d in zip(begin.tolist(), (np.searchsorted(starts, begin, "right") - 1).tolist()):
                            spans.setdefault(d, []).append((p - int(starts[d]), p - int(starts[d]) + size))
                            found.setdefault(d, set()).update(tests.value.items[w])
                        for d in set((np.searchsorted(starts, close, "right") - 1).tolist()):
                            near.setdefault(d, set()).update(tests.value.items[w])
                    n = range(len(ids))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(ids), batch.column(5)[i].as_py())), pa.array(n, pa.int32()), pa.array(ids), pa.array(np.diff(starts)),
                        pa.array([_merged(spans.get(d, [])) for d in n], schema.field("spans").type),
                        pa.array([sorted(found.get(d, ())) for d in n], pa.list_(pa.string())),
                        pa.array([sorted(near.get(d, ())) for d in n], pa.list_(pa.string()))], schema=schema)

        return index.withColumn("segment", F.xxhash64("doc_ids", "positions", F.monotonically_increasing_id())).mapInArrow(run, FOUND)

    parts = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).collect()
        parts.append(search(spark.sparkContext.broadcast(TestWindows([(r["item"], r["text"]) for r in rows]))))
    if blocks == 1:
        return parts[0].drop("segment", "number")
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionAll(part)
    joined = whole.groupBy("segment", "number").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near")])
    return joined.drop("segment", "number")


def covered(spans: Column) -> Column:
    """Words in the union of sorted spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
    return F.aggregate(spans, start, lambda d, s: F.struct(
        (d["n"] + F.greatest(s["end"] - F.greatest(s["start"], d["to"]), F.lit(0))).alias("n"), F.greatest(d["to"], s["end"]).alias("to")))["n"]


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index ``docs``, then look up every window of every item of ``items``."""
    return search_index(stage(build_index(docs, key, text), "phrase_index"), items)
