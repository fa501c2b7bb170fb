"""Similarity join of texts on five-word shingles by chosen paths.

Texts with the same set of shingles form one set, however many copies there are.  Two
sets are linked when their Jaccard similarity is at least ``SIMILAR``.

* Path: in each of several independent runs, a set follows the tokens that random orders
  of all shingles put first in it.  Sets that agree on a token share a bucket; a bucket
  with more than ``SMALL`` sets is split by the next token, up to ``DEPTH`` times.  Similar
  sets stay together with chance ``SIMILAR`` at each split, so as many runs are made as
  the target recall needs at full depth.
* Bucket: sets are compared by signature with a few leaders among them.  Every set has a
  leader close to it and is tied to all leaders that a similar set could belong to, so
  ties connect whatever is similar without listing pairs.
* Check: within each tied group, shingle sets are intersected exactly, in tiles of at most
  ``TILE`` by ``TILE`` sets.  Only these exact links count.

Texts of fewer than five words have one shingle of all their words.  Texts without words,
null ones included, are alone in their class.  Rows with equal ids each give a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.components import components
from emporia.llm.phrase_index import word_hashes
from emporia.llm.tables import stage

WORDS = 5
SIMILAR = 0.8
RECALL = 0.995
DEPTH = 3
SMALL = 100
SIGNATURE = 96
TILE = 1000
RUNS = ceil(log(1 - RECALL) / log(1 - SIMILAR ** DEPTH))
CLOSE, NEAR = 0.85, 0.45  # signature agreement that a leader covers, and that ties a set to it
MULTIPLIERS = np.random.default_rng(23).integers(1, 2**63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin."""
    words, first = word_hashes([(t or "").encode() for t in texts])
    lengths = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(first[1:], lengths) - np.arange(len(words))  # words from here to the text's end
    starts = (left >= WORDS) | (np.arange(len(words)) == first[:-1][owner]) if len(words) else np.zeros(0, bool)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    mixed = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k:k + len(words)], np.uint64(k))
    mixed ^= mixed >> np.uint64(31)
    mixed, owner = mixed[starts], owner[starts]
    order = np.lexsort((mixed, owner))
    mixed = mixed[order]
    new = np.ones(len(mixed), bool)
    new[1:] = (mixed[1:] != mixed[:-1]) | (owner[1:] != owner[:-1])
    return mixed[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_names(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, 0 for empty ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles * (shingles >> np.uint64(7) | np.uint64(1)))])
    names = sums[first[1:]] - sums[first[:-1]]
    return np.where(np.diff(first) > 0, names | np.uint64(1), np.uint64(0)).view(np.int64)


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each non-empty set, the least value under each of ``SIGNATURE`` random orders."""
    begins = first[:-1][np.diff(first) > 0]
    return np.stack([np.minimum.reduceat(((shingles * m) >> np.uint64(32)).astype(np.uint32), begins) for m in MULTIPLIERS], 1)


def describe_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(doc_id, set, signature) per document; ``signature`` is an array of ints."""
    schema = pa.schema([("doc_id", pa.int64()), ("set", pa.int64()), ("signature", pa.list_(pa.int32()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                shingles, first = shingle_sets(some.column(1).to_pylist())
                names = set_names(shingles, first)
                there = np.diff(first) > 0
                found = signatures(shingles, first) if there.any() else np.zeros((0, SIGNATURE), np.uint32)
                offsets = np.concatenate([[0], np.cumsum(there) * SIGNATURE]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.view(np.int32).ravel()))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(names), lists], schema=schema)

    rows = docs.select(F.col(key).cast("long"), F.col(text)).where(F.col(key).isNotNull())
    return rows.mapInArrow(describe, "doc_id long, set long, signature array<int>")


def choose_paths(sets: DataFrame) -> DataFrame:
    """(set, bucket) for every bucket of at least two sets in which a set ends."""
    value = lambda run, level: F.element_at("signature", run * DEPTH + level + 1)
    runs = F.array(*[F.struct(F.lit(r).alias("run"), F.array(*[value(r, d) for d in range(DEPTH)]).alias("tokens")) for r in range(RUNS)])
    open_ = sets.select("set", F.explode(runs).alias("r")).select("set", "r.tokens", F.xxhash64("r.run", F.col("r.tokens")[0]).alias("bucket"))
    done = []
    for level in range(1, DEPTH + 1):
        sizes = open_.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        held = stage(open_.join(sizes, "bucket"), "similar_texts")
        last = level == DEPTH
        done.append((held if last else held.where(F.col("size") <= SMALL)).select("set", "bucket"))
        if not last:
            open_ = held.where(F.col("size") > SMALL).select("set", "tokens", F.xxhash64("bucket", F.col("tokens")[level]).alias("bucket"))
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionAll(part)
    return whole


def tie_bucket(signature: np.ndarray) -> tuple[list[int], list[int]]:
    """Ties (member, leader) of one bucket, by position; fewer than it has sets.

    A tie inside a group that is already connected adds nothing and is left out.
    """
    open_, group = np.ones(len(signature), bool), np.arange(len(signature))
    members, leaders = [], []
    while open_.any():
        leader = int(open_.argmax())
        agree = (signature == signature[leader]).mean(1)
        open_ &= agree < CLOSE
        open_[leader] = False
        near = np.flatnonzero((agree >= NEAR) & (group != group[leader]))
        if len(near):
            joined, first = np.unique(group[near], return_index=True)
            members += near[first].tolist()
            leaders += [leader] * len(first)
            group[np.isin(group, joined)] = group[leader]
    return members, leaders


def tie_buckets(rows: pa.Table) -> pa.Table:
    """Ties of all buckets dealt to one task."""
    name, bucket = rows["set"].to_numpy(), rows["bucket"].to_numpy()
    signature = rows["signature"].combine_chunks().flatten().to_numpy().reshape(-1, SIGNATURE)
    order = np.lexsort((name, bucket))
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for own in np.split(order, edges):
        members, leaders = tie_bucket(signature[own])
        a.append(name[own[members]])
        b.append(name[own[leaders]])
    a, b = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
    return pa.table({"a": a, "b": b})


def link_tile(names: np.ndarray, copies: np.ndarray, shingles: np.ndarray, first: np.ndarray, left: np.ndarray, right: np.ndarray, same: bool):
    """Exact links between the ``left`` and ``right`` sets: links of each set, and ties that connect them."""
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(names)), sizes)
    _, column, held = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        some = slice(*np.searchsorted(column, [at, at + width]))
        table = np.zeros((len(names), width), np.float32)
        table[owner[some], column[some] - at] = 1
        common += table[left] @ table[right].T
    linked = common >= SIMILAR * (sizes[left][:, None] + sizes[right] - common) - 1e-3
    if same:
        np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    counts = np.zeros(len(names), np.int64)
    counts[left] += linked @ copies[right]
    if not same:
        counts[right] += linked.T @ copies[left]
    # ties: each set to the smallest it reaches, repeated until nothing changes
    label, a, b = np.arange(len(names)), left[a], right[b]
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (before == label).all():
            break
    return counts, label


def check_tiles(rows: pa.Table) -> pa.Table:
    """Exact links within all tiles dealt to one task: (set, root, links)."""
    tile, side, names = rows["tile"].to_numpy(), rows["side"].to_numpy(), rows["set"].to_numpy()
    copies = rows["copies"].to_numpy()
    order = np.lexsort((names, tile))
    out = [[np.zeros(0, np.int64)] for _ in range(3)]
    for own in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
        shingles, first = shingle_sets(rows["text"].take(pa.array(own)).to_pylist())
        # rows that share the id of a wanted text have other sets, or the same one again
        good = (set_names(shingles, first) == names[own]) & np.concatenate([[True], names[own][1:] != names[own][:-1]])
        keep = np.repeat(good, np.diff(first))
        first = np.concatenate([[0], np.cumsum(np.diff(first)[good])])
        shingles, own = shingles[keep], own[good]
        left, right = np.flatnonzero(side[own] != 1), np.flatnonzero(side[own] != 0)
        counts, label = link_tile(names[own], copies[own], shingles, first, left, right, same=bool((side[own] == 2).any()))
        for column, values in zip(out, (names[own], names[own][label], counts)):
            column.append(values)
    return pa.table(dict(zip(("set", "root", "links"), map(np.concatenate, out))))


def similar_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links) per document: its class's smallest id and how many documents it is linked to."""
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    described = stage(describe_sets(docs, key, text), "similar_texts")
    sets = stage(described.where("set != 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature")), "similar_texts")
    paths = choose_paths(sets)
    ties = (paths.join(sets.select("set", "signature"), "set").withColumn("part", F.pmod("bucket", F.lit(4 * parts)))
            .groupBy("part").applyInArrow(tie_buckets, "a long, b long"))
    groups = components(ties).withColumnRenamed("node", "set")

    # A group of more than TILE sets is cut into chunks, and every two chunks meet in one tile.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("set"), F.col("chunks")).cast("int")
    members = stage(groups.join(sizes, "component").join(sets.select("set", F.col("doc_id").alias("member"), "copies"), "set").withColumn("chunk", chunk), "similar_texts")
    # Members grow with the documents, so both sides are always dealt by id, at every size.
    texts = docs.select(F.col(key).cast("long").alias("member"), F.col(text).alias("text")).join(members.hint("merge"), "member")
    tiled = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "set", "copies", "text", F.xxhash64("component", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("tile"),
        F.when(F.col("chunk") == F.col("other"), 2).when(F.col("chunk") < F.col("other"), 0).otherwise(1).alias("side"))
    checked = stage(tiled.withColumn("part", F.pmod("tile", F.lit(8 * parts))).groupBy("part").applyInArrow(
        check_tiles, "set long, root long, links long"), "similar_texts")
    links = checked.groupBy("set").agg(F.sum("links").alias("links"))
    classes = components(checked.select(F.col("set").alias("a"), F.col("root").alias("b")))
    named = sets.select("set", "doc_id", "copies").join(classes.withColumnRenamed("node", "set"), "set", "left").join(links, "set", "left").select(
        "set", "doc_id", F.coalesce("component", "set").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    first = named.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    result = named.select("set", "class", "n_links").join(first, "class").select("set", "class_id", "n_links")
    return described.select("doc_id", "set").join(stage(result, "similar_texts"), "set", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
