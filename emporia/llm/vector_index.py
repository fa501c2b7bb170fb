"""Approximate nearest vectors with an inverted multi-index.

Both halves of every unit vector are quantised on their own, so ``k`` centroids a half
make ``k * k`` cells.  A query visits the cells in order of summed centroid distance,
taken from a heap, until they hold ``reach`` of all rows; the rows found are ranked by
their exact cosine in double precision.

Cells, with the queries that visit them, are compared in blocks of at most ``BLOCK``
rows, so neither a crowded cell nor many copies of one vector meet in one task.
Centroids are fitted on about ``TRAINING_ROWS`` rows; every row is indexed.

Vectors that are null, zero, of another length than most sampled ones, or that hold a
null or non-finite component take no part.  Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import share_filter, stage

TRAINING_ROWS = 20_000
CENTROIDS = 16
BLOCK = 2_000
REACH = 0.75


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (-2 * x @ centres.T + (centres ** 2).sum(1)).argmin(1)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Lloyd's algorithm from distinct random rows; empty clusters keep their centre."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(x, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        n = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, x[:, j], len(centres)) for j in range(x.shape[1])], 1)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def visit_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Centroid pairs by the sum of their two distances, smallest first."""
    a, b = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for i2, j2 in ((i + 1, j), (i, j + 1)):
            if i2 < len(a) and j2 < len(b) and (i2, j2) not in seen:
                seen.add((i2, j2))
                heapq.heappush(heap, (first[a[i2]] + second[b[j2]], i2, j2))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, v) of rows whose vector is finite and not zero."""
    v = F.col("v")
    finite = F.forall(v, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return (rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
            .where("vec_id is not null and v is not null").where(finite & F.exists(v, lambda c: c != 0)))


def nearest_rows(rows: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", best: int = 5,
                 centroids: int = CENTROIDS, reach: float = REACH) -> DataFrame:
    """The ``best`` nearest other rows found for each row that ``is_query`` selects.

    ``is_query`` is a condition on ``vec_id``.  Returns (query_id, rank, vec_id, score).
    """
    spark = rows.sparkSession
    good = usable(rows, key, vector)
    sample = good.where(share_filter(F.col("vec_id"), TRAINING_ROWS, rows.count())).toPandas()["v"]
    if len(sample) == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = int(sample.map(len).mode()[0])
    good = good.where(F.size("v") == width)
    x, half = _unit(sample[sample.map(len) == width]), (width + 1) // 2
    halves = [fit_centroids(x[:, :half], centroids), fit_centroids(x[:, half:], centroids) if width > 1 else np.zeros((1, 0))]
    wide = len(halves[1])

    @F.pandas_udf("int")
    def cell(v: pd.Series) -> pd.Series:
        u = _unit(v)
        return pd.Series(_nearest(u[:, :half], halves[0]) * wide + _nearest(u[:, half:], halves[1]))

    index = stage(good.withColumn("cell", cell("v")), "vector_index")
    sizes = {r["cell"]: r["n"] for r in index.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    wanted = max(reach * sum(sizes.values()), best + 1)
    blocks = {c: -(-n // BLOCK) for c, n in sizes.items()}

    @F.pandas_udf("array<int>")
    def cells(v: pd.Series) -> pd.Series:
        u, out = _unit(v), []
        for row in u:
            found, held = [], 0
            for i, j in visit_order(*(((c - part) ** 2).sum(1) for c, part in zip(halves, (row[:half], row[half:])))):
                if n := sizes.get(i * wide + j):
                    found.append(i * wide + j)
                    held += n
                    if held >= wanted:
                        break
            out.append(found)
        return pd.Series(out)

    # Queries go to every block of the cells they visit; a cell's rows are dealt among its blocks.
    count = F.create_map(*[F.lit(int(x)) for c, n in blocks.items() for x in (c, n)])[F.col("cell")]
    asked = (index.where(is_query).select("vec_id", "v", F.explode(cells("v")).alias("cell"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), count - 1))))
    dealt = index.withColumn("block", F.pmod(F.xxhash64("vec_id"), count).cast("int"))

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        q, r = queries.to_pandas(), rows.to_pandas().sort_values("vec_id", kind="stable")
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(q) and len(r):
            ids, u = r["vec_id"].to_numpy(), _unit(r["v"])
            for at in range(0, len(q), 500):
                some = q.iloc[at:at + 500]
                scores = _unit(some["v"]) @ u.T
                scores[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                # a little more than the best, so that rounding can't decide a tie
                for query, row in zip(some["vec_id"], scores):
                    edge = np.partition(row, -best)[-best] - 1e-9 if len(row) > best else -2.0
                    for k in np.flatnonzero((row >= edge) & (row > -2)):
                        out["query_id"].append(query), out["vec_id"].append(ids[k]), out["score"].append(row[k])
        found = pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(best)
        return pa.Table.from_pandas(found, preserve_index=False)

    found = (asked.groupBy("cell", "block").cogroup(dealt.groupBy("cell", "block"))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    # Each block gave at most ``best`` rows a query; their top is the top of all of them.
    top = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("away"), "vec_id"))).alias("found"))
    return top.select("query_id", F.posexplode(F.slice("found", 1, best)).alias("at", "r")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("r.vec_id").alias("vec_id"), (-F.col("r.away")).alias("score"))
