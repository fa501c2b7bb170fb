"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.session import run_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each step hangs every node on the smallest node it knows, first from its larger, then
    from its smaller neighbours.  Chains shorten by half or more, so the steps grow with
    the logarithm of the longest one.  Only minima are gathered, never a node's neighbours.
    Each step is stored under the shared folder, so a lost executor costs a reread.
    """
    spark = edges.sparkSession
    folder, steps = run_dir(spark, "components"), 0

    def store(links: DataFrame) -> DataFrame:
        nonlocal steps
        steps += 1
        links.where("a != b").distinct().write.parquet(f"{folder}/{steps}")
        return spark.read.schema(links.schema).parquet(f"{folder}/{steps}")

    links = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        links = store(smaller)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
