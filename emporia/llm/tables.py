"""Small helpers the corpus operators share: reading, staging and checked broadcasts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.session import run_dir
from emporia.sources.landed import spread

# A lookup side of at most this many narrow rows is broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000


def share_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where the driver found it."""
    root = str(Path(__file__).resolve().parents[2])
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The stored copy cuts the lineage, so a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    folder = run_dir(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def lookup_side(stored: DataFrame, rows: int, bound: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored lookup table for broadcast when its counted ``rows`` fit the bound."""
    return F.broadcast(stored) if rows <= bound else stored


def share_filter(key, wanted: int, available: int):
    """A condition that keeps about ``wanted`` of ``available`` rows, the same ones each time."""
    if available <= wanted:
        return F.lit(True)
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * wanted / available)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
