"""Relational metric tables: append-only rows.

In production the rows go to a database table through Spark's JDBC writer
(``append_jdbc``), called from ``foreachBatch`` in streaming jobs.  The
warehouse's own copy is an append-only Parquet table (``append_rows``), which
is what the jobs here write and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_rows(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the Parquet metric table at ``path``."""
    rows.write.mode("append").parquet(path)


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append ``rows`` to a database table (the table needs no primary key)."""
    rows.write.jdbc(url, table, mode="append", properties=properties or {})
