"""A backfill replaces every chosen day, also one that has no rows any more."""

from pyspark.sql import functions as F

from emporia.plans.orders import backfill_order_fact


def test_a_day_without_rows_is_emptied(spark, odd, tmp_path):
    fact = str(tmp_path / "fact")
    backfill_order_fact(spark, odd, str(tmp_path / "a"), fact, "20260301", "20260331")
    before = spark.read.parquet(fact)
    rows, day = before.count(), before.agg(F.min("dt").cast("string")).first()[0]
    before.where(F.col("dt") == day).drop("dt").write.parquet(f"{fact}/dt=20200101")
    assert spark.read.parquet(fact).count() > rows > 0
    backfill_order_fact(spark, odd, str(tmp_path / "b"), fact, "20200101", "20200102")
    assert spark.read.parquet(fact).count() == rows
