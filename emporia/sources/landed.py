"""Readers of landed tables with explicit schemas (no inference).

Landed message tables hold one row per message as it arrived from a topic:
``msg_id`` (arrival order), ``topic``, ``msg_time`` and the raw ``value``
text.  The flat tracking log and the event dictionary lines are read with
their fixed column lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.schemas import ACTION_LOG_SCHEMA, EVENT_DICTIONARY_SCHEMA, LANDED_MESSAGE_SCHEMA
from emporia.session import table_path


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    Parsing JSON and time text is CPU work done before the first shuffle, so
    a table stored as one large row group would be parsed by one task.  Such
    an input is redistributed over the default parallelism; an input that
    already has that many splits (any large table) is left as it is and costs
    no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A landed message table (``msg_id, topic, msg_time, value``)."""
    return spread(spark.read.schema(LANDED_MESSAGE_SCHEMA).parquet(path))


def read_action_log(spark: SparkSession, path: str) -> DataFrame:
    """The flat tracking log: 41 nullable text columns."""
    return spread(spark.read.schema(ACTION_LOG_SCHEMA).parquet(path))


def read_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Event dictionary file lines (``line_no, line``)."""
    return spark.read.schema(EVENT_DICTIONARY_SCHEMA).parquet(path)


def trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "trade_binlog"))


def catalog_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "catalog_binlog"))


def change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade and catalog change messages together (msg_ids are per table)."""
    return trade_messages(spark, data_dir).unionByName(catalog_messages(spark, data_dir))


def app_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "app_log_raw"))


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "event_log_raw"))


def action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_action_log(spark, table_path(data_dir, "user_action_log"))


def dictionary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dictionary_lines(spark, table_path(data_dir, "event_dictionary_lines"))


def raw_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, unparsed (one ``value`` row per line)."""
    return spark.read.text(path)


def read_dictionary_text(spark: SparkSession, path: str) -> DataFrame:
    """An event dictionary text file as ``line_no, line``.

    ``line_no`` grows with the position in the file (files in name order),
    which is all the dictionary needs: a later line of a code wins.
    """
    return spark.read.text(path).select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line"))
