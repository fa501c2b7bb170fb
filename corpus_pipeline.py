"""From raw documents to token ids: five stages, each written as Parquet and read again.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")

``/data/corpus`` holds ``documents.parquet`` and ``benchmark.parquet``.  The tokenizer file
lies in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.language_id import UNDETERMINED, calibrate, identify, train_network
from emporia.llm.phrase_index import WINDOW, find_passages
from emporia.llm.queries import is_held_out, tokenizer_file
from emporia.llm.secret_scan import find_secrets, mask, train_ratios, training_tokens
from emporia.llm.similar_texts import similar_classes
from emporia.llm.subwords import encode_column, load_vocabulary, token_count
from emporia.llm.tables import read_table, share_package, stage, unused


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the labelled languages: also empty ones and those without letters.

    Without labels no language can be learnt, and all documents stay.
    """
    share_package(spark)
    held_out = is_held_out(F.col("doc_id"))
    network = train_network(docs.where(~held_out))
    if not network.languages:
        return docs
    calibrate(network, docs.where(held_out))
    into = unused(docs, "language")
    return identify(docs, network, into=into).where(F.col(into)["lang_pred"] != UNDETERMINED).drop(into)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near copies, keep the document with the smallest id."""
    share_package(spark)
    copies = similar_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Items shorter than a passage are left out: a word or two would mark clean documents.
    """
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    items = read_table(spark, data_dir, "benchmark").where(words >= WINDOW)
    found = find_passages(docs, items).where(F.size("items") > 0).select("doc_id")
    return docs.join(stage(found, "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    into = unused(docs, "secrets")
    found = find_secrets(docs, train_ratios(training_tokens(docs)), into=into)
    masked = found.withColumn("text", mask(F.col("text"), F.col(into))).drop(into)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    share_package(spark)
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(tokenizer_file()))
    coded = docs.select("doc_id", encode_column(F.col("text"), vocabulary).alias("ids"))
    return coded.select("doc_id", "ids", token_count(F.col("ids")).alias("n_tokens"))


STAGES = [
    ("language ID", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scan", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), "corpus_pipeline")
    return docs
