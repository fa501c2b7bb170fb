"""Corpus jobs over a data folder: each applies one operator to a whole table and digests its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.cross_tokens import align_tokens, link_scores
from emporia.llm.language_id import identify, train_network
from emporia.llm.page_text import extract_pages
from emporia.llm.phrase_index import covered, find_passages
from emporia.llm.repeats import remove_repeats
from emporia.llm.secret_scan import find_secrets, spans_text, train_ratios, training_tokens
from emporia.llm.similar_texts import similar_classes
from emporia.llm.subwords import decode_column, encode_column, load_vocabulary, token_count
from emporia.llm.tables import read_table
from emporia.llm.token_counts import count_column
from emporia.llm.url_filter import judge_urls
from emporia.llm.vector_index import nearest_rows
from emporia.llm.web_archive import archive_and_index
from emporia.llm.whitening import fixed_point, whiten_rows

CONTEXT_TOKENS = 512
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column) -> Column:
    """The fixed quarter of documents that no training reads."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth embedding."""
    return nearest_rows(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back through the merged capture index."""
    index = archive_and_index(read_table(spark, data_dir, "pages"))
    return index.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured", F.col("range").alias("index_range"), "place")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the character models."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "judged.*")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by written rule, and digests of all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_ratios(training_tokens(docs))).select("doc_id", "secrets")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)
    by_rule = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(spans_text(by_rule), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of each document."""
    return similar_classes(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    return extract_pages(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(tokenizer or tokenizer_file()))
    coded = docs.select("doc_id", encode_column(F.coalesce("text", F.lit("")), vocabulary).alias("ids"))
    return coded.select("doc_id", token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(decode_column(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = covered(F.col("spans")).cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
                        F.size("near").cast("long").alias("n_near_items"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without any string of 200 bytes that occurs more than once."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), length=200, keep_first=False)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    network = train_network(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs, network).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "language.*")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, fitted to all of them in steps of 1/64."""
    steps = fixed_point(F.col("embedding"), 64, 1_000_000)
    return whiten_rows(read_table(spark, data_dir, "embeddings").select("vec_id", steps.alias("steps")), "steps", 32)


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of tokens that two tokenizers cut at the same places, and how usual each document's links are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, "text", tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).select("doc_id", "aligned.*")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return link_scores(aligned.withColumn("groups_sha256", groups).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs, text = read_table(spark, data_dir, "documents"), F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          count_column(spark, text, load_vocabulary(tokenizer_file())).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
