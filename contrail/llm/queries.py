"""Jobs over the corpus tables of an input folder; each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (bpe_codec, decontamination, fill_in_middle, lexical_search, line_dedup, ngram_join, quality_classifier,
                          quality_rules, sharding, substring_dedup, token_counts, vector_dedup, warc)
from contrail.session import scratch_path

CONTEXT_TOKENS = 512              # longest text that fits one training context
SHARD_BYTES = 64 * 1024 * 1024


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    """The JSON text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it is longer than one training context."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, vocabulary("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return bpe_codec.encode_decode(docs, vocabulary("word_bpe_49k.json"), digests=True).drop("text")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles and list the records that the bundles then hold."""
    pages = read(spark, folder, "pages")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.when(F.col("record_id") != "", F.col("record_id")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and the verdict of the quality rules."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.with_statistics(quality_rules.apply_rules(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"))


def _held_out(key: str) -> Column:
    """Whether a document is kept from training; one without a key isn't."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by trees learnt from two thirds of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~_held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(docs, labels)
    return quality_classifier.with_scores(docs, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that nearly repeat a passage of another document."""
    return substring_dedup.repeated_passages(read(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_contamination(docs, read(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.near_duplicates(read(spark, folder, "documents")).withColumnRenamed("component", "component_id")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with every shard within its byte limit."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, SHARD_BYTES).drop("text")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most in their words."""
    return lexical_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate embeddings that each one belongs to; one of each group is kept."""
    found = vector_dedup.similar_vectors(read(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def make_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document rearranged for filling gaps, and of the text restored from that."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    made = fill_in_middle.fill_in_middle(docs)
    return made.select("doc_id", F.col("characters").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
