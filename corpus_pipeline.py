"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes what the one before kept and is written out before the next begins, so a lost executor
costs only its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import bpe_codec, decontamination, line_dedup, ngram_join, quality_rules
from contrail.llm.queries import read, vocabulary
from contrail.session import broadcast_if_small, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a quality rule rejects; short texts stay unless they have no words at all.

    Repeated rows get the same verdict, and null ids play no part.
    """
    return quality_rules.apply_rules(docs, min_words=1).where("rejected_by is null").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that ten or more documents share; every row counts as a document, with or without an id."""
    kept = line_dedup.drop_common_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def name_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``: a name that only equal rows share, and that sorts by id with missing ids last."""
    number = F.when(F.col("doc_id").isNull(), "~").otherwise(F.format_string("%020d", "doc_id"))
    return docs.withColumn("row", F.concat(number, F.lit(":"), F.hex(F.xxhash64(*docs.columns))))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep one row: that with the smallest id.

    Rows are told apart by their id and content, so that a group whose rows repeat an id, or have none,
    keeps one row as well.  Texts without words are in no group.
    """
    named = name_rows(docs)
    groups = ngram_join.near_duplicates(named, key="row").groupBy("row", "component").agg(F.count("*").alias("copies"), F.max("n_shingles").alias("n"))
    marked = materialize(groups.where("n > 0 and (copies > 1 or row != component)"), "duplicates")
    single = named.join(broadcast_if_small(marked.select("row"), marked.count()), "row", "left_anti")
    copied = marked.where("row = component").select("row")
    first = named.join(broadcast_if_small(copied, copied.count()), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(first).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    named = name_rows(docs)
    found = decontamination.find_contamination(named, read(spark, folder, "benchmark"), key="row")
    dirty = materialize(found.where("contaminated").select("row"), "contaminated")
    return named.join(broadcast_if_small(dirty, dirty.count()), "row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids, and the text that they decode to."""
    return bpe_codec.encode_decode(docs, vocabulary("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
