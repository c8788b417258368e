"""Readers for the study's Parquet inputs under declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.schemas import SCHEMAS
from contrail.sources.sinks import hadoop_path

FEW_FILES = 100


class SchemaMismatch(ValueError):
    """Stored columns do not match a table's declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or stored with another type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in every double column into null (NaN is not missing to Spark)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read a Parquet table under ``schema`` after checking its stored footer."""
    stored = spark.read.parquet(path).schema
    check_schema(stored, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one study table by name, with NaN measures turned into nulls."""
    return nan_to_null(read_raw(spark, table_path(data_dir, name), SCHEMAS[name], name))


def table_stamp(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """The number of files and a mark that changes when any of them is added, removed or replaced.

    A few files are looked up directly, which takes no time; Spark lists tables of many files.  Their
    contents aren't read.
    """
    stores = [hadoop_path(spark, path) for path in paths]
    if all(fs.exists(p) for fs, p in stores) and sum(fs.getContentSummary(p).getFileCount() for fs, p in stores) <= FEW_FILES:
        found = []
        for fs, p in stores:
            files = fs.listFiles(p, True)
            while files.hasNext():
                file = files.next()
                found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        return len(found), tuple(sorted(found))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(mark)).first())


def _nan_cells(df: DataFrame) -> Column:
    dbl = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not dbl:
        return F.lit(0).cast("long")
    terms = [F.when(F.isnan(F.col(c)), 1).otherwise(0) for c in dbl]
    return F.sum(reduce(lambda a, b: a + b, terms)).cast("long")


def load_report(spark: SparkSession, data_dir: str,
                names=("flights", "weather", "airports", "airlines")) -> DataFrame:
    """Per table: stored rows and the number of double cells that held NaN.

    Schema checks run eagerly, so a table that does not match its declared
    schema fails the job before any row is returned.
    """
    parts = []
    for n in names:
        raw = read_raw(spark, table_path(data_dir, n), SCHEMAS[n], n)
        parts.append(raw.agg(F.count(F.lit(1)).alias("rows"), _nan_cells(raw).alias("nan_to_null"))
                     .select(F.lit(n).alias("table_name"), "rows",
                             F.coalesce("nan_to_null", F.lit(0)).cast("long").alias("nan_to_null")))
    return reduce(DataFrame.unionByName, parts)
