"""Result writers.

A result written to a new folder lies there as plain Parquet or CSV files that any tool can open.  Nothing
is ever removed: a later write to the same folder goes to a version folder inside it (``_v-<time>-<id>``,
hidden from plain folder reads by its leading underscore).  A result counts once Spark has committed it (its
``_SUCCESS`` marker); :func:`read_latest` takes the newest committed one, so a rerun replaces earlier results
and a stopped run's unfinished files are ignored.  Give each run a new folder if other tools read it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
VERSION_PREFIX = "_v-"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, whichever store it is, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version(path: str) -> str:
    """A fresh version folder inside ``path``; names sort by creation time."""
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def result_folder(spark: SparkSession, path: str) -> str:
    """Where to write a result for ``path``: there if it is new, else a version folder inside it."""
    fs, root = hadoop_path(spark, path)
    return new_version(path) if fs.exists(root) else path


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest committed result for ``path``, if any: a version inside it, or itself."""
    fs, root = hadoop_path(spark, path)
    if not fs.exists(root):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(root)
                    if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)), reverse=True)
    for name in names:
        folder = f"{path.rstrip('/')}/{name}"
        if fs.exists(hadoop_path(spark, f"{folder}/_SUCCESS")[1]):
            return folder
    return path if fs.exists(hadoop_path(spark, f"{path.rstrip('/')}/_SUCCESS")[1]) else None


def committed_folder(spark: SparkSession, path: str) -> str:
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed result under {path}")
    return folder


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed Parquet version written under ``path``."""
    return spark.read.parquet(committed_folder(spark, path))


def remove_own_version(spark: SparkSession, folder: str) -> None:
    """Delete a version folder that the caller wrote earlier in the same run."""
    fs, p = hadoop_path(spark, folder)
    fs.delete(p, True)


def rebalanced(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` laid out for a write partitioned on ``keys``.

    The rebalance hint has adaptive execution shuffle rows by the keys, split a
    hot key value over several tasks and merge small ones, so each partition
    folder gets a few files of the advisory size instead of one file per
    upstream task.
    """
    return df.hint("rebalance", *keys)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the newest Parquet result for ``path`` and return it read back."""
    folder = result_folder(df.sparkSession, path)
    if partition_by:
        w = rebalanced(df, partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    else:
        w = df.write.mode("errorifexists")
    w.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def export_csv(df: DataFrame, path: str, columns: Sequence[str]) -> str:
    """Write the chosen columns as the newest CSV result for ``path`` (one header line per file).

    Values keep their outer spaces, quotes are doubled, an empty string is written as two quotes and a
    null as nothing.
    Returns the folder written.
    """
    folder = result_folder(df.sparkSession, path)
    (df.select(*columns).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT).csv(folder))
    return folder


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the newest CSV export under ``path`` under a declared schema."""
    # A null mark that no value can be tells missing values from empty strings.
    return (spark.read.option("header", True).option("escape", '"').option("nullValue", "\0")
            .option("emptyValue", "").option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST")
            .schema(schema).csv(committed_folder(spark, path)))


def partition_counts(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Rows per partition value of the newest table written under ``path`` with ``partitionBy(key)``."""
    return read_latest(spark, path).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
