"""Session helpers: shared scratch locations and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows below which a materialised side is small enough to broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Estimated bytes above which a side is shuffled instead of broadcast, whatever its row count.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Parquet row groups of scratch tables: each task that writes or reads one holds a row group in memory.
ROW_GROUP_BYTES = 16 * 1024 * 1024

# Bytes per value of the fixed-width types; strings and nested values use a nominal width.
_FIXED_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
                T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8,
                T.TimestampNTZType: 8}
_STRING_WIDTH = 20
_NESTED_WIDTH = 100


def _value_bytes(dt: T.DataType) -> int:
    for kind, width in _FIXED_WIDTH.items():
        if isinstance(dt, kind):
            return width
    if isinstance(dt, T.DecimalType):
        return 8 if dt.precision <= 18 else 16
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return _STRING_WIDTH
    if isinstance(dt, T.StructType):
        return sum(_value_bytes(f.dataType) for f in dt.fields)
    return _NESTED_WIDTH


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rough in-memory size of ``rows`` rows of ``df`` (8 bytes of row overhead plus value widths)."""
    return rows * (8 + sum(_value_bytes(f.dataType) for f in df.schema.fields))


def broadcast_if_small(df: DataFrame, rows: int, row_limit: int = BROADCAST_ROW_LIMIT,
                       byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its counted ``rows`` and estimated bytes are both in bounds.

    Otherwise ``df`` is returned as it is and the join shuffles both sides.
    """
    if rows <= row_limit and estimated_bytes(df, rows) <= byte_limit:
        return F.broadcast(df)
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (it is shared storage reachable by every
    executor).  Only a local-mode session without one gets a fresh local
    folder, which is what tests use.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="contrail-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/contrail/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to shared scratch and read it back.

    Cuts lineage so later stages neither recompute nor depend on executors that
    may be lost; the Parquet copy keeps column pruning for downstream reads.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt out over all cores if it comes in fewer parts, as a table of one file does."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


_SHIPPED: set[str] = set()


def _executors_import_package(spark: SparkSession) -> bool:
    def probe(batches):
        import importlib.util

        import pandas as pd
        for _ in batches:
            pass
        yield pd.DataFrame({"ok": [importlib.util.find_spec("contrail") is not None]})

    return all(r["ok"] for r in spark.range(1).mapInPandas(probe, "ok boolean").collect())


def ship_library(spark: SparkSession) -> None:
    """Make sure Python workers can import this package (checked once per SparkContext).

    Steps that run Python inside tasks (Arrow batches through NumPy) need the
    package on the executors.  On a cluster it must be installed there (or
    passed with ``--py-files``); in local mode a zip of it is added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if _executors_import_package(spark):
        _SHIPPED.add(app)
        return
    if not sc.master.startswith("local"):
        raise RuntimeError("install contrail on the executors or pass it with --py-files")
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        local_root = tempfile.mkdtemp(prefix="contrail-lib-")
    os.makedirs(local_root, exist_ok=True)
    zpath = os.path.join(local_root, f"contrail-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, dirnames, filenames in os.walk(pkg_dir):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for fn in filenames:
                if fn.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, fn)
                    z.write(full, os.path.join("contrail", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a side expected to be small, broadcasting it only when checked.

    ``small`` is counted first (callers pass an aggregate or a dimension, so the
    count is cheap); within ``row_limit`` rows and the byte bound it is
    broadcast, otherwise the join is left to a shuffle join.
    """
    return big.join(broadcast_if_small(small, small.count(), row_limit), on=on, how=how)
