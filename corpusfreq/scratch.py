"""Materialize intermediate data on shared storage so that it survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.session import changed_settings
from corpusfreq.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_root(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, preserving partitioning and row order."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and have Spark clean up its shuffle files.

    Parquet is much smaller than a checkpoint, but does not preserve partitioning or row order.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    with changed_settings(spark, {SHUFFLE_CLEANUP: True}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def partitioned_cache(
    df: DataFrame, tasks: int, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Cache ``df``, partitioned by ``keys``, for repeated joins.

    The cache is backed by a scratch Parquet table that is deleted on exit. This makes lost
    partitions cheap to recompute. Unlike a checkpoint, a table scan is also matched to the cache
    every time it appears in a query plan.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "cached")
    df.write.parquet(path)
    cached_df = (
        spark.read.schema(df.schema).parquet(path).repartition(tasks, *keys).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
        Location(spark, path).discard()


def _local_root(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="corpusfreq-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()
