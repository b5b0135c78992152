"""SparkSession creation and configuration helpers for sizing partitions and broadcasts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

TASK_TEXT_BYTES = 8 << 20

_BYTE_UNITS = "bkmgtp"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI and scripts.

    Omit ``master`` under ``spark-submit``. The library itself works with any session, regardless
    of its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("corpusfreq")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings`` to actions run in the block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_settings(spark: SparkSession, tasks: int) -> dict[str, int]:
    """Return the config overrides that set the shuffle partition count to ``tasks``."""
    aqe_keys = (
        [_INITIAL_PARTITIONS] if spark.conf.get(_INITIAL_PARTITIONS, None) else []
    )
    return dict.fromkeys(["spark.sql.shuffle.partitions", *aqe_keys], tasks)


@contextmanager
def sized_for_text(lines: DataFrame) -> Iterator[None]:
    """Run actions in the block with at least one partition per ``TASK_TEXT_BYTES`` of ``text``.

    Spark sizes partitions by input bytes, but text uses tens of times more memory once it is split
    into keys. Measuring the text first lets larger inputs use more partitions, not larger ones.
    """
    spark = lines.sparkSession
    n_bytes = lines.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or shuffle_partitions(spark)
    )
    settings = shuffle_settings(
        spark, max(min_partitions, n_bytes // TASK_TEXT_BYTES + 1)
    )
    for key in _PARTITION_SIZE_SETTINGS:
        configured_size = spark.conf.get(key, None)
        if configured_size is None or _parse_bytes(configured_size) > TASK_TEXT_BYTES:
            settings[key] = TASK_TEXT_BYTES
    with changed_settings(spark, settings):
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(-?\d+)(\w?)", size.strip().lower()).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit or "b")
