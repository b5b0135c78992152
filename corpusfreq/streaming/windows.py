"""Running totals by event time. Lines without one go to the ``quarantine`` side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from corpusfreq.functions.text import Tokenizer
from corpusfreq.functions.times import HOUR_MICROS, utc_hour
from corpusfreq.operators.tokens import tokenize
from corpusfreq.sources.running_table import IncrementalTable
from corpusfreq.sources.store import Change, Store
from corpusfreq.streaming.feed import Feed

WINDOW_COUNTS = IncrementalTable(["window_start", "word"], {"cnt": F.sum})
HOURLY_VOLUME = IncrementalTable(
    ["hour_start"],
    dict.fromkeys(["n_lines", "n_tokens", "late_lines", "late_tokens"], F.sum),
)


def start_window_counts(
    spark: SparkSession, feed: Feed, length: str = "12 hours", slide: str = "6 hours"
) -> StreamingQuery:
    """Count normalized words in sliding windows. Late lines always update their windows."""

    def process_batch(batch: DataFrame, store: Store, change: Change) -> None:
        words = tokenize(_filter_dated_rows(batch, store, change), Tokenizer.NORMALIZED)
        window_start = window("written_at", length, slide)["start"].alias(
            "window_start"
        )
        WINDOW_COUNTS.add(
            words.select(window_start, "word", lit(1).alias("cnt")), store, change
        )

    return feed.start(feed.read_table(spark, "corpus_lines"), process_batch)


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the running ``cnt`` per ``window_start`` and ``word``, including the latest windows."""
    return WINDOW_COUNTS.read(Store(spark, path))


def start_late_lines(
    spark: SparkSession, feed: Feed, grace_hours: int = 1
) -> StreamingQuery:
    """Count lines and raw tokens per hour, separating those received over ``grace_hours`` late.

    Late rows also go to the ``late`` side output for reprocessing. Lateness is computed from each
    row's ``received_at`` and ``written_at``, so it does not depend on file arrival order.
    """
    delay = unix_micros("received_at") - unix_micros("written_at")
    is_late = delay > grace_hours * HOUR_MICROS

    def process_batch(batch: DataFrame, store: Store, change: Change) -> None:
        valid_lines = _filter_dated_rows(batch, store, change)
        store.set_aside("late", valid_lines.filter(is_late), change)
        late_flag = is_late.cast("int")
        n_tokens = col("tokens")
        volume = valid_lines.withColumn(
            "tokens", Tokenizer.WHITESPACE.n_tokens("text")
        ).select(
            utc_hour("written_at").alias("hour_start"),
            (1 - late_flag).alias("n_lines"),
            ((1 - late_flag) * n_tokens).alias("n_tokens"),
            late_flag.alias("late_lines"),
            (late_flag * n_tokens).alias("late_tokens"),
        )
        HOURLY_VOLUME.add(volume, store, change)

    return feed.start(feed.read_table(spark, "corpus_lines"), process_batch)


def read_late_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the running on-time and late line and token counts per ``hour_start``."""
    return HOURLY_VOLUME.read(Store(spark, path))


def _filter_dated_rows(batch: DataFrame, store: Store, change: Change) -> DataFrame:
    has_event_time = col("written_at").isNotNull()
    store.set_aside("quarantine", batch.filter(~has_event_time), change)
    return batch.filter(has_event_time)
