"""Normalized word counts by event date, with backfill for late-arriving lines.

A line is late if it was received on a later UTC date than it was written. Each day is a separate
table in the store, so it can be read independently and a load rewrites only the affected days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from corpusfreq.functions.text import Tokenizer
from corpusfreq.functions.times import utc_date
from corpusfreq.operators.tokens import tokenize
from corpusfreq.scratch import materialize
from corpusfreq.sources.store import Change, Store
from corpusfreq.sources.tables import empty_table

DAILY_COUNTS_SCHEMA = "written_on date, word string, cnt bigint, late_cnt bigint"


def store_on_time_lines(lines: DataFrame, path: str, load_id: str = "punctual") -> bool:
    """Store word counts for the lines that arrived on time."""
    return merge_lines(lines.filter(~_is_late()), path, load_id)


def backfill_late_lines(lines: DataFrame, path: str, load_id: str = "backfill") -> bool:
    """Merge late-arriving lines into the daily counts. Use a unique ``load_id`` for each batch."""
    return merge_lines(lines.filter(_is_late()), path, load_id)


def merge_lines(lines: DataFrame, path: str, load_id: str) -> bool:
    """Merge lines into the counts by event date. Return False if ``load_id`` was already applied.

    Lines with a null ``written_at`` go to the ``quarantine`` side output.
    """
    store = Store(lines.sparkSession, path)
    change = Change(load_id)
    if store.has_applied(change):
        return False
    has_event_time = col("written_at").isNotNull()
    store.set_aside("quarantine", lines.filter(~has_event_time), change)
    valid_lines = lines.filter(has_event_time).select(
        utc_date("written_at").alias("written_on"),
        lit(1).alias("cnt"),
        _is_late().cast("int").alias("late_cnt"),
        "text",
    )
    counts = _sum_by_day(tokenize(valid_lines, Tokenizer.NORMALIZED))
    if store.tables:
        counts = materialize(counts)
        days = counts.select(col("written_on").cast("string")).distinct().collect()
        if days_to_merge := {day for (day,) in days}.intersection(store.tables):
            counts = _sum_by_day(counts.unionByName(store.read(*days_to_merge)))
    store.commit_split(counts, "written_on", "word", change)
    return True


def read_daily_counts(
    spark: SparkSession, path: str, day: date | None = None
) -> DataFrame:
    """Read each word's ``cnt`` and its late-arriving portion ``late_cnt``, for one or all days."""
    store = Store(spark, path)
    days = [name for name in store.tables if day is None or name == day.isoformat()]
    return store.read(*days) if days else empty_table(spark, DAILY_COUNTS_SCHEMA)


def _is_late() -> Column:
    return coalesce(utc_date("received_at") > utc_date("written_at"), lit(False))


def _sum_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("written_on", "word").agg(
        F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt")
    )
