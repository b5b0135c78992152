"""Incrementally upsert batches of shard counts into a persistent frequency table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpusfreq.functions.numbers import WIDE_DECIMAL_TYPE, to_bigint_checked
from corpusfreq.operators.counting import is_countable
from corpusfreq.sources.running_table import IncrementalTable
from corpusfreq.sources.store import Change, Store
from corpusfreq.sources.tables import SCHEMAS, require_columns

TOTALS = IncrementalTable(
    ["word"], {"cnt": F.sum, "first_counted_at": F.min, "last_counted_at": F.max}
)


def upsert_load(batch: DataFrame, load_id: str, path: str) -> bool:
    """Upsert a batch into the table at ``path``. Return False if ``load_id`` was already applied.

    Cost scales with the batch size, not the table size. Rows missing a word or a count go to the
    ``quarantine`` side output. Loads are idempotent, so replay all of them after an interruption.
    """
    batch = require_columns(batch, SCHEMAS["shard_counts"])
    store = Store(batch.sparkSession, path)
    change = Change(load_id)
    if store.has_applied(change):
        return False
    store.set_aside("quarantine", batch.filter(~is_countable()), change)
    valid_rows = batch.filter(is_countable()).select(
        "word",
        col("cnt").cast(WIDE_DECIMAL_TYPE),
        col("counted_at").alias("first_counted_at"),
        col("counted_at").alias("last_counted_at"),
    )
    TOTALS.add(valid_rows, store, change)
    return True


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return each word's total count and when it was first and last counted."""
    return TOTALS.read(Store(spark, path)).withColumn(
        "cnt", to_bigint_checked(col("cnt"))
    )
