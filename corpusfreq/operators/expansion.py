"""Explode rows with a very large fan-out, distributing the work across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from corpusfreq.session import shuffle_partitions

BLOCK_ROWS = 1 << 12
BLOCK_GROUP_ROWS = 1 << 26


def repeat_rows(df: DataFrame, n_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbering the copies from 1 in ``index_col``.

    Rows are exploded into block groups and then into blocks, with a repartition after each step.
    Each group or block is a single row holding its start index, so the copies are only generated
    after the last shuffle. Rows with a null, zero or negative count are dropped.
    """

    def explode_range(ranges: DataFrame, span: Column | int, step: int) -> DataFrame:
        start = col(index_col)
        end = least(col("_times"), start + span - 1)
        return ranges.withColumn(
            index_col, explode(sequence(start, end, lit(step).cast("bigint")))
        )

    full_ranges = df.withColumns(
        {"_times": n_copies.cast("bigint"), index_col: lit(1).cast("bigint")}
    )
    block_groups = explode_range(
        full_ranges.filter(col("_times") > 0), col("_times"), BLOCK_GROUP_ROWS
    )
    n_partitions = shuffle_partitions(df.sparkSession)
    blocks = explode_range(
        block_groups.repartition(n_partitions), BLOCK_GROUP_ROWS, BLOCK_ROWS
    )
    return explode_range(blocks.repartition(n_partitions), BLOCK_ROWS, 1).drop("_times")
