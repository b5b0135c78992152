"""Ranking, running totals and lag/lead for groups of any size.

A window function sends each group to one task. These operators use range partitioning instead,
which splits a large group into sorted slices, and then offset each slice by the preceding ones.
The slices are checkpointed because Spark resamples the range bounds for every action.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from corpusfreq.functions.numbers import trunc_div, sum_or_zero
from corpusfreq.operators.joins import join_runs
from corpusfreq.scratch import materialize
from corpusfreq.session import shuffle_partitions

Order = Sequence[Column | str]

LAG_BLOCK_ROWS = 128
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 50


def ranking(word_col: str = "word") -> list[Column]:
    """Return the sort order for all frequency lists: count descending, then word by code point."""
    return [desc("cnt"), asc(word_col)]


def row_index_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the lower 33 bits of its monotonic ID."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def rank_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rnk``, each word's 1-based rank within its group, ordered by :func:`ranking`."""
    return with_position(counts, ranking(), by, "rnk")


def secondary_sort(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add ``seq``, the 1-based row number within each ``by`` group, sorted by ``order``."""
    return with_position(df, order, by, "seq")


def with_position(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    name: str = "position",
    group_size: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, without gaps or ties.

    Rows that tie on ``order`` land in the same slice, so end it with tie-breaker columns.
    ``group_size`` names an optional column for the number of rows in the group.
    """
    sliced = _with_offsets(_slice(df, [*by, *order]), by, {name: lit(1)})
    position = col(f"_before_{name}") + col("_row") - col("_first") + 1
    size_cols = [col(f"_all_{name}").alias(group_size)] if group_size else []
    return sliced.select(*df.columns, position.alias(name), *size_cols)


def secondary_sort_unmaterialized(
    df: DataFrame, by: Sequence[str], order: Sequence[str], n_rows: int
) -> DataFrame:
    """Apply :func:`secondary_sort` to input that is cheaper to recompute than to materialize.

    ``df`` is shuffled once but evaluated three times, so it must be deterministic. ``n_rows`` is
    its approximate row count. Large groups are split into buckets at fixed range bounds, and the
    buckets are counted up front. The bounds come from a sample, which affects load balancing but
    not ``seq``.
    """
    by, bucket_key = list(by), [*by, "_part"]
    sample_size = (
        SAMPLES_PER_SLICE * SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
    )
    sample = materialize(
        df.select(*by, *order).sample(sample_size / max(n_rows, sample_size), seed=0)
    )
    sample_rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    split_points = sample.withColumn("_place", sample_rank).filter(
        col("_place") % SAMPLES_PER_SLICE == 0
    )
    sort_key = struct(*order)
    bounds = materialize(
        split_points.groupBy(*by).agg(
            sort_array(collect_list(sort_key)).alias("_bounds")
        )
    )
    max_n_bounds = bounds.agg(F.max(array_size("_bounds"))).first()[0] or 0

    # A row's bucket is the number of bounds below its sort key, found by binary search.
    bucketed = df.join(broadcast(bounds), by, "left").withColumn("_part", lit(0))
    for bit in reversed(range(max_n_bounds.bit_length())):
        candidate = col("_part") + (1 << bit)
        exceeds_bound = get("_bounds", candidate - 1) < sort_key
        bucketed = bucketed.withColumn(
            "_part", when(exceeds_bound, candidate).otherwise(col("_part"))
        )
    bucket_sizes = (
        bucketed.filter(col("_bounds").isNotNull()).groupBy(*bucket_key).count()
    )
    bucket_offset = F.sum("count").over(Window.partitionBy(*by).orderBy("_part")) - col(
        "count"
    )
    offsets = materialize(
        bucket_sizes.select(*bucket_key, bucket_offset.alias("_before"))
    )

    rank_in_bucket = row_number().over(Window.partitionBy(*bucket_key).orderBy(*order))
    numbered = bucketed.drop("_bounds").withColumn("_within", rank_in_bucket)
    seq = coalesce("_before", lit(0)) + col("_within")
    return numbered.join(broadcast(offsets), bucket_key, "left").select(
        *df.columns, seq.alias("seq")
    )


def with_running_totals(
    df: DataFrame,
    order: Order,
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
    group_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals within each group, up to and including the current row.

    ``totals`` maps output column names to the integer expressions to sum. ``group_totals`` maps
    any of those names to an additional output column for the total of the whole group.
    """
    sliced = _with_offsets(_slice(df, [*by, *order]), by, totals)
    running_window = Window.partitionBy("_slice", *by).orderBy("_row")
    running_cols = [
        (col(f"_before_{name}") + F.sum(value).over(running_window)).alias(name)
        for name, value in totals.items()
    ]
    group_total_cols = [
        col(f"_all_{name}").alias(alias) for name, alias in (group_totals or {}).items()
    ]
    # Hash partitioning on the slice ID would put several slices in one task and leave others idle.
    repartitioned = sliced.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )
    return repartitioned.select(*df.columns, *running_cols, *group_total_cols)


def with_lags(
    numbered: DataFrame, by: Sequence[str], value: Column, names: Sequence[str]
) -> DataFrame:
    """Add ``value`` lagged by one row as ``names[0]``, by two rows as ``names[1]``, and so on."""
    shifts = {name: (value, -lag) for lag, name in enumerate(names, 1)}
    return with_lag_lead(numbered, by, shifts)


def with_lag_lead(
    numbered: DataFrame, by: Sequence[str], shifts: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Add a lead column for each ``name: (value, offset)`` in ``shifts``; negative offsets lag.

    The input needs a global ``position`` column in which each group is contiguous. Rows are split
    into blocks by position, and boundary rows are replicated into adjacent blocks, so no window
    is much larger than a block. Offsets that fall outside the group yield null.
    """
    offsets = [0, *(offset for _, offset in shifts.values())]
    first_block, own_block, last_block = (
        trunc_div(col("position") - offset, LAG_BLOCK_ROWS)
        for offset in (max(offsets), 0, min(offsets))
    )
    block_window = Window.partitionBy("_block", *by).orderBy("position")
    return (
        numbered.withColumn("_block", explode(sequence(first_block, last_block)))
        .withColumns(
            {name: lead(*shift).over(block_window) for name, shift in shifts.items()}
        )
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def top_per_group(df: DataFrame, order: Order, by: Sequence[str], k: int) -> DataFrame:
    """Keep the top ``k`` rows of each group and add their rank as ``rnk``.

    For ``k`` up to the window group limit threshold, Spark trims each group to ``k`` rows per task
    before the shuffle, which makes a window safe for any group size. For larger ``k``, all rows
    are ranked using range partitioning.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rnk", row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = with_position(df, order, by, "rnk")
    return ranked.filter(col("rnk") <= k).withColumn("rnk", col("rnk").cast("bigint"))


def _slice(df: DataFrame, order: Order) -> DataFrame:
    position_cols = {"_slice": spark_partition_id(), "_row": row_index_in_partition()}
    return materialize(df.orderBy(*order).withColumns(position_cols))


def _with_offsets(
    sliced: DataFrame, by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add the offsets of each row's run within its group. A run is one group's rows in one slice.

    Adds the run's ``_first`` row index and, per value, the sums over the group's preceding runs
    (``_before_<name>``) and over all its runs (``_all_<name>``). A group has at most one run per
    slice, so when ``by`` is empty the runs are collected to the driver and inlined as literals.
    """
    sums = (sum_or_zero(value).alias(name) for name, value in values.items())
    runs = sliced.groupBy("_slice", *by).agg(
        F.min("_row").alias("_first"), F.max("_row").alias("_last"), *sums
    )
    offsets = {}
    if by:
        group_window = Window.partitionBy(*by)
        for name in values:
            offsets[f"_before_{name}"] = F.sum(name).over(
                group_window.orderBy("_slice")
            ) - col(name)
            offsets[f"_all_{name}"] = F.sum(name).over(group_window)
        run_offsets = materialize(runs.withColumns(offsets).drop(*values))
        return join_runs(sliced, run_offsets, ["_slice", *by])

    runs_by_slice = {run["_slice"]: run for run in runs.collect()}
    n_slices = max(runs_by_slice, default=0) + 1
    for name in values:
        slice_totals = (
            runs_by_slice[i][name] if i in runs_by_slice else 0 for i in range(n_slices)
        )
        prefix_sums = list(accumulate(slice_totals, initial=0))
        lookup = expr(f"array({', '.join(map(str, prefix_sums))})").cast(
            "array<bigint>"
        )
        offsets[f"_before_{name}"] = lookup[col("_slice")]
        offsets[f"_all_{name}"] = lit(prefix_sums[-1]).cast("bigint")
    return sliced.withColumns({"_first": lit(0), **offsets})
