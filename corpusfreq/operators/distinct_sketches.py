"""Estimate vocabulary size and overlap with fixed-size sketches, without shuffling any words."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
)

from corpusfreq.operators.expansion import repeat_rows
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import with_position

# 2^14 registers or samples: a standard error of 0.8% for cardinality and 0.004 for Jaccard.
LG_SKETCH_SIZE = 14
MERGE_SALT_BUCKETS = 256


def estimate_vocabulary_size(words: DataFrame, by: str) -> DataFrame:
    """Return the exact token count and estimated distinct word count for each group.

    The counts are ``n_tokens`` and ``est_words``. ``is_total`` marks the grand total row.
    """
    partial_sketches = _group_with_salt(words, by).agg(
        count("*").alias("n_tokens"),
        hll_sketch_agg("word", LG_SKETCH_SIZE).alias("sketch"),
    )
    estimates = partial_sketches.rollup(by).agg(
        (grouping(by) == 1).alias("is_total"),
        F.sum("n_tokens").alias("n_tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("est_words"),
    )
    return estimates.select("is_total", by, "n_tokens", "est_words")


def build_hll_sketches(words: DataFrame, by: str) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of at most 16 KB per group."""
    partial_sketches = _group_with_salt(words, by).agg(
        hll_sketch_agg("word", LG_SKETCH_SIZE).alias("sketch")
    )
    return partial_sketches.groupBy(by).agg(hll_union_agg("sketch").alias("sketch"))


def estimate_rolling_vocabulary(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct word counts.

    Expects the output of :func:`build_hll_sketches` grouped by ``written_on``. The unpartitioned
    window holds only one small row per calendar day, regardless of corpus size.
    """
    date_window = Window.orderBy(unix_date("written_on"))
    merged_sketch = hll_union_agg("sketch")
    return daily_sketches.select(
        "written_on",
        hll_sketch_estimate("sketch").alias("est_day"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "est_week"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("est_total"),
    )


def build_theta_sketches(words: DataFrame, by: str) -> DataFrame:
    """Build one theta ``sketch`` of at most 128 KB per group.

    Unlike HyperLogLog sketches, theta sketches support intersection.
    """
    partial_sketches = _group_with_salt(words, by).agg(
        theta_sketch_agg("word", LG_SKETCH_SIZE).alias("sketch")
    )
    return partial_sketches.groupBy(by).agg(
        theta_union_agg("sketch", LG_SKETCH_SIZE).alias("sketch")
    )


def estimate_vocabulary_overlap(sketches: DataFrame, by: str) -> DataFrame:
    """Estimate the Jaccard similarity (``est_jaccard``) of each pair ``<by>_a`` < ``<by>_b``.

    Expects the output of :func:`build_theta_sketches`. The result needs every pair, so pairs are
    generated as indexes and distributed across all tasks before the sketches are joined in.
    """
    indexed = with_position(sketches.select(by, "sketch"), [by], name="index")
    right_indexes = indexed.select(col("index").alias("index_b"))
    pairs = repeat_rows(right_indexes, col("index_b") - 1, "index_a")
    for side in "ab":
        renamed = indexed.toDF(*(f"{name}_{side}" for name in indexed.columns))
        pairs = join_lookup(pairs, renamed, [f"index_{side}"])
    # Size the union to hold both samples so it has the same sampling rate as the intersection.
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", LG_SKETCH_SIZE + 1)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        f"{by}_a", f"{by}_b", (intersection_size / union_size).alias("est_jaccard")
    )


def _group_with_salt(words: DataFrame, by: str) -> GroupedData:
    """Group by a salted key so that no single task merges all of a group's partial sketches."""
    return words.withColumn("_lane", spark_partition_id() % MERGE_SALT_BUCKETS).groupBy(
        by, "_lane"
    )
