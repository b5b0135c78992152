import re

import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from corpusfreq.operators.expansion import BLOCK_ROWS, repeat_rows
from corpusfreq.operators.joins import join_lookup, fits_broadcast
from corpusfreq.session import broadcast_limit
from tests.helpers import make_df, get_executed_plan, rows, make_text_df

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 7 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(N_ROWS, numPartitions=12).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return make_df(
        spark, "key bigint, label string", [(k, f"#{k}") for k in [None, *range(900)]]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit", ["10MB", "100b"])
def test_broadcast_and_sort_merge_lookups_match_null_safe_join(
    skewed, lookup, configure, how, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    expected_df = skewed.join(
        lookup, skewed["key"].eqNullSafe(lookup["key"]), how
    ).drop(lookup["key"])
    joined_df = join_lookup(skewed, lookup, ["key"], how)
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (limit == "100b")
    assert rows(joined_df) == rows(expected_df)


def test_join_lookup_spreads_hot_key_across_partitions(
    skewed, lookup, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    partition_sizes_df = (
        join_lookup(skewed, lookup, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert max(n for _, n in rows(partition_sizes_df)) < N_ROWS / 6


def test_incorrect_hot_key_estimate_does_not_change_result(skewed, lookup, as_if_large):
    wrong_keys_df = skewed.withColumn("key", lit(500).cast("bigint"))
    expected = rows(join_lookup(skewed, lookup, ["key"], "left"))
    assert (
        rows(join_lookup(skewed, lookup, ["key"], "left", keys_like=wrong_keys_df))
        == expected
    )


def test_fits_broadcast_measures_bytes_not_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    assert broadcast_limit(spark) == 2048
    assert fits_broadcast(make_text_df(spark, "short", None))
    assert not fits_broadcast(make_text_df(spark, "long" * 1000))
    assert not fits_broadcast(
        make_text_df(spark, "long" * 1000).select(array("text").alias("list"))
    )


def test_repeat_rows_numbers_copies_across_blocks(spark):
    repeat_counts = [
        None,
        -1,
        0,
        1,
        BLOCK_ROWS - 1,
        BLOCK_ROWS,
        BLOCK_ROWS + 1,
        3 * BLOCK_ROWS,
    ]
    repeated_df = repeat_rows(
        make_df(spark, "n int", [(n,) for n in repeat_counts]), col("n"), "copy"
    )
    assert rows(repeated_df) == [
        (n, copy) for n in repeat_counts[3:] for copy in range(1, n + 1)
    ]


def test_repeat_rows_spreads_copies_across_partitions(spark):
    repeated_df = repeat_rows(spark.range(1), lit(1_000_000), "copy")
    partition_sizes = [
        n for _, n in rows(repeated_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 140_000


def test_repeat_rows_shuffles_between_explodes(spark):
    plan = get_executed_plan(repeat_rows(spark.range(1), lit(10**12), "copy"))
    assert re.findall("Generate|Exchange", plan) == ["Generate", "Exchange"] * 2 + [
        "Generate"
    ]
