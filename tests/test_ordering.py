import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from corpusfreq.operators import ordering
from corpusfreq.operators.buckets import flatten_buckets, frequency_buckets
from tests.helpers import (
    make_counts_df,
    make_df,
    sort_rows,
    get_executed_plan,
    rank_counts,
    rows,
)


@pytest.fixture(scope="module")
def skewed():
    """Return (group, value) rows with unique values and over half the rows in one group."""
    rng = random.Random(3)
    groups = ["hot"] * 40 + [None] * 5 + [f"g{n}" for n in range(20)]
    return [(rng.choice(groups), value) for value in rng.sample(range(10**6), 10_000)]


def numbered(data):
    group_counts = Counter()
    for group, value in sort_rows(data):
        group_counts[group] += 1
        yield group, value, group_counts[group]


def test_rank_counts_breaks_ties_by_code_point(spark):
    expected_order = ["10", "9", "Z", "a", "é", "\N{FULLWIDTH TILDE}", "\U0001f600"]
    result_df = ordering.rank_counts(
        make_counts_df(spark, dict.fromkeys(reversed(expected_order), 1))
    )
    assert rows(result_df.select("rnk", "word")) == list(enumerate(expected_order, 1))


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_positions_are_consecutive_across_partitions(
    spark, skewed, as_if_large, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = make_df(spark, "g string, v int", skewed)
    result_df = ordering.with_position(df, ["v"], ["g"], name="at", group_size="of")
    group_sizes = Counter(group for group, _ in skewed)
    assert rows(result_df.select("g", "v", "at", "of")) == [
        (*row, group_sizes[row[0]]) for row in numbered(skewed)
    ]


def test_secondary_sort_spreads_skewed_group_across_partitions(
    spark, skewed, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result_df = ordering.secondary_sort(
        make_df(spark, "g string, v int", skewed), ["g"], ["v"]
    )
    partition_sizes_df = result_df.groupBy(spark_partition_id()).count()
    assert max(n for _, n in rows(partition_sizes_df)) < len(skewed) / 5


def test_running_totals(spark, skewed, as_if_large):
    values = sorted((value * 10**6 for _, value in skewed), reverse=True)
    df = make_df(spark, "v bigint", [(value,) for value in values])
    result_df = ordering.with_running_totals(df, [desc("v")], {"total": col("v")})
    assert rows(result_df) == sorted(zip(values, accumulate(values)))


def test_lags_cross_block_but_not_group_boundaries(spark, skewed, as_if_large):
    assert len(skewed) > 2 * ordering.LAG_BLOCK_ROWS
    df = ordering.with_position(make_df(spark, "g string, v int", skewed), ["g", "v"])
    result_df = ordering.with_lags(df, ["g"], col("v"), ["one_back", "two_back"]).drop(
        "position"
    )
    value_at = {(group, position): value for group, value, position in numbered(skewed)}
    assert rows(result_df) == [
        (
            group,
            value,
            value_at.get((group, position - 1)),
            value_at.get((group, position - 2)),
        )
        for group, value, position in numbered(skewed)
    ]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group(spark, skewed, k):
    result_df = ordering.top_per_group(
        make_df(spark, "g string, v int", skewed), ["v"], ["g"], k
    )
    assert rows(result_df) == [row for row in numbered(skewed) if row[2] <= k]


def test_top_per_group_applies_limit_before_shuffle(spark, skewed):
    result_df = ordering.top_per_group(
        make_df(spark, "g string, v int", skewed), ["v"], ["g"], 3
    )
    assert "WindowGroupLimit" in get_executed_plan(result_df).split("Exchange")[1]


def test_flatten_buckets_restores_ranked_counts(spark, as_if_large):
    counts = {f"w{n}": 1 if n % 3 else n % 7 for n in range(100)}
    buckets_df = frequency_buckets(make_counts_df(spark, counts), page_size=10)
    pages = rows(buckets_df.filter("cnt = 1"))
    singletons = sorted(word for word, cnt in counts.items() if cnt == 1)
    assert pages == [
        (1, n // 10 + 1, singletons[n : n + 10], len(singletons))
        for n in range(0, len(singletons), 10)
    ]
    flattened_df = flatten_buckets(buckets_df).select("rnk", "word", "cnt")
    assert rows(flattened_df) == [
        (rank, *pair) for rank, pair in enumerate(rank_counts(counts), 1)
    ]
