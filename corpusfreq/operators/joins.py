"""Skew-safe many-to-one joins that choose a join strategy at run time.

Word, file and folder keys are all heavily skewed, and their lookup tables grow with the corpus.
Each lookup table is therefore measured first, then broadcast if it fits and shuffled otherwise.
Both strategies use null-safe key equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from corpusfreq.functions.numbers import trunc_div, sum_or_zero
from corpusfreq.scratch import materialize
from corpusfreq.session import broadcast_limit, shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01
CHUNK_ROWS = 1024


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one row per join key.

    A lookup too large to broadcast is shuffled, with each hot key salted in proportion to its
    share of the rows. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    Either side may be evaluated twice, so pass table scans or materialized DataFrames. If ``df``
    is expensive, pass a cheaper DataFrame with the same keys as ``keys_like`` to detect hot keys.
    """
    if fits_broadcast(lookup):
        return _join(df, broadcast(lookup), on, how)
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, on)
    return join_salted(df, lookup, on, hot_keys, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a salted sort-merge join using precomputed ``hot_keys`` from :func:`find_hot_keys`.

    This is the shuffle fallback of :func:`join_lookup`.
    """
    df, lookup = (_join(side, broadcast(hot_keys), on, "left") for side in (df, lookup))
    n_salts = coalesce("_salts", lit(1))
    # Salting by partition ID is stable across task retries and also spreads out identical rows.
    df = df.withColumn("_salt", spark_partition_id() % n_salts).drop("_salts")
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))).drop(
        "_salts"
    )
    return _join(df, lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_runs(df: DataFrame, runs: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join each row to the metadata of its run, a contiguous range of rows with the same key.

    ``df`` must have a ``_row`` number. ``runs`` must be materialized and hold each run's ``_first``
    and ``_last`` row numbers. If ``runs`` is too large to broadcast, each run is split into small
    chunks so that long runs do not skew the join.
    """
    if fits_broadcast(runs):
        return _join(df, broadcast(runs), on, "inner")
    row_chunk, first_chunk, last_chunk = (
        trunc_div(col(name), CHUNK_ROWS) for name in ("_row", "_first", "_last")
    )
    chunks = runs.withColumn("_piece", explode(sequence(first_chunk, last_chunk))).hint(
        "merge"
    )
    return _join(
        df.withColumn("_piece", row_chunk), chunks, [*on, "_piece"], "inner"
    ).drop("_piece")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` against ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = broadcast_limit(df.sparkSession)
    if limit < 0:
        return False
    row_bytes = sum(map(_payload_bytes, df.schema), lit(8 * (len(df.columns) + 1)))
    return df.agg(sum_or_zero(row_bytes)).first()[0] <= limit


def find_hot_keys(df: DataFrame, on: Sequence[str], min_sampled: int = 1) -> DataFrame:
    """Sample ``df`` to find keys with more rows than half an average shuffle partition.

    Returns each hot key with its number of salt buckets, ``_salts``. The result has fewer than two
    keys per shuffle partition.
    """
    n_buckets = 2 * shuffle_partitions(df.sparkSession)
    key_counts = (
        df.select(*on).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*on).count()
    )
    n_salts = ceil(
        col("count") * n_buckets / key_counts.agg(F.sum("count")).scalar()
    ).cast("int")
    candidates = key_counts.filter(col("count") >= min_sampled).select(
        *on, n_salts.alias("_salts")
    )
    return materialize(candidates.filter(col("_salts") > 1))


def _payload_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(0)
    return coalesce(octet_length(value).cast("bigint"), lit(0))


def _join(df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
