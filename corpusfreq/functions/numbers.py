"""Exact 64-bit integer arithmetic and deterministic pseudorandom values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    raise_error,
    xxhash64,
)

WIDE_DECIMAL_TYPE = "decimal(38,0)"


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down. The divisor must be positive."""
    return trunc_div(dividend, divisor) - (dividend % divisor < 0).cast("bigint")


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up. The divisor must be positive."""
    return trunc_div(dividend, divisor) + (dividend % divisor > 0).cast("bigint")


def to_bigint_checked(total: Column) -> Column:
    """Cast a wide decimal total to bigint, failing on overflow regardless of ANSI mode."""
    return coalesce(
        total.try_cast("bigint"), raise_error("a total count exceeds 64 bits")
    )


def exact_sum(column: str) -> Column:
    """Sum signed counts. Only the final total must fit in a bigint, so row order is irrelevant."""
    return to_bigint_checked(F.sum(col(column).cast(WIDE_DECIMAL_TYPE)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a uniform 64-bit hash of the seed and values, independent of row order and retries."""
    return xxhash64(lit(seed).cast("bigint"), *columns)
