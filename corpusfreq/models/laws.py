"""Zipf's and Heaps' laws, fitted per folder by log-log least squares regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from corpusfreq.operators.expansion import repeat_rows
from corpusfreq.operators.synthesis import MIN_TOTAL


def fit_zipf(folder_counts: DataFrame) -> DataFrame:
    """Fit ln(count) = ``intercept`` + ``slope`` ln(rank), one point per word.

    The fit does not depend on which word has which rank, so the points are generated from the
    frequency spectrum without sorting words. Folders with only one distinct count are excluded.
    """
    spectrum = folder_counts.groupBy("folder", "cnt").agg(count("*").alias("n_tied"))
    cumulative_words = F.sum("n_tied").over(
        Window.partitionBy("folder").orderBy(desc("cnt"))
    )
    with_offsets = spectrum.withColumn("ranks_above", cumulative_words - col("n_tied"))
    points = repeat_rows(with_offsets, col("n_tied"), "tie")
    y = ln("cnt")
    x = ln(col("ranks_above") + col("tie"))
    fits = points.groupBy("folder").agg(
        count("*").alias("n_words"),
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
        regr_r2(y, x).alias("r2"),
        _has_multiple_values("cnt").alias("has_fit"),
    )
    return fits.filter("has_fit").drop("has_fit")


def fit_heaps(
    file_counts: DataFrame, files: DataFrame, forecast_tokens: int = MIN_TOTAL
) -> DataFrame:
    """Fit words = ``factor`` tokens^``exponent``, one point per file, and forecast vocabulary size.

    ``forecast_words`` is the fitted size for a text of ``forecast_tokens``. Folders whose files
    all have the same token count or the same vocabulary size are excluded.
    """
    sizes = file_counts.groupBy("file_id").agg(
        F.sum("cnt").alias("n_tokens"), count("*").alias("n_words")
    )
    points = sizes.join(files.select("file_id", "folder"), "file_id", "left")
    y, x = ln("n_words"), ln("n_tokens")
    slope = regr_slope(y, x)
    intercept = regr_intercept(y, x)
    fits = points.groupBy("folder").agg(
        count("*").alias("n_files"),
        exp(intercept).alias("factor"),
        slope.alias("exponent"),
        exp(intercept + slope * ln(lit(forecast_tokens))).alias("forecast_words"),
        (_has_multiple_values("n_tokens") & _has_multiple_values("n_words")).alias(
            "has_fit"
        ),
    )
    return fits.filter("has_fit").drop("has_fit")


def _has_multiple_values(column: str) -> Column:
    return F.min(column) < F.max(column)
