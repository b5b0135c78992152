"""Read and write count files: ``word<TAB>count<LF>``, unquoted and without a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, substring_index

from corpusfreq.functions.count_lines import format_count_line
from corpusfreq.operators.count_files import parse_pairs
from corpusfreq.operators.ordering import ranking
from corpusfreq.sources.text_files import (
    read_in_name_order,
    read_lines,
    write_lines,
    write_single_file,
)


def write_counts(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ranked counts. Reading the files in name order gives rank order."""
    write_fn = write_single_file if single_file else write_lines
    write_fn(counts.select("word", "cnt"), format_count_line(), ranking(), path)


def read_counts(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read all (``word``, ``cnt``) pairs from count files without merging duplicate words.

    A malformed line raises :class:`MalformedCountsError`, or is skipped if not ``strict``.
    """
    return parse_pairs(read_lines(spark, path), strict).select("word", "cnt")


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_counts`, using each word's line number as ``rnk``.

    Lines are split on the last tab, so words that contain tabs are preserved.
    """
    count_str = substring_index("text", "\t", -1)
    return read_in_name_order(spark, path).select(
        left("text", length("text") - length(count_str) - 1).alias("word"),
        count_str.cast("bigint").alias("cnt"),
        col("line_no").alias("rnk"),
    )
