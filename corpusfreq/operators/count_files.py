"""Parsing, auditing and comparing saved frequency files loaded as numbered lines.

The input has ``line_no`` and ``text``, plus any columns that identify the source file.
A line holds any number of word and count pairs; one invalid count makes the whole line malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    posexplode,
    struct,
    when,
)

from corpusfreq.errors import MalformedCountsError
from corpusfreq.functions.count_lines import (
    get_malformed_reason,
    is_malformed,
    is_simple_count_line,
    pairs_of,
)
from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.counting import merge_counts
from corpusfreq.operators.ordering import with_position, with_lags


def parse_pairs(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``text`` into ``pair_no``, ``word`` and ``cnt``. Duplicate words are not merged.

    Malformed lines are dropped, or raise :class:`MalformedCountsError` if ``strict`` is set.
    """
    if strict and (malformed_row := malformed_lines(lines).first()):
        raise MalformedCountsError(f"malformed line: {malformed_row.asDict()}")
    valid_pairs = when(~is_malformed("_pairs"), col("_pairs"))
    key_columns = lines.drop("text").columns
    return (
        _with_pairs(lines)
        .select(*key_columns, posexplode(valid_pairs).alias("_index", "_pair"))
        .select(
            *key_columns, (col("_index").cast("bigint") + 1).alias("pair_no"), "_pair.*"
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_pairs` rejects, each with a ``reason``."""
    rejected = _with_pairs(lines.filter(~is_simple_count_line("text"))).filter(
        is_malformed("_pairs")
    )
    return rejected.select(
        *lines.columns, get_malformed_reason("_fields").alias("reason")
    )


def audit_count_files(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Check each file for malformed lines, non-positive counts, duplicate words and sort order."""
    numbered = with_position(parse_pairs(lines), [*file_keys, "line_no", "pair_no"])
    pairs = with_lags(numbered, file_keys, struct("cnt", "word"), ["before"])
    cnt = col("cnt")
    word = col("word")
    prev = col("before")
    is_out_of_order = (cnt > prev["cnt"]) | (
        (cnt == prev["cnt"]) & (word < prev["word"])
    )
    pair_stats = pairs.groupBy(*file_keys).agg(
        count("*").alias("n_pairs"),
        (count("*") - count_distinct("word")).alias("n_repeats"),
        count_if(cnt <= 0).alias("n_not_positive"),
        count_if(is_out_of_order).alias("n_breaks"),
        F.min(when(is_out_of_order, col("line_no"))).alias("first_break_line"),
    )
    line_stats = (
        _with_pairs(lines)
        .groupBy(*file_keys)
        .agg(count_if(is_malformed("_pairs")).alias("n_bad_lines"))
    )
    error_columns = ["n_bad_lines", "n_repeats", "n_not_positive", "n_breaks"]
    file_stats = line_stats.join(pair_stats, list(file_keys), "left").fillna(
        0, ["n_pairs", *error_columns]
    )
    return file_stats.withColumn("is_valid", greatest(*error_columns) == 0)


def compare_counts(
    baseline: DataFrame, candidate: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the words that differ between two frequency tables, with totals and a ``verdict``.

    The verdict is ``missing`` from the candidate, ``extra`` in it, or ``different``. A word with a
    count of 0 is not treated as absent.
    """
    expected = merge_counts(baseline, by=by).withColumnRenamed("cnt", "baseline_cnt")
    actual = merge_counts(candidate, by=by).withColumnRenamed("cnt", "candidate_cnt")
    verdict = (
        when(col("candidate_cnt").isNull(), "missing")
        .when(col("baseline_cnt").isNull(), "extra")
        .when(col("baseline_cnt") != col("candidate_cnt"), "different")
    )
    joined = expected.join(actual, [*by, "word"], "full")
    return joined.withColumn("verdict", verdict).filter(col("verdict").isNotNull())


def _with_pairs(lines: DataFrame) -> DataFrame:
    tokenized = lines.withColumn("_fields", Tokenizer.WHITESPACE.tokens("text"))
    return tokenized.withColumn("_pairs", pairs_of("_fields"))
