"""Jobs that load, sort, verify and merge previously saved word counts.

Saved files are passed as a table of ``run_id``, ``side``, ``line_no`` and ``text``. Each job writes
its result datasets under its output path, fully overwriting each one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from corpusfreq.functions.count_lines import format_count_line
from corpusfreq.functions.numbers import exact_sum
from corpusfreq.operators.count_files import (
    compare_counts,
    malformed_lines,
    parse_pairs,
)
from corpusfreq.operators.counting import is_countable
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import rank_counts, ranking, with_position
from corpusfreq.sources.storage import validate_no_overlap
from corpusfreq.sources.tables import (
    SCHEMAS,
    require_columns,
    repartition_small_scan,
    reset_output_dirs,
    write_table,
)
from corpusfreq.sources.text_files import (
    read_lines,
    read_text_lines,
    write_grouped_lines,
)

FILE_KEY = ("run_id", "side")
SIDES = ("baseline", "candidate")
SHARD_COUNTS_SCHEMA = "shard_id bigint, word string, cnt bigint"


class LoadResult(NamedTuple):
    pairs: DataFrame
    quarantine: DataFrame


class SortResult(NamedTuple):
    pairs: DataFrame
    failed_files: DataFrame


class VerificationResult(NamedTuple):
    differences: DataFrame
    quarantine: DataFrame
    runs: DataFrame


class MergeResult(NamedTuple):
    counts: DataFrame
    ignored_rows: int


def load_count_files(
    lines: DataFrame, output_path: str, strict: bool = False
) -> LoadResult:
    """Write parsed counts to ``pairs`` and malformed lines, with reasons, to ``quarantine``.

    If ``strict`` is set, a malformed line fails the job before anything is written.
    """
    validate_no_overlap(lines.sparkSession, output_path, lines)
    return LoadResult(
        write_table(parse_pairs(lines, strict), f"{output_path}/pairs"),
        write_table(malformed_lines(lines), f"{output_path}/quarantine"),
    )


def sort_count_files(
    spark: SparkSession, input_path: str, output_path: str, plain_text: bool = False
) -> SortResult:
    """Rewrite each valid file in ranked order under ``sorted``; list invalid files in ``failed``.

    The input is a Parquet table of lines, or text files if ``plain_text`` is set. Any malformed
    line rejects its entire file, and the first such line is reported. ``sorted`` is cleared first
    and written last, so its success marker indicates that the whole output is complete.
    """
    if plain_text:
        validate_no_overlap(spark, output_path, read_lines(spark, input_path))
        lines = read_text_lines(spark, input_path)
        keys = ["file_name"]
    else:
        df = require_columns(spark.read.parquet(input_path), SCHEMAS["count_lines"])
        validate_no_overlap(spark, output_path, df)
        lines = repartition_small_scan(df)
        keys = list(FILE_KEY)
    first_error = F.min(struct("line_no", "text", "reason")).alias("first")
    errors = (
        malformed_lines(lines).groupBy(*keys).agg(first_error).select(*keys, "first.*")
    )
    reset_output_dirs(spark, f"{output_path}/sorted")
    failed_files = write_table(errors, f"{output_path}/failed")
    pairs = parse_pairs(join_lookup(lines, failed_files.select(*keys), keys, "anti"))
    ranked = with_position(pairs, [*ranking(), "line_no", "pair_no"], keys, "rnk")
    write_grouped_lines(
        ranked, format_count_line(), keys, col("rnk"), f"{output_path}/sorted"
    )
    return SortResult(ranked.select(*keys, "rnk", "word", "cnt"), failed_files)


def verify_count_files(lines: DataFrame, output_path: str) -> VerificationResult:
    """Compare each run's candidate with its baseline.

    Write mismatches to ``differences``, malformed lines to ``quarantine`` and a summary to
    ``runs``. A run is marked ``passed`` if it has no mismatches or malformed lines.
    """
    validate_no_overlap(lines.sparkSession, output_path, lines)
    compared_lines = lines.filter(col("side").isin(*SIDES))
    baseline, candidate = (
        parse_pairs(lines.filter(col("side") == side)) for side in SIDES
    )
    differences = write_table(
        compare_counts(baseline, candidate, ["run_id"]), f"{output_path}/differences"
    )
    quarantine = write_table(
        malformed_lines(compared_lines), f"{output_path}/quarantine"
    )
    findings = (
        compared_lines.select("run_id")
        .unionByName(differences.select("run_id", "verdict"), allowMissingColumns=True)
        .unionByName(quarantine.select("run_id", "reason"), allowMissingColumns=True)
    )
    runs = findings.groupBy("run_id").agg(
        count("verdict").alias("n_differences"),
        count("reason").alias("n_bad_lines"),
        (count("verdict") + count("reason") == 0).alias("passed"),
    )
    return VerificationResult(
        differences, quarantine, write_table(runs, f"{output_path}/runs")
    )


def merge_shards(tables: Sequence[DataFrame], output_path: str) -> MergeResult:
    """Sum tables of ``shard_id``, ``word`` and ``cnt`` into one ranked table with ``n_shards``.

    Rows missing a word or count are skipped and counted in ``ignored_rows``. A total that
    overflows 64 bits fails the job and leaves the existing output intact.
    """
    validated = [require_columns(table, SHARD_COUNTS_SCHEMA) for table in tables]
    shard_counts = reduce(DataFrame.unionByName, validated)
    validate_no_overlap(shard_counts.sparkSession, output_path, shard_counts)
    totals = (
        shard_counts.filter(is_countable())
        .groupBy("word")
        .agg(
            exact_sum("cnt").alias("cnt"), count_distinct("shard_id").alias("n_shards")
        )
    )
    merged_counts = write_table(rank_counts(totals), output_path)
    return MergeResult(
        merged_counts, ignored_rows=shard_counts.filter(~is_countable()).count()
    )
