"""Queries over precomputed counts, without the source text: count files, shards and buckets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.jobs import saved_counts
from corpusfreq.operators import buckets, count_files
from corpusfreq.operators.counting import normalize_counts
from corpusfreq.operators.ordering import rank_counts
from corpusfreq.plans import sql
from corpusfreq.scratch import new_scratch_path
from corpusfreq.sources.tables import load_table, repartition_small_scan, table_path

log = logging.getLogger(__name__)

_SHARD_ROWS = "(SELECT * FROM shard_counts WHERE word IS NOT NULL AND cnt IS NOT NULL)"


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load word-count pairs from count files into a typed table, quarantining malformed lines."""
    output_path = new_scratch_path(spark, "loaded-counts")
    return saved_counts.load_count_files(
        _load_count_lines(spark, data_dir), output_path
    ).pairs


COUNT_PAIRS_SQL = f"SELECT * FROM {sql.PAIRS}"


def sort_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each count file in rank order, skipping files with malformed lines."""
    input_path = table_path(data_dir, "count_lines")
    output_path = new_scratch_path(spark, "sorted-counts")
    return saved_counts.sort_count_files(spark, input_path, output_path).pairs


SORTED_COUNT_FILES_SQL = f"""
SELECT run_id, side, row_number() OVER (PARTITION BY run_id, side {sql.RANK_ORDER_BY}) AS rnk, word, cnt
FROM {sql.PAIRS} ANTI JOIN (SELECT * FROM {sql.PARSED_LINES} WHERE is_bad) USING (run_id, side)"""


def verify_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose counts differ between each run's candidate and baseline files."""
    output_path = new_scratch_path(spark, "verified-counts")
    return saved_counts.verify_count_files(
        _load_count_lines(spark, data_dir), output_path
    ).differences


COUNT_DIFFERENCES_SQL = f"""
SELECT *, CASE WHEN candidate_cnt IS NULL THEN 'missing' WHEN baseline_cnt IS NULL THEN 'extra'
               ELSE 'different' END AS verdict
FROM (SELECT run_id, word, (sum(cnt) FILTER (side = 'baseline'))::BIGINT AS baseline_cnt,
             (sum(cnt) FILTER (side = 'candidate'))::BIGINT AS candidate_cnt
      FROM {sql.PAIRS} GROUP BY ALL)
WHERE baseline_cnt IS DISTINCT FROM candidate_cnt"""


def audit_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for malformed lines, non-positive counts, duplicate words and rank order."""
    return count_files.audit_count_files(
        _load_count_lines(spark, data_dir), saved_counts.FILE_KEY
    )


COUNT_FILE_AUDIT_SQL = f"""
WITH pairs AS (
    SELECT *, cnt > lag(cnt) OVER w OR (cnt = lag(cnt) OVER w AND word < lag(word) OVER w) AS breaks
    FROM {sql.PAIRS} WINDOW w AS (PARTITION BY run_id, side ORDER BY line_no, pair_no)),
files AS (
    SELECT run_id, side, count(*) FILTER (is_bad) AS n_bad_lines
    FROM {sql.PARSED_LINES} GROUP BY ALL)
SELECT *, n_bad_lines + n_repeats + n_not_positive + n_breaks = 0 AS is_valid
FROM (SELECT run_id, side, n_bad_lines, count(word) AS n_pairs,
             count(word) - count(DISTINCT word) AS n_repeats,
             count(*) FILTER (cnt <= 0) AS n_not_positive, count(*) FILTER (breaks) AS n_breaks,
             min(line_no) FILTER (breaks) AS first_break_line
      FROM files LEFT JOIN pairs USING (run_id, side) GROUP BY ALL)"""


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts across all shards and write them as one ranked table."""
    shards = load_table(spark, data_dir, "shard_counts")
    merged = saved_counts.merge_shards(
        [shards], new_scratch_path(spark, "merged-counts")
    )
    log.info("ignored %d rows without a word or a count", merged.ignored_rows)
    return merged.counts


MERGED_SHARDS_SQL = sql.rank_by_count(f"""(
SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT shard_id) AS n_shards
FROM {_SHARD_ROWS} GROUP BY word)""")


def normalize_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate and rank the shards' raw token counts, ignoring case and punctuation."""
    return rank_counts(normalize_counts(load_table(spark, data_dir, "shard_counts")))


NORMALIZED_SHARDS_SQL = sql.rank_by_count(f"""(
SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT form) AS n_forms
FROM (SELECT word AS form, {sql.normalized("word")} AS word, cnt FROM {_SHARD_ROWS})
WHERE word <> '' GROUP BY word)""")


def flatten_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode count buckets into one row per word, ranked within each ``tally_id``."""
    return buckets.flatten_buckets(
        load_table(spark, data_dir, "count_buckets"), ["tally_id"]
    )


FLATTENED_BUCKETS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY tally_id {sql.RANK_ORDER_BY}) AS rnk
FROM (SELECT DISTINCT tally_id, unnest(words) AS word, cnt FROM count_buckets)
WHERE word IS NOT NULL AND cnt IS NOT NULL"""


def _load_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "count_lines"))
