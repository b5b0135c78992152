"""Persisted corpus outputs: the text export, inverted index and incrementally updated counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.jobs import daily_counts, recount
from corpusfreq.jobs.inverted_index import build_index
from corpusfreq.jobs.text_tables import export_lines
from corpusfreq.operators.counting import join_counts_by_word
from corpusfreq.plans import sql
from corpusfreq.plans.inputs import corpus
from corpusfreq.scratch import new_scratch_path
from corpusfreq.sources.tables import load_table
from corpusfreq.sources.text_files import read_in_name_order


def write_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as plain text, ordered by file and line, and return the written lines."""
    path = new_scratch_path(spark, "corpus")
    export_lines(load_table(spark, data_dir, "corpus_lines"), path)
    return read_in_name_order(spark, path).withColumnRenamed("line_no", "out_line")


EXPORTED_LINES_SQL = rf"""
SELECT row_number() OVER (ORDER BY file_id, line_no) AS out_line,
       regexp_replace(coalesce(text, ''), '[\r\n]', ' ', 'g') AS text
FROM {sql.DISTINCT_LINES}"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index mapping each normalized word to the files and lines containing it."""
    return build_index(
        load_table(spark, data_dir, "corpus_lines"), new_scratch_path(spark, "index")
    )


POSTINGS_SQL = f"""
SELECT word, file_id, line_no // 1000 - (line_no % 1000 < 0)::BIGINT AS block_no, count(*) AS cnt,
       list_sort(list(DISTINCT line_no)) AS line_nos
FROM {sql.words(sql.DISTINCT_LINES)} GROUP BY ALL"""


def recount_revised_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw token counts, apply file revisions, and return the old and new counts."""
    path = new_scratch_path(spark, "revised-counts")
    lines = corpus(spark, data_dir)
    recount.store_initial_counts(lines, path)
    old_counts = recount.read_current_counts(spark, path)
    recount.apply_revisions(load_table(spark, data_dir, "file_revisions"), path)
    return join_counts_by_word(
        {"old_cnt": old_counts, "new_cnt": recount.read_current_counts(spark, path)}
    )


_REVISED_CORPUS = """(
    SELECT text FROM corpus_lines ANTI JOIN file_revisions USING (file_id)
    UNION ALL
    SELECT CASE WHEN NOT deleted THEN text END FROM file_revisions
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY revised_at DESC, revision_id DESC) = 1
)"""
COUNTS_BEFORE_AND_AFTER_SQL = f"""
SELECT word, coalesce(was.cnt, 0) AS old_cnt, coalesce(now.cnt, 0) AS new_cnt
FROM {sql.count_by_word(sql.tokens())} was
     FULL JOIN {sql.count_by_word(sql.tokens(_REVISED_CORPUS))} now USING (word)"""


def daily_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily normalized word counts, then backfill the days with late-arriving lines."""
    path = new_scratch_path(spark, "daily-counts")
    lines = corpus(spark, data_dir)
    daily_counts.store_on_time_lines(lines, path)
    daily_counts.backfill_late_lines(lines, path)
    return daily_counts.read_daily_counts(spark, path)


DAILY_COUNTS_SQL = f"""
SELECT {sql.WRITTEN_ON} AS written_on, word, count(*) AS cnt,
       count(*) FILTER ((received_at AT TIME ZONE 'UTC')::DATE > {sql.WRITTEN_ON}) AS late_cnt
FROM {sql.words()} WHERE written_at IS NOT NULL GROUP BY ALL"""
