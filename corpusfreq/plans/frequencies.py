"""Word frequency and ranking queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.jobs.word_count import count_column, store_file_counts
from corpusfreq.operators import buckets, ordering
from corpusfreq.plans import sql
from corpusfreq.plans.inputs import corpus, count_normalized_words, count_raw_tokens
from corpusfreq.scratch import new_scratch_path
from corpusfreq.sources import count_files
from corpusfreq.sources.tables import load_table, repartition_small_scan


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw token. The result is unordered."""
    return count_raw_tokens(spark, data_dir)


RAW_COUNTS_SQL = f"SELECT * FROM {sql.count_by_word(sql.tokens())}"


def rank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw tokens by descending count, breaking ties by token."""
    return ordering.rank_counts(count_raw_tokens(spark, data_dir))


def write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked raw token counts as text and read the ranking back as written."""
    path = new_scratch_path(spark, "counts")
    count_files.write_counts(count_raw_tokens(spark, data_dir), path)
    return count_files.read_ranking(spark, path)


RANKED_RAW_COUNTS_SQL = sql.rank_by_count(sql.count_by_word(sql.tokens()))


def word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ranked raw token counts for each document language."""
    documents = repartition_small_scan(load_table(spark, data_dir, "documents"))
    return count_column(
        documents, "text", "lang", new_scratch_path(spark, "language-counts")
    )


LANGUAGE_COUNTS_SQL = sql.rank_by_count(
    sql.count_by_word(sql.tokens("documents"), "lang"), "lang"
)


def file_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ranked normalized word counts for each file."""
    return store_file_counts(
        corpus(spark, data_dir), new_scratch_path(spark, "file-counts")
    )


FILE_COUNTS_SQL = sql.rank_by_count(
    sql.count_by_word(sql.words(), "file_id"), "file_id"
)


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number normalized words alphabetically within each group of equal counts."""
    return ordering.secondary_sort(
        count_normalized_words(spark, data_dir), ["cnt"], ["word"]
    )


POSITION_WITHIN_COUNT_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY cnt ORDER BY word) AS seq
FROM {sql.count_by_word(sql.words())}"""


def frequency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw tokens by count into sorted pages of up to 1,000 tokens."""
    return buckets.frequency_buckets(count_raw_tokens(spark, data_dir))


FREQUENCY_BUCKETS_SQL = f"""
SELECT cnt, (seq + 999) // 1000 AS page_no, list(word ORDER BY word) AS words, n_words
FROM (SELECT *, row_number() OVER (PARTITION BY cnt ORDER BY word) AS seq,
             count(*) OVER (PARTITION BY cnt) AS n_words
      FROM {sql.count_by_word(sql.tokens())})
GROUP BY ALL"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw tokens per frequency, with word and token totals at or above each."""
    return buckets.frequency_spectrum(count_raw_tokens(spark, data_dir))


FREQUENCY_SPECTRUM_SQL = f"""
SELECT cnt, count(*) AS n_words,
       (sum(count(*)) OVER (ORDER BY cnt DESC))::BIGINT AS words_at_least,
       (sum(sum(cnt)) OVER (ORDER BY cnt DESC))::BIGINT AS tokens_at_least
FROM {sql.count_by_word(sql.tokens())} GROUP BY cnt"""


def rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative corpus coverage of normalized words at each rank."""
    return buckets.rank_coverage(count_normalized_words(spark, data_dir))


RANK_COVERAGE_SQL = f"""
SELECT *, row_number() OVER ({sql.RANK_ORDER_BY}) AS rnk, rank() OVER (ORDER BY cnt DESC) AS tied_rnk,
       (sum(cnt) OVER ({sql.RANK_ORDER_BY}))::BIGINT AS running_cnt,
       sum(cnt) OVER ({sql.RANK_ORDER_BY}) / sum(cnt) OVER () AS coverage
FROM {sql.count_by_word(sql.words())}"""
