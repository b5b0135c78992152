"""Vocabulary queries: dictionary coverage, trends over time and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.operators import compounds, dictionary, spelling, timeline
from corpusfreq.plans import sql
from corpusfreq.plans.inputs import corpus, count_normalized_words, count_raw_tokens
from corpusfreq.sources.tables import load_table

_DAILY_COUNTS = f"""(
    SELECT {sql.WRITTEN_ON} AS written_on, word, count(*) AS cnt
    FROM {sql.words()} WHERE written_at IS NOT NULL GROUP BY ALL)"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent normalized words, excluding stop words."""
    vocabulary = load_table(spark, data_dir, "vocabulary")
    return dictionary.top_words(count_normalized_words(spark, data_dir), vocabulary)


TOP_WORDS_SQL = f"""
WITH counts AS {sql.count_by_word(sql.words())}
SELECT *, row_number() OVER ({sql.RANK_ORDER_BY}) AS rnk,
       cnt / (SELECT sum(cnt) FROM counts) AS token_share
FROM counts WHERE word NOT IN (SELECT word FROM vocabulary WHERE is_stop) QUALIFY rnk <= 1000"""


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary word's occurrence count, file count and latest ``written_at``."""
    vocabulary = load_table(spark, data_dir, "vocabulary")
    return dictionary.vocabulary_counts(corpus(spark, data_dir), vocabulary)


DICTIONARY_USAGE_SQL = f"""
SELECT word, count(file_id) AS cnt, count(DISTINCT file_id) AS n_files,
       max(written_at) AS last_written_at
FROM vocabulary LEFT JOIN {sql.words()} USING (word) GROUP BY word"""


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked out-of-vocabulary words with the file and line of their first occurrence."""
    vocabulary = load_table(spark, data_dir, "vocabulary")
    return dictionary.unknown_words(corpus(spark, data_dir), vocabulary)


UNKNOWN_WORDS_SQL = f"""
SELECT word, cnt, row_number() OVER ({sql.RANK_ORDER_BY}) AS rnk,
       earliest[1] AS first_file_id, earliest[2] AS first_line_no
FROM (SELECT word, count(*) AS cnt, min([file_id, line_no]) AS earliest
      FROM {sql.words()} ANTI JOIN vocabulary USING (word) GROUP BY word)"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative token counts and vocabulary sizes."""
    return timeline.vocabulary_growth(timeline.daily_counts(corpus(spark, data_dir)))


VOCABULARY_GROWTH_SQL = f"""
SELECT *, (sum(n_tokens) OVER (ORDER BY written_on))::BIGINT AS total_tokens,
       (sum(new_words) OVER (ORDER BY written_on))::BIGINT AS total_words
FROM (SELECT written_on, sum(cnt)::BIGINT AS n_tokens, count(*) AS n_words,
             count(*) FILTER (written_on = first_day) AS new_words
      FROM (SELECT *, min(written_on) OVER (PARTITION BY word) AS first_day FROM {_DAILY_COUNTS})
      GROUP BY written_on)"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 words by count relative to the previous seven days."""
    return timeline.trending_words(timeline.daily_counts(corpus(spark, data_dir)))


TRENDING_WORDS_SQL = f"""
WITH daily AS {_DAILY_COUNTS}
SELECT *, cnt / (prior_cnt + 1) AS rise,
       row_number() OVER (PARTITION BY written_on ORDER BY rise DESC, cnt DESC, word) AS rnk
FROM (SELECT d.written_on, d.word, d.cnt, coalesce(sum(p.cnt), 0)::BIGINT AS prior_cnt
      FROM daily d LEFT JOIN daily p
           ON p.word = d.word AND p.written_on BETWEEN d.written_on - 7 AND d.written_on - 1
      GROUP BY ALL)
QUALIFY rnk <= 20"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized word's number of raw spellings and its most frequent spelling."""
    return spelling.spelling_variants(count_raw_tokens(spark, data_dir))


SPELLING_VARIANTS_SQL = f"""
SELECT word, sum(n)::BIGINT AS cnt, count(*) AS n_forms,
       first(form ORDER BY n DESC, form) AS top_form, max(n) AS top_form_cnt
FROM (SELECT word AS form, {sql.normalized("word")} AS word, cnt AS n
      FROM {sql.count_by_word(sql.tokens())})
WHERE word <> '' GROUP BY word"""


def fold_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each normalized word to its canonical spelling, the frequent word it derives from."""
    return spelling.fold_misspellings(count_normalized_words(spark, data_dir))


def split_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split compound words into dictionary words and return the ranked counts."""
    vocabulary = load_table(spark, data_dir, "vocabulary")
    return compounds.split_compounds(
        count_normalized_words(spark, data_dir), vocabulary
    )
