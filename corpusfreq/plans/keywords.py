"""Keyword extraction, similarity and dispersion queries for files and folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators import keywords, similarity
from corpusfreq.operators.counting import count_text
from corpusfreq.plans import sql
from corpusfreq.plans.inputs import (
    load_corpus_with_folder,
    load_corpus_with_known_folder,
    count_normalized_words,
)

_FILE_COUNTS = sql.count_by_word(sql.words(), "file_id")
_FOLDER_COUNTS = sql.count_by_word(sql.words(sql.CATALOGUED_LINES), "folder")


def top_words_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's 50 most frequent raw tokens with their corpus-wide counts."""
    counts = count_text(
        load_corpus_with_folder(spark, data_dir), Tokenizer.WHITESPACE, ["folder"]
    )
    return keywords.top_words_per_folder(counts)


FOLDER_TOP_WORDS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY folder {sql.RANK_ORDER_BY}) AS rnk,
       (sum(cnt) OVER (PARTITION BY word))::BIGINT AS corpus_cnt
FROM {sql.count_by_word(sql.tokens(sql.CATALOGUED_LINES), "folder")} QUALIFY rnk <= 50"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top 10 words by TF-IDF."""
    return keywords.file_keywords(count_normalized_words(spark, data_dir, "file_id"))


FILE_KEYWORDS_SQL = f"""
WITH counts AS {_FILE_COUNTS}
SELECT *, cnt * ln((SELECT count(DISTINCT file_id) FROM counts) / n_files) AS score,
       row_number() OVER (PARTITION BY file_id ORDER BY
           round(cnt * ln((SELECT count(DISTINCT file_id) FROM counts) / n_files), 6) DESC, word
       ) AS rnk
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM counts) QUALIFY rnk <= 10"""


def folder_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's top 30 overrepresented words by log-likelihood ratio."""
    counts = count_text(
        load_corpus_with_folder(spark, data_dir), Tokenizer.NORMALIZED, ["folder"]
    )
    return keywords.folder_keywords(counts)


FOLDER_KEYWORDS_SQL = f"""
WITH cells AS (
    SELECT *, (sum(cnt) OVER (PARTITION BY word) - cnt)::BIGINT AS rest_cnt,
           sum(cnt) OVER (PARTITION BY folder) AS here, sum(cnt) OVER () - here AS rest
    FROM {_FOLDER_COUNTS}),
scored AS (
    SELECT folder, word, cnt, rest_cnt, 2 * (cnt * ln(cnt / (here * p)) +
           CASE WHEN rest_cnt > 0 THEN rest_cnt * ln(rest_cnt / (rest * p)) ELSE 0 END) AS score
    FROM (SELECT *, (cnt + rest_cnt) / (here + rest) AS p FROM cells)
    WHERE rest > 0 AND cnt * rest > rest_cnt * here)
SELECT *, row_number() OVER (PARTITION BY folder ORDER BY round(score, 4) DESC, word) AS rnk
FROM scored QUALIFY rnk <= 30"""


def folder_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared word count, Jaccard and cosine similarity for each pair of known folders."""
    counts = count_text(
        load_corpus_with_known_folder(spark, data_dir), Tokenizer.NORMALIZED, ["folder"]
    )
    return similarity.folder_similarity(counts)


FOLDER_SIMILARITY_SQL = f"""
WITH counts AS (SELECT * FROM {_FOLDER_COUNTS} WHERE folder IS NOT NULL),
folders AS (SELECT folder, count(*) AS n, sqrt(sum(cnt * cnt)) AS norm FROM counts GROUP BY folder),
common AS (
    SELECT a.folder AS folder_a, b.folder AS folder_b, count(*) AS n, sum(a.cnt * b.cnt) AS dot
    FROM counts a JOIN counts b USING (word) GROUP BY ALL)
SELECT a.folder AS folder_a, b.folder AS folder_b, coalesce(c.n, 0) AS shared_words,
       shared_words / (a.n + b.n - shared_words) AS jaccard,
       coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM folders a JOIN folders b ON a.folder < b.folder
     LEFT JOIN common c ON c.folder_a = a.folder AND c.folder_b = b.folder"""


def word_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each word is distributed across files."""
    return keywords.word_dispersion(count_normalized_words(spark, data_dir, "file_id"))


WORD_DISPERSION_SQL = f"""
SELECT word, sum(cnt)::BIGINT AS cnt, count(*) AS n_files, max(cnt) AS max_file_cnt,
       (sum(abs(of_word - of_corpus)) + 1 - sum(of_corpus)) / 2 AS unevenness
FROM (SELECT *, cnt / sum(cnt) OVER (PARTITION BY word) AS of_word,
             sum(cnt) OVER (PARTITION BY file_id) / sum(cnt) OVER () AS of_corpus
      FROM {_FILE_COUNTS})
GROUP BY word"""
