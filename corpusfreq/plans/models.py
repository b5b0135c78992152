"""Queries that fit statistical and machine learning models to the corpus."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from corpusfreq.functions.text import Tokenizer
from corpusfreq.models import laws
from corpusfreq.models.clusters import cluster_files
from corpusfreq.models.genres import classify_files
from corpusfreq.models.topics import learn_topics
from corpusfreq.operators.counting import count_text
from corpusfreq.operators.dictionary import dictionary_counts_by_file
from corpusfreq.plans import sql
from corpusfreq.plans.inputs import corpus, load_corpus_with_folder, count_raw_tokens
from corpusfreq.scratch import new_scratch_path
from corpusfreq.sources.tables import load_table

log = logging.getLogger(__name__)


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law (normalized word count versus rank) for each folder."""
    lines = load_corpus_with_folder(spark, data_dir)
    return laws.fit_zipf(count_text(lines, Tokenizer.NORMALIZED, ["folder"]))


ZIPF_FIT_SQL = f"""
SELECT folder, count(*) AS n_words, regr_slope(ln(cnt), ln(rnk)) AS slope,
       regr_intercept(ln(cnt), ln(rnk)) AS intercept, regr_r2(ln(cnt), ln(rnk)) AS r2
FROM ({sql.rank_by_count(sql.count_by_word(sql.words(sql.CATALOGUED_LINES), "folder"), "folder")})
GROUP BY folder HAVING count(DISTINCT cnt) > 1"""


def heaps_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Heaps' law (raw vocabulary size versus file length) for each folder."""
    files = load_table(spark, data_dir, "corpus_files")
    return laws.fit_heaps(count_raw_tokens(spark, data_dir, "file_id"), files)


HEAPS_FIT_SQL = f"""
SELECT folder, count(*) AS n_files, exp(regr_intercept(ln(v), ln(t))) AS factor,
       regr_slope(ln(v), ln(t)) AS exponent, factor * pow(6000000, exponent) AS forecast_words
FROM (SELECT folder, file_id, count(*) AS t, count(DISTINCT word) AS v
      FROM {sql.tokens(sql.CATALOGUED_LINES)} GROUP BY ALL)
GROUP BY folder HAVING count(DISTINCT t) > 1 AND count(DISTINCT v) > 1"""


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalog file's genre using a model that was not trained on its label."""
    files = load_table(spark, data_dir, "corpus_files")
    result = classify_files(
        corpus(spark, data_dir), files, new_scratch_path(spark, "genre-model")
    )
    log.info("accuracy on held-out files: %s", result.held_out_accuracy)
    return result.files


def file_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into eight clusters by the relative frequencies of dictionary words."""
    counts = dictionary_counts_by_file(
        corpus(spark, data_dir), load_table(spark, data_dir, "vocabulary")
    )
    return cluster_files(counts, new_scratch_path(spark, "cluster-means")).files


def word_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with eight topics over the dictionary words, excluding stop words.

    Rows whose ``kind`` is ``topic_word`` contain a topic's ranked words, with their probability as
    ``weight``. Rows whose ``kind`` is ``file_topic`` contain a topic's proportion in a file.
    """
    entries = load_table(spark, data_dir, "vocabulary").filter(
        ~col("is_stop").eqNullSafe(True)
    )
    topics = learn_topics(dictionary_counts_by_file(corpus(spark, data_dir), entries))
    topic_words = topics.words.withColumn("kind", lit("topic_word"))
    file_topics = topics.files.withColumn("kind", lit("file_topic"))
    combined = topic_words.unionByName(file_topics, allowMissingColumns=True)
    return combined.select("kind", "topic_no", "word", "rnk", "file_id", "weight")
