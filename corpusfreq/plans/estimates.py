"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators import distinct_sketches, estimates
from corpusfreq.operators.timeline import dated_words
from corpusfreq.operators.tokens import tokenize
from corpusfreq.plans.inputs import (
    corpus,
    load_corpus_with_folder,
    load_corpus_with_known_folder,
)
from corpusfreq.scratch import new_scratch_path
from corpusfreq.sources.tables import load_table, write_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raw tokens per folder and overall."""
    return distinct_sketches.estimate_vocabulary_size(
        tokenize(load_corpus_with_folder(spark, data_dir)), "folder"
    )


def approx_rolling_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HLL sketch per day and estimate daily, weekly and cumulative vocabulary sizes."""
    sketches = distinct_sketches.build_hll_sketches(
        dated_words(corpus(spark, data_dir)), "written_on"
    )
    stored = write_table(sketches, new_scratch_path(spark, "daily-sketches"))
    return distinct_sketches.estimate_rolling_vocabulary(stored)


def approx_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Theta sketch per known folder and estimate pairwise raw vocabulary overlap."""
    tokens = tokenize(load_corpus_with_known_folder(spark, data_dir))
    sketches = distinct_sketches.build_theta_sketches(tokens, "folder")
    stored = write_table(sketches, new_scratch_path(spark, "folder-sketches"))
    return distinct_sketches.estimate_vocabulary_overlap(stored, "folder")


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every raw token that makes up at least 0.1% of the corpus."""
    return estimates.heavy_hitters(tokenize(corpus(spark, data_dir).select("text")))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Count-Min sketch of normalized words and estimate each dictionary entry's count."""
    words = tokenize(corpus(spark, data_dir), Tokenizer.NORMALIZED)
    stored = write_table(
        estimates.build_count_min_sketch(words), new_scratch_path(spark, "word-sketch")
    )
    return estimates.estimate_frequencies(
        stored, load_table(spark, data_dir, "vocabulary")
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of line lengths, token lengths and word counts."""
    return estimates.count_quantiles(corpus(spark, data_dir))


def sampled_word_count(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Estimate raw token counts from a 10% random sample of the rows.

    Duplicate lines differ only in storage location, so the sampling key includes file metadata.
    """
    sampling_keys = ["file_id", "line_no", "_metadata.file_name", "_metadata.row_index"]
    lines = load_table(spark, data_dir, "corpus_lines")
    return estimates.sampled_word_count(lines, sampling_keys, seed=seed)
