"""Input DataFrames shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.catalog import with_known_folder, with_folder
from corpusfreq.operators.counting import count_text
from corpusfreq.operators.tokens import deduplicate_lines
from corpusfreq.sources.tables import load_table, repartition_small_scan


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all corpus lines, including duplicates."""
    return repartition_small_scan(load_table(spark, data_dir, "corpus_lines"))


def load_deduplicated_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus lines with duplicates removed."""
    return deduplicate_lines(load_table(spark, data_dir, "corpus_lines"))


def load_corpus_with_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``text`` and ``folder`` for all lines, including duplicates."""
    files = load_table(spark, data_dir, "corpus_files")
    return with_folder(corpus(spark, data_dir).select("file_id", "text"), files)


def load_corpus_with_known_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``text`` and ``folder`` for lines with a known folder, including duplicates."""
    files = load_table(spark, data_dir, "corpus_files")
    return with_known_folder(corpus(spark, data_dir).select("file_id", "text"), files)


def count_raw_tokens(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Count the occurrences of each raw token in the corpus."""
    return count_text(corpus(spark, data_dir), Tokenizer.WHITESPACE, by)


def count_normalized_words(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Count the occurrences of each normalized word in the corpus."""
    return count_text(corpus(spark, data_dir), Tokenizer.NORMALIZED, by)
