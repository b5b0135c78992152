"""Queries for each tokenization stage, from raw tokens to normalized words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.functions import text
from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators import tokens
from corpusfreq.plans import sql
from corpusfreq.plans.inputs import load_deduplicated_corpus, count_raw_tokens


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on whitespace and return the raw tokens with their positions."""
    return tokens.number_tokens(
        load_deduplicated_corpus(spark, data_dir), Tokenizer.WHITESPACE
    )


WHITESPACE_TOKENS_SQL = f"""
SELECT file_id, line_no, place AS token_no, word AS token FROM {sql.tokens(sql.DISTINCT_LINES)}"""


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's space-separated tokens with their positions. Tabs are not delimiters."""
    return tokens.number_tokens(
        load_deduplicated_corpus(spark, data_dir), Tokenizer.SPACE
    )


SPACE_TOKENS_SQL = f"""
SELECT file_id, line_no, place AS token_no, word AS token
FROM {sql.space_tokens(sql.DISTINCT_LINES)}"""


def strip_non_alnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw token with its count and its alphanumeric-only form."""
    return count_raw_tokens(spark, data_dir).withColumn(
        "stripped", text.strip_non_alnum("word")
    )


STRIPPED_TOKENS_SQL = f"""
SELECT *, {sql.stripped("word")} AS stripped FROM {sql.count_by_word(sql.tokens())}"""


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw token with its count and lowercase form, preserving punctuation."""
    return count_raw_tokens(spark, data_dir).withColumn(
        "lowered", text.lowercase("word")
    )


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's position and its raw, stripped and normalized forms.

    Tokens that normalize to an empty string are dropped.
    """
    return tokens.normalize_tokens(tokenize_whitespace(spark, data_dir))


NORMALIZED_TOKENS_SQL = f"""
SELECT *, {sql.lowered("stripped")} AS word
FROM (SELECT *, {sql.stripped("token")} AS stripped FROM ({WHITESPACE_TOKENS_SQL}))
WHERE stripped <> ''"""
