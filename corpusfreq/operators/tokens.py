"""Tokenize text into one row per token, preserving other columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, posexplode

from corpusfreq.functions.text import Tokenizer, has_word, lowercase, strip_non_alnum


def tokenize(
    df: DataFrame, tokenizer: Tokenizer = Tokenizer.WHITESPACE, column: str = "text"
) -> DataFrame:
    """Replace the text ``column`` with ``word``, one row per token. Null text yields no rows."""
    exploded = df.withColumn("_piece", explode(tokenizer.pieces(column))).drop(column)
    return exploded.filter(col("_piece") != "").withColumnRenamed("_piece", "word")


def tokenize_whitespace(df: DataFrame, column: str = "text") -> DataFrame:
    """Split text on space, TAB, LF, CR and form feed into one row per token."""
    return tokenize(df, Tokenizer.WHITESPACE, column)


def tokenize_space(df: DataFrame, column: str = "text") -> DataFrame:
    """Split text on space, LF and CR into one row per token."""
    return tokenize(df, Tokenizer.SPACE, column)


def number_tokens(
    df: DataFrame, tokenizer: Tokenizer = Tokenizer.WHITESPACE, column: str = "text"
) -> DataFrame:
    """Replace the text ``column`` with ``token`` and ``token_no``, its 1-based index in the row."""
    numbered = df.select(
        "*", posexplode(tokenizer.tokens(column)).alias("token_no", "token")
    )
    return numbered.drop(column).withColumn(
        "token_no", col("token_no").cast("bigint") + 1
    )


def normalize_tokens(tokens: DataFrame, column: str = "token") -> DataFrame:
    """Add ``stripped`` and its lowercase form ``word``, dropping tokens with no letter or digit."""
    stripped = tokens.filter(has_word(column)).withColumn(
        "stripped", strip_non_alnum(column)
    )
    return stripped.withColumn("word", lowercase("stripped"))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct ``file_id``, ``line_no`` and ``text`` rows.

    Duplicates are exact copies, so the text can be part of the grouping key. That keeps this a
    hash aggregate, which removes duplicates map-side before the shuffle.
    """
    return lines.select("file_id", "line_no", "text").distinct()
