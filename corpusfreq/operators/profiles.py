"""Corpus profiling: file statistics, character frequencies and tokenizer comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    octet_length,
    posexplode,
    split,
    when,
)

from corpusfreq.functions.numbers import sum_or_zero
from corpusfreq.functions.text import WHITESPACE, Tokenizer, has_word
from corpusfreq.operators.counting import count_text
from corpusfreq.scratch import materialize
from corpusfreq.session import sized_for_text


def file_statistics(lines: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Compute line, character, byte, raw token and vocabulary statistics per ``file_id``.

    Tasks are sized by text volume. If ``lines`` is expensive to compute, pass a cheaper DataFrame
    with about as much ``text`` as ``sized_like`` to measure instead.
    """
    with_token_counts = lines.withColumn(
        "line_tokens", Tokenizer.WHITESPACE.n_tokens("text")
    )
    line_stats = with_token_counts.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        count_if(col("line_tokens") == 0).alias("n_blank"),
        sum_or_zero(length("text")).alias("n_chars"),
        sum_or_zero(octet_length("text")).alias("n_bytes"),
        F.sum("line_tokens").alias("n_tokens"),
        F.max("line_tokens").alias("max_line_tokens"),
    )
    counts = count_text(lines, by=["file_id"])
    word_stats = counts.groupBy("file_id").agg(
        count("*").alias("n_words"),
        count_if(col("cnt") == 1).alias("n_once"),
        F.max(length("word")).cast("bigint").alias("max_token_chars"),
    )
    # A full outer join adds no filter to either side, so both can reuse an upstream shuffle.
    file_stats = line_stats.join(word_stats, "file_id", "full").fillna(0)
    count_cols = [
        "n_lines",
        "n_blank",
        "n_chars",
        "n_bytes",
        "n_tokens",
        "n_words",
        "n_once",
    ]
    with sized_for_text(lines if sized_like is None else sized_like):
        return materialize(
            file_stats.select(
                "file_id", *count_cols, "max_line_tokens", "max_token_chars"
            )
        )


def character_counts(lines: DataFrame) -> DataFrame:
    """Count occurrences and files per code point, and label how normalization treats each."""
    characters = lines.select("file_id", explode(split("text", "")).alias("character"))
    file_counts = (
        characters.filter(col("character") != "")
        .groupBy("character", "file_id")
        .count()
    )
    treatment = (
        when(col("character").rlike(f"[{WHITESPACE}]"), "separator")
        .when(has_word("character"), "kept")
        .otherwise("deleted")
    )
    totals = file_counts.groupBy("character").agg(
        F.sum("count").alias("cnt"), count("*").alias("n_files")
    )
    return totals.select(
        F.ascii("character").alias("code_point"),
        "cnt",
        "n_files",
        treatment.alias("treatment"),
    )


def tokenizer_comparison(lines: DataFrame) -> DataFrame:
    """Return the tokens that the three tokenizers count differently, with a count column for each.

    All three split on spaces, so the corpus is scanned once for its space-separated tokens, and
    each tokenizer then runs only on the distinct ones.
    """
    space_counts = count_text(lines, Tokenizer.SPACE)
    tokenizations = array(*(tokenizer.tokens("word") for tokenizer in Tokenizer))
    tokens = space_counts.select(
        "cnt", posexplode(tokenizations).alias("way", "tokens")
    ).select("cnt", "way", explode("tokens").alias("word"))
    count_cols = [f"{tokenizer.value}_cnt" for tokenizer in Tokenizer]
    totals = (
        sum_or_zero(when(col("way") == tokenizer_index, col("cnt"))).alias(name)
        for tokenizer_index, name in enumerate(count_cols)
    )
    return (
        tokens.groupBy("word")
        .agg(*totals)
        .filter(least(*count_cols) != greatest(*count_cols))
    )
