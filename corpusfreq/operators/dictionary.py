"""Lookups of normalized words in a dictionary table of ``word`` and ``is_stop``.

Entries are matched as is, without normalization. The corpus is always aggregated before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.counting import count_text
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import rank_counts, ranking
from corpusfreq.operators.tokens import tokenize


def stop_words(dictionary: DataFrame) -> DataFrame:
    """Return the entries flagged as stop words. A null ``is_stop`` is treated as false."""
    return dictionary.filter(col("is_stop")).select("word")


def top_words(counts: DataFrame, dictionary: DataFrame, k: int = 1000) -> DataFrame:
    """Return the ``k`` most frequent words, excluding stop words, with their share of all tokens."""
    # An anti join would be pushed below the aggregation, so the total would need a separate one.
    flagged = counts.join(
        dictionary.select("word", "is_stop").filter("is_stop"), "word", "left"
    )
    top_k = (
        flagged.filter(col("is_stop").isNull())
        .drop("is_stop")
        .orderBy(*ranking())
        .limit(k)
    )
    n_tokens = counts.agg(F.sum("cnt")).scalar()
    with_share = top_k.withColumn("token_share", col("cnt") / n_tokens)
    return rank_counts(with_share).select("word", "cnt", "rnk", "token_share")


def vocabulary_counts(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each entry's count, file count and latest ``written_at``, including unused entries."""
    words = tokenize(
        lines.select("file_id", "written_at", "text"), Tokenizer.NORMALIZED
    )
    usage = words.groupBy("word").agg(
        count("*").alias("cnt"),
        count_distinct("file_id").alias("n_files"),
        F.max("written_at").alias("last_written_at"),
    )
    entries = dictionary.select("word")
    # If the dictionary is small, Spark pushes this semi join below the shuffle.
    matched_usage = usage.join(entries, "word", "semi")
    return entries.join(matched_usage, "word", "left").fillna(0, ["cnt", "n_files"])


def dictionary_counts_by_file(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the occurrences of dictionary words in each file."""
    counts = count_text(lines, Tokenizer.NORMALIZED, ["file_id"])
    words = tokenize(lines, Tokenizer.NORMALIZED)
    return join_lookup(
        counts, dictionary.select("word"), ["word"], "semi", keys_like=words
    )


def unknown_words(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rank out-of-vocabulary words, each with the file and line of its first occurrence."""
    words = tokenize(lines.select("file_id", "line_no", "text"), Tokenizer.NORMALIZED)
    usage = words.groupBy("word").agg(
        count("*").alias("cnt"), F.min(struct("file_id", "line_no")).alias("first")
    )
    return rank_counts(usage.join(dictionary.select("word"), "word", "anti")).select(
        "word",
        "cnt",
        "rnk",
        col("first.file_id").alias("first_file_id"),
        col("first.line_no").alias("first_line_no"),
    )
