"""Daily time series of normalized word counts, keyed by the UTC date of ``written_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, unix_date

from corpusfreq.functions.text import Tokenizer
from corpusfreq.functions.times import utc_date
from corpusfreq.operators.counting import count_words
from corpusfreq.operators.ordering import ranking, top_per_group, with_running_totals
from corpusfreq.operators.tokens import tokenize


def dated_words(lines: DataFrame) -> DataFrame:
    """Return ``written_on`` and ``word`` per occurrence, dropping lines with a null timestamp."""
    timestamped = lines.filter(col("written_at").isNotNull())
    dated_lines = timestamped.select(utc_date("written_at").alias("written_on"), "text")
    return tokenize(dated_lines, Tokenizer.NORMALIZED)


def daily_counts(lines: DataFrame) -> DataFrame:
    """Count occurrences as ``cnt``, with exactly one row per ``written_on`` and ``word``."""
    return count_words(dated_words(lines), ["written_on"])


def vocabulary_growth(counts: DataFrame) -> DataFrame:
    """Count tokens, distinct words and new words per day, with running totals."""
    first_seen = F.min("written_on").over(Window.partitionBy("word"))
    flagged = counts.withColumn("is_new", col("written_on") == first_seen)
    daily_stats = flagged.groupBy("written_on").agg(
        F.sum("cnt").alias("n_tokens"),
        count("*").alias("n_words"),
        count_if("is_new").alias("new_words"),
    )
    totals = {"total_tokens": col("n_tokens"), "total_words": col("new_words")}
    return with_running_totals(daily_stats, ["written_on"], totals)


def trending_words(counts: DataFrame, k: int = 20, prior_days: int = 7) -> DataFrame:
    """Return each day's top ``k`` words by count relative to the preceding ``prior_days`` days."""
    word_window = Window.partitionBy("word").orderBy(unix_date("written_on"))
    prior_count = coalesce(
        F.sum("cnt").over(word_window.rangeBetween(-prior_days, -1)), lit(0)
    )
    scored = counts.withColumn("prior_cnt", prior_count).withColumn(
        "rise", col("cnt") / (col("prior_cnt") + 1)
    )
    return top_per_group(scored, [desc("rise"), *ranking()], ["written_on"], k)
