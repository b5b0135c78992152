"""Extract keywords from per-file and per-folder word counts.

A word has at most one row per folder, so folder tables can use a window partitioned by word. The
number of files grows with the corpus and common words appear in all of them, so file tables get
their totals through skew-safe joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, ln, when

from corpusfreq.functions.numbers import WIDE_DECIMAL_TYPE
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import ranking, top_per_group
from corpusfreq.scratch import materialize


def top_words_per_folder(folder_counts: DataFrame, k: int = 50) -> DataFrame:
    """Return each folder's ``k`` most frequent words with their corpus total, ``corpus_cnt``."""
    top_words = top_per_group(
        _with_corpus_count(folder_counts), ranking(), ["folder"], k
    )
    return top_words.select("folder", "word", "cnt", "rnk", "corpus_cnt")


def folder_keywords(folder_counts: DataFrame, k: int = 30) -> DataFrame:
    """Return each folder's ``k`` most overrepresented words.

    Words are scored by log-likelihood ratio against the rest of the corpus.
    """
    counts = materialize(_with_corpus_count(folder_counts))
    folder_sizes = materialize(
        counts.groupBy("folder").agg(F.sum("cnt").alias("folder_size"))
    )
    corpus_size = lit(folder_sizes.agg(F.sum("folder_size")).first()[0]).cast("bigint")
    folder_cnt = col("cnt")
    folder_size = col("folder_size")
    rest_cnt = col("corpus_cnt") - folder_cnt
    rest_size = corpus_size - folder_size
    corpus_rate = col("corpus_cnt") / corpus_size

    def log_likelihood_term(observed: Column, size: Column) -> Column:
        return when(
            observed > 0, observed * ln(observed / (size * corpus_rate))
        ).otherwise(0.0)

    # Cross-multiply instead of dividing so that equal rates compare as exactly equal.
    is_overrepresented = (
        folder_cnt.cast(WIDE_DECIMAL_TYPE) * rest_size
        > rest_cnt.cast(WIDE_DECIMAL_TYPE) * folder_size
    )
    score = 2 * (
        log_likelihood_term(folder_cnt, folder_size)
        + log_likelihood_term(rest_cnt, rest_size)
    )
    scored = (
        join_lookup(counts, folder_sizes, ["folder"])
        .filter(is_overrepresented)
        .select(
            "folder", "word", "cnt", rest_cnt.alias("rest_cnt"), score.alias("score")
        )
    )
    return top_per_group(scored, [F.round("score", 4).desc(), "word"], ["folder"], k)


def word_rarity(file_counts: DataFrame) -> DataFrame:
    """Compute each word's document frequency (``n_files``) and IDF (``rarity``)."""
    total_files = file_counts.select("file_id").distinct().count()
    doc_frequencies = file_counts.groupBy("word").agg(count("*").alias("n_files"))
    return doc_frequencies.withColumn("rarity", ln(total_files / col("n_files")))


def file_keywords(file_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each file's top ``k`` words by TF-IDF."""
    counts = materialize(file_counts)
    scored = join_lookup(counts, materialize(word_rarity(counts)), ["word"]).select(
        "file_id", "word", "cnt", "n_files", (col("cnt") * col("rarity")).alias("score")
    )
    return top_per_group(scored, [F.round("score", 6).desc(), "word"], ["file_id"], k)


def word_dispersion(file_counts: DataFrame) -> DataFrame:
    """Measure how unevenly each word is spread across files (Gries's deviation of proportions).

    This is half the L1 distance between the files' shares of the word and their shares of the
    corpus. Both distributions sum to 1, so it equals the sum of the positive differences, and
    no rows are needed for files that do not contain the word.
    """
    counts = materialize(file_counts)
    file_sizes = materialize(
        counts.groupBy("file_id").agg(F.sum("cnt").alias("file_size"))
    )
    word_totals = materialize(
        counts.groupBy("word").agg(F.sum("cnt").alias("corpus_cnt"))
    )
    corpus_size = file_sizes.agg(F.sum("file_size")).scalar()
    excess = col("cnt") / col("corpus_cnt") - col("file_size") / corpus_size
    with_totals = join_lookup(
        join_lookup(counts, file_sizes, ["file_id"]),
        word_totals,
        ["word"],
        keys_like=counts,
    )
    deviations = with_totals.withColumn("excess", excess)
    return deviations.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        count("*").alias("n_files"),
        F.max("cnt").alias("max_file_cnt"),
        F.sum(greatest("excess", lit(0.0))).alias("unevenness"),
    )


def _with_corpus_count(folder_counts: DataFrame) -> DataFrame:
    return folder_counts.withColumn(
        "corpus_cnt", F.sum("cnt").over(Window.partitionBy("word"))
    )
