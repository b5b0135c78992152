"""Frequency tables grouped by count: buckets, frequency spectrum and cumulative coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, explode, sort_array

from corpusfreq.functions.numbers import ceil_div
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import (
    rank_counts,
    with_position,
    with_running_totals,
)
from corpusfreq.scratch import materialize


def frequency_buckets(counts: DataFrame, page_size: int = 1000) -> DataFrame:
    """Group words by count, returning the sorted ``words`` and the bucket size ``n_words``.

    Half of a vocabulary typically occurs only once, so buckets are paginated by ``page_size``.
    """
    numbered = with_position(
        counts.select("cnt", "word"), ["word"], ["cnt"], "seq", "n_words"
    )
    return (
        numbered.groupBy(
            "cnt", ceil_div(col("seq"), page_size).alias("page_no"), "n_words"
        )
        .agg(sort_array(collect_list("word")).alias("words"))
        .select("cnt", "page_no", "words", "n_words")
    )


def flatten_buckets(buckets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode ``words`` into ranked rows, deduplicating on word and count within each group."""
    exploded = buckets.select(*by, explode("words").alias("word"), "cnt")
    return rank_counts(exploded.dropna(subset=["word", "cnt"]).distinct(), by)


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return ``n_words`` for each count, with the total words and tokens at or above that count."""
    spectrum = counts.groupBy("cnt").agg(count("*").alias("n_words"))
    measures = {
        "words_at_least": col("n_words"),
        "tokens_at_least": col("n_words") * col("cnt"),
    }
    return with_running_totals(spectrum, [desc("cnt")], measures)


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Rank the words and compute the cumulative corpus coverage at each rank.

    Words with equal counts have consecutive ranks, so the running totals can be derived from the
    small frequency spectrum and the vocabulary is sorted only once.
    """
    ranked = rank_counts(counts)
    spectrum = materialize(frequency_spectrum(ranked))
    n_tokens = spectrum.agg(F.max("tokens_at_least")).scalar()
    remaining_ties = col("words_at_least") - col("rnk")
    running_total = col("tokens_at_least") - remaining_ties * col("cnt")
    return join_lookup(ranked, spectrum, ["cnt"]).select(
        "word",
        "cnt",
        "rnk",
        (col("words_at_least") - col("n_words") + 1).alias("tied_rnk"),
        running_total.alias("running_cnt"),
        (running_total / n_tokens).alias("coverage"),
    )
