"""Building, merging and summarizing frequency tables of ``word`` and ``cnt``.

Every count is a hash aggregate with map-side partial aggregation, so a task shuffles each word
once regardless of its frequency, and frequent words do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from corpusfreq.functions.numbers import exact_sum, sum_or_zero
from corpusfreq.functions.text import Tokenizer, has_word, normalize
from corpusfreq.operators.ordering import ranking
from corpusfreq.operators.tokens import tokenize


def count_words(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each distinct ``word`` within each group."""
    return tokens.groupBy(*by, "word").agg(count("*").alias("cnt"))


def count_text(
    df: DataFrame,
    tokenizer: Tokenizer = Tokenizer.WHITESPACE,
    by: Sequence[str] = (),
    column: str = "text",
) -> DataFrame:
    """Tokenize a text column and count its tokens within each group."""
    return count_words(tokenize(df.select(*by, column), tokenizer, column), by)


def word_count(df: DataFrame, column: str = "text") -> DataFrame:
    """Count raw whitespace-delimited tokens and sort by rank."""
    return count_text(df, Tokenizer.WHITESPACE, column=column).orderBy(*ranking())


def word_count_normalized(df: DataFrame, column: str = "text") -> DataFrame:
    """Count words, ignoring case and punctuation, and sort by rank."""
    return count_text(df, Tokenizer.NORMALIZED, column=column).orderBy(*ranking())


def word_count_space(df: DataFrame, column: str = "text") -> DataFrame:
    """Count tokens delimited only by spaces and sort by rank."""
    return count_text(df, Tokenizer.SPACE, column=column).orderBy(*ranking())


def is_countable() -> Column:
    """Return a predicate for frequency table rows with a non-null ``word`` and ``cnt``."""
    return col("word").isNotNull() & col("cnt").isNotNull()


def merge_counts(*tables: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum frequency tables by word, ignoring rows with a null word or count."""
    combined = reduce(
        DataFrame.unionByName, (table.select(*by, "word", "cnt") for table in tables)
    )
    return (
        combined.filter(is_countable())
        .groupBy(*by, "word")
        .agg(exact_sum("cnt").alias("cnt"))
    )


def normalize_counts(counts: DataFrame) -> DataFrame:
    """Aggregate raw token counts by normalized word; ``n_forms`` counts its distinct raw forms."""
    forms = counts.filter(is_countable() & has_word("word"))
    return forms.groupBy(normalize("word").alias("word")).agg(
        exact_sum("cnt").alias("cnt"), count_distinct("word").alias("n_forms")
    )


def join_counts_by_word(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot frequency tables by word: one count column per table, 0 where a word is absent."""
    tagged = (
        df.select("word", "cnt", lit(name).alias("table"))
        for name, df in tables.items()
    )
    table, cnt = col("table"), col("cnt")
    columns = (sum_or_zero(when(table == name, cnt)).alias(name) for name in tables)
    return reduce(DataFrame.unionByName, tagged).groupBy("word").agg(*columns)


def corpus_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count words (``n_words``), those with a positive count (``n_used``) and total ``n_tokens``."""
    return counts.groupBy(*by).agg(
        count("*").alias("n_words"),
        count_if(col("cnt") > 0).alias("n_used"),
        sum_or_zero("cnt").alias("n_tokens"),
    )
