"""Estimate word frequencies and distributions without the cost of a full, ranked count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    struct,
)

from corpusfreq.functions.numbers import seeded_hash, sum_or_zero
from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.counting import count_text, count_words
from corpusfreq.operators.joins import join_lookup
from corpusfreq.scratch import materialize

# An estimate is off by over 1/10,000 of all tokens with probability below (10,000/WIDTH)^DEPTH.
SKETCH_WIDTH = 1 << 16
SKETCH_DEPTH = 3
PERMILLES = (250, 500, 750, 900, 990, 999)


def build_count_min_sketch(words: DataFrame) -> DataFrame:
    """Build a count-min sketch as a table of ``cell`` and ``cnt`` with at most width * depth rows.

    Sketches of different corpora can be merged by summing ``cnt`` per cell.
    """
    cells = words.select(explode(array(*_hash_to_cells("word"))).alias("cell"))
    return cells.groupBy("cell").agg(count("*").alias("cnt"))


def estimate_frequencies(sketch: DataFrame, query_words: DataFrame) -> DataFrame:
    """Estimate the frequency of each ``word`` in ``query_words`` from a count-min sketch.

    ``est_cnt`` never underestimates. ``n_tokens`` is the exact total token count.
    """
    probes = query_words.select(
        "word", explode(array(*_hash_to_cells("word"))).alias("cell")
    )
    cell_counts = join_lookup(probes, sketch, ["cell"], "left")
    n_tokens = (
        sketch.filter(col("cell") < SKETCH_WIDTH).agg(sum_or_zero("cnt")).scalar()
    )
    estimates = cell_counts.groupBy("word").agg(
        F.min(coalesce("cnt", lit(0))).alias("est_cnt")
    )
    return estimates.withColumn("n_tokens", n_tokens)


def heavy_hitters(words: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the words whose count (``est_cnt``) is at least ``n_tokens / one_in``.

    The first pass builds a count-min sketch, in which at most ``one_in`` cells per row can reach
    the threshold. The second pass counts only words whose cells all reach it, so counts are exact.
    """
    sketch = materialize(build_count_min_sketch(words))
    n_tokens = sketch.agg(sum_or_zero("cnt")).first()[0] // SKETCH_DEPTH
    is_heavy = col("cnt") * one_in >= n_tokens
    heavy_cells = broadcast(sketch.filter(is_heavy).select("cell"))
    for cell in _hash_to_cells("word"):
        words = words.join(heavy_cells, cell == col("cell"), "semi")
    return (
        count_words(words)
        .filter(is_heavy)
        .withColumnRenamed("cnt", "est_cnt")
        .withColumn("n_tokens", lit(n_tokens).cast("bigint"))
    )


def sampled_word_count(
    lines: DataFrame,
    unique_key: Sequence[Column | str],
    one_in: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Count raw tokens in a ``1 / one_in`` sample of the rows and scale the counts back up.

    ``unique_key`` must uniquely identify every row, including duplicates. Rows are sampled by
    hashing this key, so the sample does not depend on partitioning.
    """
    sampled_lines = lines.filter(pmod(seeded_hash(seed, *unique_key), one_in) == 0)
    return count_text(sampled_lines).select(
        "word",
        (col("cnt") * one_in).alias("est_cnt"),
        lit(sampled_lines.count()).cast("bigint").alias("sampled_rows"),
    )


def count_quantiles(
    lines: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Compute quantiles of tokens per line, token length and occurrences per distinct token.

    Non-negative integers that sum to t have at most about sqrt(2t) distinct values, so a plain
    histogram is as small as a quantile sketch, merges in parallel, and is exact.
    """

    def make_observation(measure: str, value: Column, weight: Column) -> Column:
        return struct(
            lit(measure).alias("measure"),
            value.cast("bigint").alias("value"),
            weight.cast("bigint").alias("weight"),
        )

    unit_weight = lit(1)
    line_metrics = array(
        make_observation(
            "line_tokens", Tokenizer.WHITESPACE.n_tokens("text"), unit_weight
        )
    )
    word_metrics = array(
        make_observation("token_chars", length("word"), col("cnt")),
        make_observation("word_cnt", col("cnt"), unit_weight),
    )
    word_observations = count_text(lines).select(inline(word_metrics))
    observations = lines.select(inline(line_metrics)).unionByName(word_observations)
    histogram = observations.groupBy("measure", "value").agg(
        F.sum("weight").alias("weight")
    )
    measure_window = Window.partitionBy("measure")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("weight").over(measure_window.orderBy("value")),
            "n": F.sum("weight").over(measure_window),
        }
    )
    return (
        cumulative.withColumn("permille", explode(lit(list(permilles))))
        .filter(col("up_to") * 1000 >= col("n") * col("permille"))
        .groupBy("measure", "permille")
        .agg(F.min("value").alias("est_value"))
    )


def _hash_to_cells(word_col: str) -> list[Column]:
    """Hash a word to one cell per sketch row and return the row-major cell indexes."""
    return [
        row * SKETCH_WIDTH + pmod(seeded_hash(row, word_col), SKETCH_WIDTH)
        for row in range(SKETCH_DEPTH)
    ]
