"""Group spelling variants: case and punctuation differences, and single-character typos."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
)

from corpusfreq.functions.text import has_word, normalize
from corpusfreq.operators.joins import join_lookup
from corpusfreq.scratch import materialize


def spelling_variants(raw_counts: DataFrame) -> DataFrame:
    """Return the number of raw forms and the most frequent form of each normalized word."""
    forms = raw_counts.filter(has_word("word"))
    variant_stats = forms.groupBy(normalize("word").alias("word")).agg(
        F.sum("cnt").alias("cnt"),
        count("*").alias("n_forms"),
        _most_frequent().alias("top"),
    )
    top_form_cols = {"top_form": col("top.word"), "top_form_cnt": -col("top.minus_cnt")}
    return variant_stats.withColumns(top_form_cols).drop("top")


def fold_misspellings(
    counts: DataFrame, ratio: int = 3, min_length: int = 5, max_length: int = 30
) -> DataFrame:
    """Map each word to its canonical spelling by following single edits to more frequent words.

    A word's parent is the most frequent word one insertion, deletion or substitution away, provided
    it occurs at least ``ratio`` times as often and both words are within the length limits. Adds
    ``head_word`` (the root of the parent chain), ``hops`` (the distance to the root) and
    ``folded_cnt`` (the total count of all words with that root).
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, not {ratio}")
    counts = materialize(counts.select("word", "cnt"))
    eligible = counts.filter(
        length("word").between(min_length, max_length) & (col("cnt") > 0)
    )
    roots = _resolve_root_words(materialize(_find_parents(eligible, ratio)))
    with_roots = materialize(
        counts.join(roots, "word", "left").withColumns(
            {
                "head_word": coalesce("head_word", "word"),
                "hops": coalesce("hops", lit(0)),
            }
        )
    )
    clusters = with_roots.groupBy("head_word").agg(
        F.sum("cnt").alias("folded_cnt"), F.max("hops").alias("depth")
    )
    multi_word_clusters = materialize(clusters.filter(col("depth") > 0).drop("depth"))
    with_totals = join_lookup(with_roots, multi_word_clusters, ["head_word"], "left")
    return with_totals.withColumn("folded_cnt", coalesce("folded_cnt", "cnt"))


def _find_parents(counts: DataFrame, ratio: int) -> DataFrame:
    """Find the ``parent`` of each ``word`` by symmetric delete matching, not pairwise comparison.

    Two words are one edit apart if deleting the same position from both, or any position from one
    of them, leaves the same ``stem``. Only the top-ranked word per stem and position can be a
    parent, so a stem has at most one candidate per position, however many words share it.
    """
    frequent_words = counts.filter(col("cnt") >= ratio)
    candidates = _generate_deletion_variants(frequent_words).groupBy(
        "stem", col("cut").alias("offer_cut")
    )
    delete_pos = col("cut")
    candidate_pos = col("offer_cut")
    return (
        _generate_deletion_variants(counts)
        .join(candidates.agg(_most_frequent().alias("offer")).hint("merge"), "stem")
        .filter(
            (delete_pos == candidate_pos) | (delete_pos == 0) | (candidate_pos == 0)
        )
        .filter(-col("offer.minus_cnt") >= ratio * col("cnt"))
        .groupBy("word")
        .agg(F.min("offer")["word"].alias("parent"))
    )


def _generate_deletion_variants(counts: DataFrame) -> DataFrame:
    """Generate every single-character deletion of each word as ``stem``.

    ``cut`` is the 1-based position of the deleted character, or 0 for the unchanged word.
    """
    word, delete_pos = col("word"), col("cut")
    exploded = counts.withColumn("cut", explode(sequence(lit(0), length(word))))
    return exploded.withColumn(
        "stem", concat(left(word, delete_pos - 1), substr(word, delete_pos + 1))
    )


def _resolve_root_words(parents: DataFrame) -> DataFrame:
    """Resolve ``head_word`` and ``hops`` for every word with a parent by breadth-first traversal.

    Counts grow geometrically along a chain, so the depth is logarithmic in the largest count. The
    join key is the parent, whose fan-out is bounded by its few possible single edits.
    """
    children = parents.select(col("word").alias("parent"))
    frontier = parents.join(children, "parent", "anti").withColumnRenamed(
        "parent", "head_word"
    )
    levels = []
    while True:
        frontier = materialize(frontier.select("word", "head_word"))
        hops = lit(len(levels) + 1).cast("bigint")
        levels.append(frontier.withColumn("hops", hops))
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        frontier = parents.join(frontier.withColumnRenamed("word", "parent"), "parent")


def _most_frequent() -> Column:
    """Aggregate to the top-ranked word, as a struct of ``minus_cnt`` and ``word``."""
    return F.min(struct((-col("cnt")).alias("minus_cnt"), "word"))
