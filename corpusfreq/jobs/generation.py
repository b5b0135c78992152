"""Generate test corpora with expected word counts, and validate word counting against them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from corpusfreq.functions.count_lines import format_count_line
from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators import synthesis
from corpusfreq.operators.counting import count_text, join_counts_by_word
from corpusfreq.operators.ordering import rank_counts
from corpusfreq.operators.synthesis import LINE_WIDTH, MIN_TOTAL, SEED, STANDARD_STEMS
from corpusfreq.scratch import materialize
from corpusfreq.sources.count_files import write_counts
from corpusfreq.sources.storage import Location, validate_no_overlap
from corpusfreq.sources.tables import empty_table, reset_output_dirs, write_table
from corpusfreq.sources.text_files import (
    read_grouped_lines,
    read_lines,
    write_corpus,
    write_grouped_lines,
)

LINE_WIDTH_TOO_SMALL = "line_width is below 2"
MIN_TOTAL_UNREACHABLE = "the counts cannot reach min_total"


class GenerationResult(NamedTuple):
    plan: DataFrame
    problems: DataFrame


class RoundTripResult(NamedTuple):
    words: DataFrame
    passed: dict[Tokenizer, bool]


def generate_corpus(
    spark: SparkSession,
    output_path: str,
    stems: Sequence[str] = STANDARD_STEMS,
    seed: int = SEED,
    min_total: int = MIN_TOTAL,
    line_width: int = LINE_WIDTH,
) -> None:
    """Write a shuffled ``corpus`` of at least ``min_total`` tokens and its expected counts.

    The ranked counts go to ``answer``. Invalid settings raise ``ValueError`` before anything is
    written, so ``problems`` is always empty. Use :func:`is_generated` to detect incomplete output.
    """
    if line_width < 2:
        raise ValueError(LINE_WIDTH_TOO_SMALL)
    recipe = spark.range(1).select(
        lit(list(stems)).cast("array<string>").alias("stems")
    )
    sampled = synthesis.gen_frequencies(synthesis.gen_vocabulary(recipe), seed=seed)
    counts = synthesis.scale_to_total(sampled, min_total=min_total)
    if min_total > 0 and counts.filter("reached").isEmpty():
        raise ValueError(MIN_TOTAL_UNREACHABLE)
    expected = counts.select("word", "cnt").filter(col("cnt") > 0)
    _start(spark, output_path)
    write_counts(expected, f"{output_path}/answer")
    lines = synthesis.compose_corpus(expected, width=line_width, seed=seed)
    write_corpus(lines, f"{output_path}/corpus")
    write_table(
        empty_table(spark, "recipe_id bigint, problem string"),
        f"{output_path}/problems",
    )


def is_generated(spark: SparkSession, output_path: str) -> bool:
    """Return whether generation completed: ``problems`` is cleared first and written last."""
    return Location(spark, f"{output_path}/problems").is_complete()


def generate_corpora(
    recipes: DataFrame, output_path: str, seed: int = SEED
) -> GenerationResult:
    """Generate one corpus per recipe, as a batch version of :func:`generate_corpus`.

    ``corpus`` and ``answer`` are partitioned by ``recipe_id``. ``problems`` lists recipes skipped
    for a ``line_width`` below 2 and those that cannot reach ``min_total``. The returned plan has
    each word's sampled count (``drawn``), final ``cnt`` and, if it appears in ``answer``, ``rnk``.
    """
    validate_no_overlap(recipes.sparkSession, output_path, recipes)
    keys, width = ["recipe_id"], col("line_width")
    valid_recipes = recipes.filter(width >= 2)
    words = synthesis.gen_vocabulary(valid_recipes, [*keys, "min_total", "line_width"])
    sampled = synthesis.gen_frequencies(words, keys, seed=seed).withColumn(
        "drawn", col("cnt")
    )
    ranked = rank_counts(
        synthesis.scale_to_total(sampled, keys, col("min_total")), keys
    )
    plan = ranked.withColumn("rnk", when(col("cnt") > 0, col("rnk")))

    _start(recipes.sparkSession, output_path)
    expected = plan.filter(col("cnt") > 0)
    write_grouped_lines(
        expected, format_count_line(), keys, col("rnk"), f"{output_path}/answer"
    )
    counts = expected.select(*keys, "line_width", "word", "cnt")
    lines = synthesis.compose_corpus(counts, [*keys, "line_width"], width, seed)
    write_grouped_lines(
        lines, col("text"), keys, col("line_no") + 1, f"{output_path}/corpus"
    )

    reached_min = plan.filter("reached").select(*keys, "reached").distinct()
    is_below_min = col("reached").isNull() & (col("min_total") > 0)
    problem = when(width < 2, LINE_WIDTH_TOO_SMALL).when(
        is_below_min, MIN_TOTAL_UNREACHABLE
    )
    problems = recipes.join(reached_min, keys, "left").select(
        *keys, problem.alias("problem")
    )
    return GenerationResult(
        plan.select(*keys, "word", "drawn", "cnt", "rnk"),
        write_table(problems.dropna(), f"{output_path}/problems"),
    )


def recount_corpora(plan: DataFrame, output_path: str) -> DataFrame:
    """Add ``recounted``, each word's actual count in the output of :func:`generate_corpora`."""
    lines = read_grouped_lines(plan.sparkSession, f"{output_path}/corpus", "recipe_id")
    actual = count_text(lines, by=["recipe_id"]).withColumnRenamed("cnt", "recounted")
    return plan.join(actual, ["recipe_id", "word"], "full").fillna(0, ["recounted"])


def write_expected_counts(plans: DataFrame, output_path: str) -> DataFrame:
    """Write the ranked expected counts, partitioned by ``plan_id``, and return them."""
    keys = ["plan_id"]
    validate_no_overlap(plans.sparkSession, output_path, plans)
    ranked = synthesis.rank_expected_counts(
        synthesis.sum_planned_counts(plans, keys), keys
    )
    expected = ranked.withColumn("answer_line", format_count_line())
    write_grouped_lines(expected, col("answer_line"), keys, col("rnk"), output_path)
    return expected


def verify_round_trip(
    plans: DataFrame, corpus_path: str, seed: int = SEED
) -> RoundTripResult:
    """Write a corpus with the planned frequencies, then recount it with every tokenizer.

    Return each word's ``planned`` count alongside the three actual counts, and whether each
    tokenizer matched the plan exactly.
    """
    validate_no_overlap(plans.sparkSession, corpus_path, plans)
    expected = materialize(synthesis.sum_planned_counts(plans).filter(col("cnt") > 0))
    write_corpus(synthesis.compose_corpus(expected, seed=seed), corpus_path)
    lines = read_lines(plans.sparkSession, corpus_path)
    actual = {
        f"{tokenizer.value}_cnt": count_text(lines, tokenizer)
        for tokenizer in Tokenizer
    }
    words = materialize(join_counts_by_word({"planned": expected, **actual}))
    mismatches = words.agg(
        *(count_if(col(name) != col("planned")) for name in actual)
    ).first()
    return RoundTripResult(
        words.withColumn(
            "agrees", least("planned", *actual) == greatest("planned", *actual)
        ),
        {tokenizer: count == 0 for tokenizer, count in zip(Tokenizer, mismatches)},
    )


def _start(spark: SparkSession, output_path: str) -> None:
    reset_output_dirs(
        spark, *(f"{output_path}/{name}" for name in ("problems", "corpus", "answer"))
    )
