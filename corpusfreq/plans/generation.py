"""Single-step and end-to-end queries for generating test corpora with known word counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from corpusfreq.jobs import generation
from corpusfreq.operators import counting, synthesis
from corpusfreq.operators.synthesis import SEED
from corpusfreq.plans import sql
from corpusfreq.scratch import new_scratch_path
from corpusfreq.sources.tables import load_table

log = logging.getLogger(__name__)

_PLANNED_COUNTS = """(
    SELECT plan_id, word, sum(cnt)::BIGINT AS cnt
    FROM (SELECT * FROM plan_counts WHERE word <> '' AND cnt >= 0) GROUP BY ALL)"""
_POOLED_COUNTS = (
    f"(SELECT word, sum(cnt)::BIGINT AS cnt FROM {_PLANNED_COUNTS} GROUP BY word)"
)


def gen_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every distinct four-stem word for each recipe."""
    return synthesis.gen_vocabulary(
        load_table(spark, data_dir, "recipes"), ["recipe_id"]
    )


RECIPE_WORDS_SQL = r"""
WITH stems AS (
    SELECT * FROM (SELECT recipe_id, unnest(stems) AS stem FROM recipes)
    WHERE regexp_full_match(stem, '[^ \t\n\r\f]+'))
SELECT DISTINCT recipe_id, a.stem || b.stem || c.stem || d.stem AS word
FROM stems a JOIN stems b USING (recipe_id) JOIN stems c USING (recipe_id)
     JOIN stems d USING (recipe_id)"""


def gen_frequencies(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign a random count from 0 to 20 to each distinct word in the shards."""
    vocabulary = (
        load_table(spark, data_dir, "shard_counts").select("word").dropna().distinct()
    )
    return synthesis.gen_frequencies(vocabulary, seed=seed)


def scale_to_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each shard to at least six million tokens; ``reached`` is false if it cannot grow."""
    counts = counting.merge_counts(
        load_table(spark, data_dir, "shard_counts"), by=["shard_id"]
    )
    clamped = counts.withColumn("cnt", greatest("cnt", lit(0)))
    scaled = synthesis.scale_to_total(clamped, ["shard_id"])
    if n_below_target := synthesis.find_groups_below_total(
        scaled, ["shard_id"]
    ).count():
        log.warning(
            "%d shards cannot reach the total; their rows have reached = false",
            n_below_target,
        )
    return scaled


SCALED_SHARDS_SQL = """
WITH RECURSIVE counts AS (
    SELECT shard_id, word, greatest(sum(cnt), 0)::BIGINT AS start
    FROM shard_counts WHERE word IS NOT NULL AND cnt IS NOT NULL GROUP BY ALL),
growth(shard_id, n_rounds, cnts) AS (
    SELECT shard_id, 0::BIGINT, list(start ORDER BY word) FROM counts GROUP BY shard_id
    UNION ALL
    SELECT shard_id, n_rounds + 1, list_transform(cnts, lambda c: c + c // 5)
    FROM growth WHERE list_sum(cnts) < 6000000 AND list_max(cnts) >= 5)
SELECT shard_id, unnest(words) AS word, unnest(cnts) AS cnt, n_rounds, reached
FROM (SELECT *, list_sum(cnts) >= 6000000 AS reached FROM growth
      QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY shard_id))
     JOIN (SELECT shard_id, list(word ORDER BY word) AS words FROM counts GROUP BY shard_id)
     USING (shard_id)"""


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary size and token count per plan, plus a grand total (null ``plan_id``)."""
    plan_counts = synthesis.sum_planned_counts(
        _load_plan_counts(spark, data_dir), ["plan_id"]
    )
    grand_total = counting.corpus_totals(counting.merge_counts(plan_counts))
    plan_totals = counting.corpus_totals(plan_counts, ["plan_id"])
    return plan_totals.unionByName(grand_total, allowMissingColumns=True)


PLAN_TOTALS_SQL = f"""
SELECT plan_id, count(DISTINCT word) AS n_words, count(DISTINCT word) FILTER (cnt > 0) AS n_used,
       coalesce(sum(cnt), 0)::BIGINT AS n_tokens
FROM {_PLANNED_COUNTS} GROUP BY ROLLUP (plan_id)"""


def expected_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expected ranked word counts for each planned corpus."""
    return generation.write_expected_counts(
        _load_plan_counts(spark, data_dir), new_scratch_path(spark, "answers")
    )


PLAN_ANSWERS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY plan_id {sql.RANK_ORDER_BY}) AS rnk,
       word || chr(9) || cnt AS answer_line
FROM {_PLANNED_COUNTS} WHERE cnt > 0"""


def expand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode planned counts into one numbered row per occurrence."""
    return synthesis.expand_counts(
        synthesis.sum_planned_counts(_load_plan_counts(spark, data_dir), ["plan_id"])
    )


PLANNED_OCCURRENCES_SQL = (
    f"SELECT plan_id, word, unnest(range(1, cnt + 1)) AS occ FROM {_PLANNED_COUNTS}"
)


def shuffle_tokens(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly permute the combined occurrences of all plans."""
    return synthesis.shuffle_tokens(
        synthesis.sum_planned_counts(_load_plan_counts(spark, data_dir)), seed=seed
    )


def pack_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each token sequence into lines of 100,000 positions."""
    return synthesis.pack_lines(
        load_table(spark, data_dir, "token_sequences"), ["sequence_id"]
    )


PACKED_LINES_SQL = """
SELECT sequence_id, ((pos::HUGEINT + 99999) // 100000)::BIGINT AS line_no, count(*) AS n_tokens,
       string_agg(word || ' ', '' ORDER BY pos) AS text
FROM token_sequences WHERE word IS NOT NULL AND pos >= 0 GROUP BY ALL"""


def generate_corpus(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Write a corpus and its expected counts for each recipe, then recount the written files."""
    output_path = new_scratch_path(spark, "corpora")
    generated = generation.generate_corpora(
        load_table(spark, data_dir, "recipes"), output_path, seed
    )
    return generation.recount_corpora(generated.plan, output_path)


def corpus_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all plans as one corpus and validate all three tokenizers' counts against the plan."""
    result = generation.verify_round_trip(
        _load_plan_counts(spark, data_dir), new_scratch_path(spark, "planned-corpus")
    )
    for tokenizer, passed in result.passed.items():
        log.info("%s count: %s", tokenizer.value, "pass" if passed else "fail")
    return result.words


_PLANNED_TEXT = f"(SELECT word AS text, cnt FROM {_POOLED_COUNTS} WHERE cnt > 0)"
PLAN_AGAINST_COUNTS_SQL = f"""
SELECT *, planned = whitespace_cnt AND planned = space_cnt AND planned = normalized_cnt AS agrees
FROM (SELECT word, sum(p)::BIGINT AS planned, sum(w)::BIGINT AS whitespace_cnt,
             sum(s)::BIGINT AS space_cnt, sum(n)::BIGINT AS normalized_cnt
      FROM (SELECT text AS word, cnt AS p, 0 AS w, 0 AS s, 0 AS n FROM {_PLANNED_TEXT}
            UNION ALL SELECT word, 0, cnt, 0, 0 FROM {sql.tokens(_PLANNED_TEXT)}
            UNION ALL SELECT word, 0, 0, cnt, 0 FROM {sql.space_tokens(_PLANNED_TEXT)}
            UNION ALL SELECT word, 0, 0, 0, cnt FROM {sql.words(_PLANNED_TEXT)})
      GROUP BY word)"""


def _load_plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "plan_counts")
