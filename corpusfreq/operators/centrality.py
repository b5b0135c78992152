"""PageRank over the word adjacency graph (TextRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
)

from corpusfreq.functions.numbers import ceil_div
from corpusfreq.operators.joins import join_salted, fits_broadcast, find_hot_keys
from corpusfreq.scratch import materialize, partitioned_cache
from corpusfreq.session import changed_settings, shuffle_partitions, shuffle_settings

CHECKPOINT_INTERVAL = 5
EDGES_PER_TASK = 1_000_000


def word_graph_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each word's weighted degree ``strength`` and PageRank ``score``, which averages 1.

    ``edges`` has one row per pair, with ``word_a``, ``word_b`` and the weight ``cnt``. Edges are
    partitioned once and cached, so each iteration needs a single shuffle, of scores only. A word
    with more than half a partition's share of the edges has them split by a salt (``part``), and
    its score is aggregated per salt value, in the partition that holds those edges.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    n_edges = edges.count()
    target_partitions = max(
        n_edges // EDGES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    n_partitions = min(target_partitions, shuffle_partitions(spark))
    edges_per_salt = max(n_edges // n_partitions, 1)
    endpoints = _explode_endpoints(edges)
    word_stats = endpoints.groupBy("word").agg(
        F.sum("cnt").alias("strength"),
        ceil_div(count("*"), edges_per_salt).cast("int").alias("parts"),
    )
    vertices = materialize(word_stats.withColumn("id", monotonically_increasing_id()))
    needs_salting = not vertices.filter(col("parts") > 1).isEmpty()
    join_keys = ["id", "part"] if needs_salting else ["id"]

    def replicate_per_salt(df: DataFrame) -> DataFrame:
        salts = sequence(lit(0), col("parts") - 1)
        return df.withColumn("part", explode(salts)) if needs_salting else df

    with (
        partitioned_cache(
            _build_indexed_edges(edges, vertices), n_partitions, join_keys
        ) as indexed_edges,
        changed_settings(spark, shuffle_settings(spark, n_partitions)),
    ):
        # Spark only knows a cache's partitioning once it has been populated.
        indexed_edges.count()
        scores = replicate_per_salt(vertices).select(
            *join_keys, lit(1.0).alias("score")
        )
        for iteration in range(1, iterations + 1):
            contributions = indexed_edges.join(
                scores.hint("shuffle_hash"), join_keys
            ).select(
                col("target").alias("id"),
                col("target_parts").alias("parts"),
                (col("score") * (col("cnt") / col("strength"))).alias("flow"),
            )
            score = 1 - damping + damping * F.sum("flow")
            scores = (
                replicate_per_salt(contributions)
                .groupBy(*join_keys)
                .agg(score.alias("score"))
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    deduplicated_scores = scores.filter(col("part") == 0) if needs_salting else scores
    return vertices.join(deduplicated_scores, "id").select("word", "strength", "score")


def _build_indexed_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Build edges in both directions between integer ids, with ``cnt`` and the source ``strength``.

    Endpoints are looked up before adding the reverse edges, so the words are shuffled only once.
    """
    hot_keys = (
        None
        if fits_broadcast(vertices)
        else find_hot_keys(_explode_endpoints(edges), ["word"])
    )
    for side in "ab":
        join_key = f"word_{side}"
        side_vertices = vertices.toDF(*(f"{name}_{side}" for name in vertices.columns))
        if hot_keys is None:
            edges = edges.join(broadcast(side_vertices), join_key)
        else:
            edges = join_salted(
                edges,
                side_vertices,
                [join_key],
                hot_keys.withColumnRenamed("word", join_key),
            )
    directed_edges = (
        struct(
            col(f"id_{src}").alias("id"),
            pmod(F.hash(f"id_{dst}"), col(f"parts_{src}")).alias("part"),
            col(f"strength_{src}").alias("strength"),
            col(f"id_{dst}").alias("target"),
            col(f"parts_{dst}").alias("target_parts"),
        )
        for src, dst in ["ab", "ba"]
    )
    return edges.select("cnt", inline(array(*directed_edges)))


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select("cnt", explode(array("word_a", "word_b")).alias("word"))
