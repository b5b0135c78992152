"""Convert per-file word counts to sparse feature vectors for MLlib."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from corpusfreq.errors import ModelTooLargeError
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import rank_counts

FILES_PER_TASK = 20_000

# MLlib stores and broadcasts one dense vector per cluster or topic.
MAX_MODEL_BYTES = 1 << 30


class Features(NamedTuple):
    """Sparse word-count features and their vocabulary.

    ``files`` has ascending ``indices`` and their ``counts``; ``terms`` maps words to an ``index``.
    """

    files: DataFrame
    terms: DataFrame
    dimensions: int


def build_file_features(
    file_counts: DataFrame, k: int = 1, max_model_bytes: int = MAX_MODEL_BYTES
) -> Features:
    """Aggregate materialized counts into one row per file, with one dimension per word.

    Raises :class:`ModelTooLargeError` if ``k`` dense vectors would exceed ``max_model_bytes``.
    Partitioning and row order depend only on the file ids and file count. MLlib generates random
    numbers per partition, so seeded results are reproducible only with the same layout.
    """
    ranked = rank_counts(file_counts.groupBy("word").agg(F.sum("cnt").alias("cnt")))
    dimensions = ranked.count()
    if 8 * k * dimensions > max_model_bytes:
        raise ModelTooLargeError(
            f"{k} vectors of {dimensions} words exceed {max_model_bytes} bytes; "
            "use a smaller dictionary or raise max_model_bytes"
        )
    terms = ranked.select("word", (col("rnk") - 1).cast("int").alias("index"))
    n_partitions = max(
        8, file_counts.select("file_id").distinct().count() // FILES_PER_TASK
    )
    indexed_counts = join_lookup(file_counts, terms, ["word"]).repartition(
        n_partitions, "file_id"
    )
    entries = sort_array(collect_list(struct("index", "cnt")))
    files = indexed_counts.groupBy("file_id").agg(
        entries["index"].alias("indices"), entries["cnt"].alias("counts")
    )
    return Features(files.sortWithinPartitions("file_id"), terms, dimensions)


def sparse_vector(dimensions: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from its JSON representation to avoid a Python UDF."""
    fields = struct(
        lit(0).alias("type"),
        lit(dimensions).alias("size"),
        indices.alias("indices"),
        values.cast("array<double>").alias("values"),
    )
    vector_json = to_json(struct(fields.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
