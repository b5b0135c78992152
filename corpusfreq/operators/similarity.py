"""Exact pairwise folder similarity based on word counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, least, lit, sqrt, struct

from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import with_position
from corpusfreq.scratch import materialize

MATRIX_CELLS = 1 << 22
PRODUCTS_SCHEMA = "index_a bigint, index_b bigint, shared_words bigint, dot double"

Batches = Iterator[pa.RecordBatch]


def folder_similarity(
    folder_counts: DataFrame, matrix_cells: int = MATRIX_CELLS
) -> DataFrame:
    """Compute ``shared_words``, ``jaccard`` and ``cosine`` per pair ``folder_a`` < ``folder_b``.

    All three come from the Gram matrix of the word-by-folder counts. Each task computes a partial
    matrix for its own words and the results are summed, which avoids a row per word and folder
    pair. No matrix in a task exceeds ``matrix_cells``; with many folders, the Gram matrix is
    computed in several passes, one band of rows at a time.
    """
    counts = materialize(folder_counts)
    folder_stats = counts.groupBy("folder").agg(
        count("*").alias("n_words"), sqrt(F.sum(F.pow("cnt", 2))).alias("length")
    )
    folders = with_position(folder_stats, ["folder"], name="index").withColumn(
        "index", col("index") - 1
    )
    n_folders = folders.count()
    cells = join_lookup(counts, folders.select("folder", "index"), ["folder"])
    word_vectors = cells.groupBy("word").agg(
        collect_list(struct("index", "cnt")).alias("cells")
    )
    band_height = max(matrix_cells // max(n_folders, 1), 1)
    bands = (
        word_vectors.select("cells").mapInArrow(
            _make_gram_band_mapper(band_start, band_height, n_folders), PRODUCTS_SCHEMA
        )
        for band_start in range(0, max(n_folders, 1), band_height)
    )
    pairs = (
        reduce(DataFrame.unionByName, bands)
        .groupBy("index_a", "index_b")
        .agg(F.sum("shared_words").alias("shared_words"), F.sum("dot").alias("dot"))
    )
    for side in "ab":
        renamed = folders.toDF(*(f"{name}_{side}" for name in folders.columns))
        pairs = pairs.join(renamed, f"index_{side}")
    shared_words = col("shared_words")
    return pairs.select(
        "folder_a",
        "folder_b",
        shared_words,
        (shared_words / (col("n_words_a") + col("n_words_b") - shared_words)).alias(
            "jaccard"
        ),
        least(col("dot") / (col("length_a") * col("length_b")), lit(1.0)).alias(
            "cosine"
        ),
    )


def _make_gram_band_mapper(
    band_start: int, band_height: int, n_folders: int
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that computes a partition's partial Gram matrices.

    It covers ``band_height`` rows from ``band_start``, for both word counts and word presence.
    """
    band = slice(band_start, min(band_start + band_height, n_folders))

    def compute_gram_band(batches: Batches) -> Batches:
        dot, shared_words = np.zeros((2, band.stop - band_start, n_folders))
        for batch in batches:
            for start in range(0, batch.num_rows, band_height):
                word_vectors = batch["cells"].slice(start, band_height)
                row_indexes = np.repeat(
                    np.arange(len(word_vectors)),
                    word_vectors.value_lengths().to_numpy(),
                )
                folder_indexes, values = word_vectors.flatten().flatten()
                counts = np.zeros((len(word_vectors), n_folders))
                counts[row_indexes, folder_indexes.to_numpy()] = values.to_numpy()
                presence = (counts > 0).astype(float)
                dot += counts[:, band].T @ counts
                shared_words += presence[:, band].T @ presence
        a, b = np.triu_indices(len(dot), band_start + 1, n_folders)
        columns = [a + band_start, b, shared_words[a, b].astype(np.int64), dot[a, b]]
        yield pa.record_batch(
            columns, names=["index_a", "index_b", "shared_words", "dot"]
        )

    return compute_gram_band
