"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Tasks run vectorized inference on batches of files, Spark sums the sufficient statistics by word,
and only the totals are collected to update the model. Priors, learning rates and random draws match
MLlib's online ``LDA`` with ``subsamplingRate`` and ``learningOffset`` set to 1, so the same seed
gives the same model. MLlib runs inference one file at a time, which is slower.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from corpusfreq.models.features import sparse_vector

LEARNING_DECAY = 0.51
TOLERANCE = 1e-3

# MLlib infers the final topic distributions with this seed, regardless of the training seed.
_MIX_SEED = 1421925485
_INIT_GAMMA_SHAPE = 100.0
# A block stays in the CPU cache for an iteration; batching blocks amortizes per-iteration overhead.
_VALUES_PER_BLOCK = 1 << 17
_BLOCKS_PER_BATCH = 32
_DIGAMMA_SERIES = (1 / 12, -691 / 32760, 1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12)


class TopicModel(NamedTuple):
    """Dirichlet parameters: the word-by-topic matrix ``words`` and the document-topic ``prior``."""

    words: np.ndarray
    prior: np.ndarray

    def word_weights(self) -> np.ndarray:
        return np.ascontiguousarray(np.exp(_dirichlet_expectation(self.words.T)).T)


class _Block(NamedTuple):
    """Files padded to the same length, with ``weights`` indexed by file, topic and word."""

    rows: np.ndarray
    indices: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def ratios(self, topic_weights: np.ndarray) -> np.ndarray:
        """Divide each word's count by its total weight under the file's ``topic_weights``."""
        return self.counts / (
            np.einsum("ft,ftw->fw", topic_weights, self.weights) + 1e-100
        )


def fit_topics(
    files: DataFrame, vocab_size: int, k: int, steps: int, seed: int
) -> TopicModel:
    """Fit LDA on materialized ``files`` with ``indices``, ``counts`` and a unique ``number``.

    Each step samples the files with replacement, using a sampling fraction of 1.
    """
    spark = files.sparkSession
    vector = sparse_vector(vocab_size, array(lit(0)), array(lit(1)))
    initial_model = LDA(k=k, maxIter=0, seed=seed).fit(
        spark.range(1).select(vector.alias("features"))
    )
    model = TopicModel(initial_model.topicsMatrix().toArray(), np.full(k, 1 / k))
    rng = spark._jvm.java.util.Random(seed)
    rng.nextLong()  # Skip the first value, which MLlib used to seed the initial model.
    n_partitions = files.rdd.getNumPartitions()
    n_updates = 0
    for _ in range(steps):
        batch = files.sample(True, 1.0, rng.nextLong())
        if batch.isEmpty():
            continue
        n_updates += 1
        stats = _compute_sufficient_stats(
            batch, model, _init_gamma(spark, rng.nextLong(), n_partitions, k)
        )
        model = _update_model(model, stats, (1 + n_updates) ** -LEARNING_DECAY)
    return model


def infer_topic_distributions(files: DataFrame, model: TopicModel) -> DataFrame:
    """Return each ``file_id`` with its topic distribution ``mix``, all zeros if it has no words."""
    spark, prior = files.sparkSession, model.prior
    weights = spark.sparkContext.broadcast(model.word_weights())
    (initial_gamma,) = _init_gamma(spark, _MIX_SEED, 1, len(prior))

    def infer_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distributions = np.zeros((len(batch), len(prior)))
            for block, gamma in _iter_inferred_blocks(
                _iter_blocks(batch, weights.value), prior, initial_gamma
            ):
                distributions[block.rows] = gamma / gamma.sum(axis=1, keepdims=True)
            yield pa.record_batch(
                {"file_id": batch["file_id"], "mix": list(distributions)}
            )

    file_id_ddl = files.select("file_id").schema.toDDL()
    return files.mapInArrow(infer_partition, f"{file_id_ddl}, mix array<double>")


def _compute_sufficient_stats(
    batch: DataFrame, model: TopicModel, initial_gammas: np.ndarray
) -> np.ndarray:
    """Sum over files: one row per word, then expected log topic proportions, then the file count."""
    prior, (n_words, k) = model.prior, model.words.shape
    weights = batch.sparkSession.sparkContext.broadcast(model.word_weights())
    topic_columns = [f"topic_{topic}" for topic in range(k)]

    def aggregate_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, n_words + 2))
        initial_gamma = initial_gammas[TaskContext.get().partitionId()]
        for records in record_batches:
            _, unique_rows, sample_counts = np.unique(
                records["number"], return_index=True, return_counts=True
            )
            for block, gamma in _iter_inferred_blocks(
                _iter_blocks(records.take(unique_rows), weights.value),
                prior,
                initial_gamma,
            ):
                e_log_theta = _dirichlet_expectation(gamma)
                sample_weights = sample_counts[block.rows]
                topic_weights = np.exp(e_log_theta)
                ratios = block.ratios(topic_weights) * sample_weights[:, None]
                word_indices = block.indices.ravel()
                for topic in range(k):
                    np.add.at(
                        sums[topic],
                        word_indices,
                        (ratios * topic_weights[:, [topic]]).ravel(),
                    )
                sums[:, -2] += sample_weights @ e_log_theta
                sums[:, -1] += sample_weights.sum()
        nonzero_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *sums[:, nonzero_indices]], ["index", *topic_columns]
        )

    schema = ", ".join(["index bigint", *(f"{name} double" for name in topic_columns)])
    totals = (
        batch.mapInArrow(aggregate_partition, schema)
        .groupBy("index")
        .sum(*topic_columns)
        .toArrow()
    )
    weights.destroy()
    index, *columns = (column.to_numpy() for column in totals.columns)
    stats = np.zeros((n_words + 2, k))
    stats[index] = np.column_stack(columns)
    return stats


def _update_model(
    model: TopicModel, stats: np.ndarray, learning_rate: float
) -> TopicModel:
    """Update the topics from ``stats``, and the prior by a Newton step if it stays positive."""
    prior, n_files = model.prior, stats[-1, 0]
    if not n_files:
        return model
    words = (1 - learning_rate) * model.words + learning_rate * (
        stats[:-2] * model.word_weights() + 1 / len(prior)
    )
    gradient = stats[-2] / n_files - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return TopicModel(words, new_prior if (new_prior > 0).all() else prior)


def _init_gamma(
    spark: SparkSession, seed: int, n_partitions: int, k: int
) -> np.ndarray:
    """Draw a random initial value of the variational parameter gamma for each partition."""
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    distributions = spark._jvm.breeze.stats.distributions
    gamma_dist = distributions.Gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    seed_ints = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    initial_gammas = []
    for partition_id in range(n_partitions):
        seed_ints[0], seed_ints[1] = (
            np.array([(seed + partition_id) % 2**64], ">u8").view(">i4").tolist()
        )
        rng.setSeed(seed_ints)
        initial_gammas.append([gamma_dist.draw() for _ in range(k)])
    return np.array(initial_gammas)


def _iter_blocks(files: pa.RecordBatch, weights: np.ndarray) -> Iterator[_Block]:
    """Yield padded blocks of files bucketed by length, skipping files with no words."""
    sizes = files["indices"].value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    indices, counts = (
        files[name].flatten().to_numpy() for name in ("indices", "counts")
    )
    order = np.argsort(sizes, kind="stable")
    order = order[np.logical_or.reduceat(counts != 0, offsets)[order]]
    n_full_blocks = np.cumsum(sizes[order]) * weights.shape[1] // _VALUES_PER_BLOCK
    _, split_points = np.unique(
        n_full_blocks + np.log2(sizes[order]).astype(int), return_index=True
    )
    for rows in np.split(order, split_points)[1:]:
        positions = np.arange(sizes[rows[-1]])
        is_word = positions < sizes[rows, None]
        flat_positions = offsets[rows, None] + positions * is_word
        block_weights = np.ascontiguousarray(
            weights.take(indices[flat_positions], axis=0).swapaxes(1, 2)
        )
        yield _Block(
            rows,
            indices[flat_positions],
            np.where(is_word, counts[flat_positions], 0.0),
            block_weights,
        )


def _iter_inferred_blocks(
    blocks: Iterator[_Block], prior: np.ndarray, initial_gamma: np.ndarray
) -> Iterator[tuple[_Block, np.ndarray]]:
    """Yield each block with gamma, the Dirichlet parameters of its files' topic distributions."""
    while batch := list(islice(blocks, _BLOCKS_PER_BATCH)):
        gamma = _infer_gamma(batch, prior, initial_gamma)
        yield from ((block, gamma[span]) for block, span in _zip_with_slices(batch))


def _infer_gamma(
    blocks: list[_Block], prior: np.ndarray, initial_gamma: np.ndarray
) -> np.ndarray:
    """Update each file's gamma until its mean absolute change is at most ``TOLERANCE``."""
    widths = np.concatenate([np.full(*block.counts.shape) for block in blocks])
    gamma, active_blocks = np.tile(initial_gamma, (len(widths), 1)), _zip_with_slices(
        blocks
    )
    result, rows, is_active = (
        np.empty_like(gamma),
        np.arange(len(gamma)),
        np.ones(len(gamma), bool),
    )
    uniform_weights = np.full(len(prior), 1 / len(prior))
    while active_blocks:
        topic_weights = np.exp(_digamma(gamma))
        weighted_sums = [
            block.weights @ block.ratios(topic_weights[span])[:, :, None]
            for block, span in active_blocks
        ]
        prev_gamma, gamma = (
            gamma,
            topic_weights * np.concatenate(weighted_sums)[:, :, 0] + prior,
        )
        has_converged = is_active & ~(
            np.abs(gamma - prev_gamma) @ uniform_weights > TOLERANCE
        )
        if has_converged.any():
            result[rows[has_converged]] = gamma[has_converged]
            is_active ^= has_converged
            # Dropping converged files copies the rest, so defer it until it saves enough work.
            if widths @ is_active < 0.7 * widths.sum():
                compacted = (
                    _Block(*(field[is_active[span]] for field in block))
                    for block, span in active_blocks
                )
                active_blocks = _zip_with_slices(
                    [block for block in compacted if len(block.rows)]
                )
                rows, gamma, widths, is_active = (
                    a[is_active] for a in (rows, gamma, widths, is_active)
                )
    return result


def _zip_with_slices(blocks: list[_Block]) -> list[tuple[_Block, slice]]:
    offsets = np.cumsum([0, *(len(block.rows) for block in blocks)]).tolist()
    return [(block, slice(*bounds)) for block, bounds in zip(blocks, pairwise(offsets))]


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma by the asymptotic series at ``x + 6`` and six recurrence terms, paired."""
    inverse, pair_product = 1 / (x + 6), x * (x + 5)
    inverse_sq, series = inverse * inverse, 0.0
    for coefficient in _DIGAMMA_SERIES:
        series = (series + coefficient) * inverse_sq
    recurrence = (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    # Match MLlib's digamma, which is low by up to 3e-9 and affects a topic weight's sixth digit.
    mllib_inv_sq = 1 / np.maximum(x, x - np.floor(x) + 49) ** 2
    return (
        -0.5 * inverse
        - np.log(inverse)
        - series
        - recurrence
        - mllib_inv_sq * mllib_inv_sq * (1 / 60 - mllib_inv_sq / 126)
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate trigamma by the asymptotic series at ``x + 50`` and fifty recurrence terms."""
    shifted = x + 50
    recurrence = (np.add.outer(x, np.arange(50)) ** -2).sum(axis=-1)
    return (
        recurrence
        + 1 / shifted
        + 1 / (2 * shifted**2)
        + 1 / (6 * shifted**3)
        - 1 / (30 * shifted**5)
    )
