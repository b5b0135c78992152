"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

The classifier is trained on a bounded sample of labelled documents. Scoring covers every word of
every document, and the thresholds are calibrated on all held-out labelled documents.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
)

from corpusfreq.functions.numbers import seeded_hash
from corpusfreq.llm.arrays import CHUNK_BYTES
from corpusfreq.llm.frames import (
    document_key,
    drop_documents,
    apply_text_udf,
    sanitize_text,
)
from corpusfreq.llm.text_cnn import TextCnn, extract_word_features
from corpusfreq.llm.words import hash_ngrams
from corpusfreq.operators.joins import join_lookup
from corpusfreq.scratch import materialize

SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 24 << 20
CALIBRATION_ONE_IN = 10
THRESHOLD_STEPS = 20

# A threshold moves one step away from 0.5 only if that avoids more than this many errors.
ERRORS_PER_STEP = 1.0

_SKETCH_SIZE = 8


class ToxicityModel(NamedTuple):
    """A trained network and the ``doc_id`` values of its training sample."""

    network: TextCnn
    sample_ids: DataFrame

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1 based only on the text.

        Null texts and texts without words get the network's base rate.
        """
        return apply_text_udf(self.network.score, "double", text)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel | None = None
) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``, ``lang``), training on ``labels`` (``toxic``).

    Returns ``doc_id``, ``text_hash``, ``lang``, ``score``, the language's ``threshold`` and
    ``rejected`` for each input row. Null is treated as a separate language, and languages without
    labels use a threshold of 0.5. If there are no toxic examples, nothing is rejected. Other
    columns are ignored.
    """
    model = model or fit_toxicity(docs, labels)
    scored = materialize(
        docs.select(*document_key(), "lang", model.score().alias("score"))
    )
    holdout = _deduplicate_labels(labels).join(
        broadcast(model.sample_ids), "doc_id", "anti"
    )
    thresholds = calibrate_thresholds(
        join_lookup(scored, materialize(holdout), ["doc_id"])
    )
    joined = join_lookup(scored, materialize(thresholds), ["lang"], "left").fillna(
        {"threshold": 0.5}
    )
    return joined.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows rejected by :func:`score_toxicity`, preserving all columns."""
    return drop_documents(docs, score_toxicity(docs, labels).filter("rejected"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a deterministic sample capped at ``sample_rows`` whole texts and ``sample_bytes``.

    The sample is stratified, with up to half of the rows per label. Texts larger than a tenth of
    the byte limit are skipped. Null labels are ignored, and an id with both labels counts as toxic.
    """
    labels = materialize(
        _deduplicate_labels(labels).withColumn("draw", seeded_hash(seed, "doc_id"))
    )
    pool = labels.filter(pmod("draw", CALIBRATION_ONE_IN) != 0).orderBy("draw")
    clean, toxic = (
        pool.filter(col("toxic") == label).limit(sample_rows // 2) for label in (0, 1)
    )
    sampled_labels = broadcast(clean.union(toxic))
    sample = materialize(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy(*sampled_labels.columns)
        .agg(F.max("text").alias("text"))
        .filter(octet_length("text") <= sample_bytes // 10)
    )
    sizes = sorted(sample.select("draw", octet_length("text")).collect())
    max_rows = np.searchsorted(
        np.cumsum([size for _, size in sizes]), sample_bytes, side="right"
    )
    if max_rows < len(sizes):
        sample = sample.filter(col("draw") < sizes[max_rows][0])

    examples, targets = _deduplicate_examples(sample.toArrow())
    network = TextCnn(seed).fit(examples, targets)
    if targets.any():
        # Correct the bias for oversampling of the minority class.
        n_toxic, n_total = labels.agg(F.sum("toxic"), count("*")).first()
        network.output_bias += _log_odds(n_toxic, n_total) - _log_odds(
            targets.sum(), len(targets)
        )
    return ToxicityModel(network, sample.select("doc_id"))


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Find the ``threshold`` on ``score`` per ``lang`` that minimizes errors against ``toxic``."""
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("level")
    histogram = scored.groupBy("lang", "toxic", score_bin).count()
    step = col("step")
    is_misclassified = (col("level") >= step) != (col("toxic") == 1)
    errors = (
        histogram.withColumn(
            "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(F.sum(col("count") * is_misclassified.cast("int")).alias("errors"))
    )
    distance = F.abs(step - THRESHOLD_STEPS / 2)
    cost = struct(col("errors") + ERRORS_PER_STEP * distance, distance, step)
    return errors.groupBy("lang").agg(
        (min_by(step, cost) / THRESHOLD_STEPS).alias("threshold")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", "toxic").dropna()
    is_toxic = F.max(col("toxic").cast("boolean"))
    return valid_labels.groupBy("doc_id").agg(is_toxic.cast("int").alias("toxic"))


def _deduplicate_examples(sample: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and labels, dropping near-duplicates per label using bottom-k sketches.

    Otherwise, every word of a heavily duplicated text would appear to predict its label.
    """
    examples, targets, seen = [], [], (set(), set())
    order = np.argsort(sample["draw"].to_numpy())
    for rows in np.array_split(order, sample.nbytes // CHUNK_BYTES + 1):
        texts = pa.array([sample["text"][row].as_py() for row in rows], pa.string())
        features, offsets = extract_word_features(texts)
        shingles, shingle_offsets = hash_ngrams(
            features[:, 0], offsets, 3, keep_short=True
        )
        for row, label in enumerate(sample["toxic"].take(rows).to_pylist()):
            doc_shingles = np.sort(
                shingles[shingle_offsets[row] : shingle_offsets[row + 1]]
            )
            sketch = set(
                np.unique(doc_shingles[: 64 * _SKETCH_SIZE])[:_SKETCH_SIZE].tolist()
            )
            if len(sketch & seen[label]) < _SKETCH_SIZE // 2:
                examples.append(features[offsets[row] : offsets[row + 1]])
                targets.append(label)
            seen[label].update(sketch)
    return examples, np.array(targets, np.int64)


def _log_odds(n_toxic: int, n_total: int) -> float:
    return math.log((n_toxic + 1) / (n_total - n_toxic + 1))
