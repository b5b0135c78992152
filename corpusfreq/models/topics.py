"""Topic modelling on per-file word counts, using online latent Dirichlet allocation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    monotonically_increasing_id,
    posexplode,
)

from corpusfreq.models.features import MAX_MODEL_BYTES, build_file_features
from corpusfreq.models.lda import TopicModel, fit_topics, infer_topic_distributions
from corpusfreq.operators.ordering import top_per_group
from corpusfreq.scratch import materialize
from corpusfreq.sources.tables import empty_table

TOPIC_WORDS_SCHEMA = "topic_no int, word string, weight double, rnk bigint"
FILE_TOPICS_SCHEMA = "file_id bigint, topic_no int, weight double"


class Topics(NamedTuple):
    words: DataFrame
    files: DataFrame


def learn_topics(
    file_counts: DataFrame,
    k: int = 8,
    top_words: int = 25,
    steps: int = 20,
    seed: int = 42,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> Topics:
    """Fit ``k`` topics; return their ``top_words`` with probabilities and each file's topic weights.

    Each of the ``steps`` samples the files with replacement, using a sampling fraction of 1. A
    file's weights sum to 1.
    """
    spark = file_counts.sparkSession
    features = build_file_features(materialize(file_counts), k, max_model_bytes)
    if features.dimensions == 0:
        return Topics(
            empty_table(spark, TOPIC_WORDS_SCHEMA),
            empty_table(spark, FILE_TOPICS_SCHEMA),
        )
    files = materialize(
        features.files.withColumn("number", monotonically_increasing_id())
    )
    model = fit_topics(files, features.dimensions, k, steps, seed)
    file_topics = infer_topic_distributions(files, model).select(
        "file_id", posexplode("mix").alias("topic_no", "weight")
    )
    return Topics(_get_top_topic_words(model, features.terms, top_words), file_topics)


def _get_top_topic_words(
    model: TopicModel, terms: DataFrame, top_words: int
) -> DataFrame:
    weights = (model.words / model.words.sum(axis=0)).T
    indices = np.argsort(-weights, kind="stable")[:, :top_words]
    topic_no = np.indices(indices.shape, np.int32)[0].ravel()
    index = indices.ravel()
    columns = {"topic_no": topic_no, "index": index, "weight": weights[topic_no, index]}
    top_weights = terms.sparkSession.createDataFrame(pa.table(columns))
    topic_words = terms.join(broadcast(top_weights), "index").select(
        "topic_no", "word", "weight"
    )
    return top_per_group(topic_words, [desc("weight"), "word"], ["topic_no"], top_words)
