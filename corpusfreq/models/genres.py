"""Genre classification from word counts, using the nearest TF-IDF centroid (Rocchio).

The model is one sum of unit vectors per genre. It is stored as two tables, so it scales with the
vocabulary, and a file's contribution can be removed by subtraction. This gives a leave-one-out
prediction for every labelled file from a single training run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from corpusfreq.functions.text import Tokenizer
from corpusfreq.operators.counting import count_text
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.keywords import word_rarity
from corpusfreq.scratch import materialize
from corpusfreq.session import sized_for_text
from corpusfreq.sources.storage import validate_no_overlap
from corpusfreq.sources.tables import write_table

# Scores are rounded so that floating-point summation order cannot change a prediction.
DECIMALS = 9


class GenreModel(NamedTuple):
    """``words`` holds IDF and per-genre weights; ``genres`` holds file counts and squared norms."""

    words: DataFrame
    genres: DataFrame

    def save(self, path: str) -> GenreModel:
        """Write the model to ``path`` and return a model backed by the written tables."""
        tables = self._asdict().items()
        return GenreModel(
            *(write_table(table, f"{path}/{name}") for name, table in tables)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GenreModel:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))


class ClassificationResult(NamedTuple):
    files: DataFrame
    held_out_accuracy: float | None


def classify_files(
    lines: DataFrame, files: DataFrame, model_path: str
) -> ClassificationResult:
    """Train and save a model, then predict the genre of each catalogued file that has any words."""
    validate_no_overlap(lines.sparkSession, model_path, lines, files)
    texts = lines.select("file_id", "text")
    labels = files.select("file_id", "genre")
    with sized_for_text(lines):
        # A scan cannot split a row group, so repartition to spread large files across tasks.
        catalog_lines = join_lookup(texts, labels, ["file_id"]).repartitionByRange(
            "file_id", F.hash("text")
        )
        counts = materialize(
            count_text(catalog_lines, Tokenizer.NORMALIZED, ["file_id", "genre"])
        )
        predictions = materialize(predict(counts, train(counts).save(model_path)))
    accuracy = predictions.agg(
        avg((col("predicted") == col("genre")).cast("int"))
    ).first()[0]
    return ClassificationResult(predictions, accuracy)


def train(counts: DataFrame) -> GenreModel:
    """Train a model on materialized ``file_id``, ``genre``, ``word`` and ``cnt`` rows.

    Files with a null genre contribute only to the IDF.
    """
    idf = materialize(
        word_rarity(counts).filter(col("rarity") > 0).select("word", "rarity")
    )
    labelled = counts.filter(col("genre").isNotNull())
    weight = (col("cnt") * col("rarity")).alias("weight")
    tfidf = materialize(
        join_lookup(labelled, idf, ["word"], "left").select(
            "file_id", "genre", "word", weight
        )
    )
    file_norms = materialize(
        tfidf.groupBy("file_id", "genre").agg(
            sqrt(F.sum(F.pow("weight", 2))).alias("length")
        )
    )
    non_null_tfidf = tfidf.dropna(subset="weight")
    with_norms = join_lookup(non_null_tfidf, file_norms.drop("genre"), ["file_id"])
    genre_weights = materialize(
        with_norms.groupBy("word", "genre").agg(
            F.sum(col("weight") / col("length")).alias("weight")
        )
    )
    weights_by_word = genre_weights.groupBy("word").agg(
        collect_list(struct(col("genre").alias("candidate"), "weight")).alias("weights")
    )
    combined = file_norms.select("genre", "file_id").unionByName(
        genre_weights, allowMissingColumns=True
    )
    genres = combined.groupBy(col("genre").alias("candidate")).agg(
        count("file_id").alias("n_files"),
        F.sum(F.pow("weight", 2)).alias("squared_length"),
    )
    return GenreModel(idf.join(weights_by_word, "word", "left"), genres)


def predict(counts: DataFrame, model: GenreModel) -> DataFrame:
    """Return ``file_id``, ``genre`` and ``predicted`` for counts in :func:`train`'s input schema.

    A file with a non-null ``genre`` is assumed to be in the training set under that label, and its
    contribution is subtracted. A file with no similarity to any genre gets the most common one.
    """
    scored = join_lookup(
        _compute_dot_products(counts, model), model.genres, ["candidate"], "left"
    )
    is_own_genre = coalesce(col("candidate") == col("genre"), lit(False)).cast("int")
    # For a unit vector x within a sum s: x.(s - x) = x.s - 1 and |s - x|^2 = |s|^2 - 2 x.s + 1.
    dot = col("dot") - is_own_genre
    squared_norm = col("squared_length") - is_own_genre * (2 * col("dot") - 1)
    # A genre with any remaining file has a norm of at least 1; anything less is rounding error.
    cosine = F.round(dot / sqrt(greatest(squared_norm, lit(1.0))), DECIMALS)
    has_similarity = col("candidate").isNotNull() & (F.round(dot, DECIMALS) > 0)
    sort_key = when(has_similarity, struct((-cosine).alias("distance"), "candidate"))
    nearest = scored.groupBy("file_id", "genre").agg(
        F.min(sort_key)["candidate"].alias("predicted")
    )
    return nearest.withColumn(
        "predicted", coalesce("predicted", _most_common_genre(model))
    )


def _compute_dot_products(counts: DataFrame, model: GenreModel) -> DataFrame:
    """Compute the ``dot`` product of each file's unit vector with each genre sharing a word."""
    weight = col("cnt") * col("rarity")
    # Add the file itself as a null candidate to compute its norm in the same aggregation.
    self_candidate = struct(
        lit(None).cast("string").alias("candidate"), weight.alias("weight")
    )
    candidates = coalesce(
        array_append("weights", self_candidate), array(self_candidate)
    )
    terms = join_lookup(counts, model.words, ["word"], "left").select(
        "file_id", "genre", weight.alias("own_weight"), inline(candidates)
    )
    products = terms.groupBy("file_id", "genre", "candidate").agg(
        F.sum(col("own_weight") * col("weight")).alias("dot")
    )
    squared_norm = F.max(when(col("candidate").isNull(), col("dot")))
    return products.withColumn(
        "dot", col("dot") / sqrt(squared_norm.over(Window.partitionBy("file_id")))
    )


def _most_common_genre(model: GenreModel) -> Column:
    """Return the genre with the most files, excluding the row's own file; always one of the top two."""
    top_genres = model.genres.orderBy(desc("n_files"), "candidate").take(2)
    candidates = []
    for genre in top_genres:
        n_other_files = genre["n_files"] - col("genre").eqNullSafe(
            genre["candidate"]
        ).cast("bigint")
        candidate = struct(
            (-n_other_files).alias("minus_files"), lit(genre["candidate"]).alias("name")
        )
        candidates.append(when(n_other_files > 0, candidate))
    return array_min(array(*candidates))["name"] if candidates else lit(None)
