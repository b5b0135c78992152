import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.sql.functions import col

from corpusfreq.errors import ModelTooLargeError
from corpusfreq.models import clusters, genres, lda, topics
from corpusfreq.models.features import build_file_features, sparse_vector
from corpusfreq.plans import models
from corpusfreq.scratch import materialize
from tests.helpers import make_df, read_records, rows, words

FILE_COUNTS_SCHEMA = "file_id bigint, word string, cnt bigint"


def build_count_matrix(data_dir, keep_file=lambda _: True, keep_word=lambda _: True):
    counts_by_file = defaultdict(Counter)
    for line in read_records(data_dir, "corpus_lines"):
        for word in filter(keep_word, words(line["text"])):
            counts_by_file[line["file_id"]][word] += 1
    file_ids = sorted(filter(keep_file, counts_by_file))
    terms = sorted({word for file_id in file_ids for word in counts_by_file[file_id]})
    return file_ids, np.array(
        [[counts_by_file[file_id][term] for term in terms] for file_id in file_ids],
        float,
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_topic_files(n_topics, n_files, seed):
    """Generate token lists by file ID, each sampled from topic ``file_id % n_topics``."""
    rng = random.Random(seed)
    return {
        file_id: [f"t{file_id % n_topics}w{rng.randrange(12)}" for _ in range(40)]
        for file_id in range(n_files)
    }


def make_counts_df(spark, files):
    data = [
        (file_id, *pair)
        for file_id, tokens in files.items()
        for pair in Counter(tokens).items()
    ]
    return make_df(spark, FILE_COUNTS_SCHEMA, data)


def run_genre_labeling(spark, path, files):
    data = [(file_id, *file) for file_id, file in enumerate(files)]
    df = make_df(spark, "file_id bigint, text string, genre string", data)
    lines_df = df.drop("genre")
    catalog_df = df.drop("text")
    return genres.classify_files(lines_df, catalog_df, str(path))


def test_genre_predictions_match_leave_one_out_reference(spark, small_dir, as_if_large):
    labels = {
        file["file_id"]: file["genre"]
        for file in read_records(small_dir, "corpus_files")
    }
    file_ids, counts = build_count_matrix(small_dir, keep_file=labels.__contains__)
    vectors = normalize_rows(counts * np.log(len(file_ids) / (counts > 0).sum(axis=0)))
    expected = []
    for file_id, vector in zip(file_ids, vectors):
        genre_sums = defaultdict(float)
        for other_id, other_vector in zip(file_ids, vectors):
            if other_id != file_id and labels[other_id] is not None:
                genre_sums[labels[other_id]] += other_vector
        nearest_genre = max(
            genre_sums,
            key=lambda genre: vector
            @ genre_sums[genre]
            / np.linalg.norm(genre_sums[genre]),
        )
        if vector @ genre_sums[nearest_genre] > 0:
            expected.append((file_id, labels[file_id], nearest_genre))
    actual = rows(models.genre_classifier(spark, small_dir))
    assert [row[0] for row in actual] == file_ids
    assert len(expected) > 0.9 * len(file_ids) and set(expected) <= set(actual)


def test_saved_model_classifies_unseen_files(spark, tmp_path):
    files = [
        (" ".join(tokens), f"genre{n % 3}")
        for n, tokens in generate_topic_files(3, 30, seed=1).items()
    ]
    files[0] = (files[0][0], "genre1")
    assert run_genre_labeling(
        spark, tmp_path, files
    ).held_out_accuracy == pytest.approx(29 / 30)
    unseen_df = make_counts_df(spark, generate_topic_files(3, 6, seed=2)).selectExpr(
        "*", "string(null) AS genre"
    )
    predictions_df = genres.predict(
        unseen_df, genres.GenreModel.load(spark, str(tmp_path))
    )
    assert rows(predictions_df) == [(n, None, f"genre{n % 3}") for n in range(6)]


@pytest.mark.parametrize(
    ("files", "predicted"),
    [
        ([("a", None), ("b", None)], [None, None]),
        ([("a b", "x"), ("c", None)], [None, "x"]),
        ([("same", "x"), ("same", "y"), ("---", "z")], ["y", "x"]),
    ],
)
def test_own_label_does_not_leak_into_prediction(spark, tmp_path, files, predicted):
    assert [
        row[2] for row in rows(run_genre_labeling(spark, tmp_path, files).files)
    ] == predicted


def test_clusters_are_deterministic_kmeans_fixed_point(spark, small_dir, configure):
    vocabulary = {entry["word"] for entry in read_records(small_dir, "vocabulary")}
    file_ids, counts = build_count_matrix(small_dir, keep_word=vocabulary.__contains__)
    actual = rows(models.file_clusters(spark, small_dir))
    actual_file_ids, cluster_ids, distances = map(np.array, zip(*actual))
    assert list(actual_file_ids) == file_ids and set(cluster_ids) == set(range(8))
    vectors = normalize_rows(counts)
    centroids = [
        vectors[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)
    ]
    centroid_distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert distances == pytest.approx(
        centroid_distances[cluster_ids, np.arange(len(file_ids))], abs=1e-9
    )
    assert distances == pytest.approx(centroid_distances.min(axis=0), abs=1e-9)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert [row[1] for row in rows(models.file_clusters(spark, small_dir))] == list(
        cluster_ids
    )


def test_recovers_synthetic_clusters_and_saves_centroids(spark, tmp_path, as_if_large):
    counts_df = make_counts_df(spark, generate_topic_files(4, 80, seed=3))
    result = clusters.cluster_files(counts_df, str(tmp_path), k=4)
    assert (
        len(
            {(file_id % 4, cluster_id) for file_id, cluster_id, _ in rows(result.files)}
        )
        == 4
    )
    centroids = rows(spark.read.parquet(str(tmp_path)))
    assert len({(cluster_id, word[:2]) for cluster_id, word, _ in centroids}) == 4


def test_one_cluster_per_distinct_vector_when_fewer_than_k(spark, tmp_path):
    files = {1: "ab", 2: "aaabbb", 3: "a", 4: "aaaaaaa", 5: "abb"}
    actual = rows(
        clusters.cluster_files(make_counts_df(spark, files), str(tmp_path)).files
    )
    label1, label2, label3, label4, label5 = (cluster_id for _, cluster_id, _ in actual)
    assert (
        label1 == label2 and label3 == label4 and {label1, label3, label5} == {0, 1, 2}
    )
    assert [distance for *_, distance in actual] == pytest.approx([0] * 5, abs=1e-12)


def test_fill_empty_clusters_keeps_identical_vectors_together(spark):
    duplicate_vectors = [(n, n // 2, 5) for n in range(10)]
    assignments_df = make_df(
        spark, "file_id int, shape bigint, cluster_no int", duplicate_vectors
    )
    cluster_ids = [
        cluster_id
        for _, cluster_id in rows(clusters.fill_empty_clusters(assignments_df, 3))
    ]
    assert set(cluster_ids) == {0, 1, 2} and cluster_ids[::2] == cluster_ids[1::2]


def test_features_use_one_dimension_per_word_and_reject_oversized_models(spark):
    counts_df = spark.range(300_000).selectExpr(
        "id % 50 AS file_id", "string(id) AS word", "1L AS cnt"
    )
    features = build_file_features(counts_df)
    assert features.dimensions == 300_000
    assert features.files.selectExpr("explode(indices)").distinct().count() == 300_000
    with pytest.raises(ModelTooLargeError):
        build_file_features(make_counts_df(spark, {1: "abc"}), k=8, max_model_bytes=100)


def compute_kmeans_cost(vectors, k, rng):
    centroids, cluster_ids = vectors[rng.choice(len(vectors), k, replace=False)], None
    while True:
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        if np.array_equal(cluster_ids, cluster_ids := distances.argmin(axis=1)):
            return distances.min(axis=1).sum()
        centroids = np.array(
            [
                vectors[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in np.unique(cluster_ids)
            ]
        )


def test_clustering_nears_reference_cost_or_reports_non_convergence(
    spark, tmp_path, caplog
):
    rng = np.random.default_rng(5)
    topic_word_probs = rng.dirichlet(np.full(60, 0.3), 12)
    matrix = np.array(
        [rng.multinomial(30, topic_word_probs[n % 12]) for n in range(300)]
    )
    data = [
        (n, f"w{word}", int(cnt)) for (n, word), cnt in np.ndenumerate(matrix) if cnt
    ]
    counts_df = make_df(spark, FILE_COUNTS_SCHEMA, data)
    result = clusters.cluster_files(counts_df, str(tmp_path))
    best_cost = min(
        compute_kmeans_cost(normalize_rows(matrix), 8, rng) for _ in range(10)
    )
    assert (
        result.converged
        and sum(distance for *_, distance in rows(result.files)) <= 1.15 * best_cost
    )
    assert not clusters.cluster_files(
        counts_df, str(tmp_path), tries=1, max_iterations=1
    ).converged
    assert "has not converged" in caplog.text


def test_learn_topics_trains_on_every_file_in_large_corpus(spark):
    counts_df = spark.range(2500).selectExpr(
        "id AS file_id", "string(id) AS word", "50L AS cnt"
    )
    max_weights_df = (
        topics.learn_topics(counts_df, k=2, top_words=2500)
        .words.groupBy("word")
        .max("weight")
    )
    weights = [weight for _, weight in rows(max_weights_df)]
    assert len(weights) == 2500 and min(weights) > 0.05 * np.median(weights)


@pytest.mark.parametrize("n_files", [1, 60])
def test_batched_lda_matches_mllib(spark, n_files):
    counts_df = make_counts_df(spark, generate_topic_files(3, n_files, seed=4))
    features = build_file_features(materialize(counts_df))
    files_df = materialize(features.files.withColumn("number", col("file_id")))
    vector = sparse_vector(features.dimensions, col("indices"), col("counts"))
    training_df = files_df.withColumn("features", vector)
    mllib_model = LDA(
        k=4, maxIter=6, subsamplingRate=1.0, learningOffset=1.0, seed=7
    ).fit(training_df)

    model = lda.fit_topics(files_df, features.dimensions, k=4, steps=6, seed=7)
    assert model.words == pytest.approx(mllib_model.topicsMatrix().toArray(), rel=1e-9)
    assert model.prior == pytest.approx(
        mllib_model.estimatedDocConcentration().toArray(), rel=1e-9
    )
    assert dict(lda.infer_topic_distributions(files_df, model).collect()) == {
        row.file_id: pytest.approx(list(row.topicDistribution), rel=1e-9)
        for row in mllib_model.transform(training_df).collect()
    }


def test_recovers_synthetic_topics(spark):
    result = topics.learn_topics(
        make_counts_df(spark, generate_topic_files(3, 90, seed=4)), k=6, top_words=5
    )
    source_topics = defaultdict(set)
    for topic_no, word, _, _ in rows(result.words):
        source_topics[topic_no].add(word[:2])
    topic_distributions = defaultdict(dict)
    for file_id, topic_no, weight in rows(result.files):
        topic_distributions[file_id][topic_no] = weight
    assert len(topic_distributions) == 90
    for file_id, distribution in topic_distributions.items():
        assert sum(distribution.values()) == pytest.approx(1)
        assert source_topics[max(distribution, key=distribution.get)] == {
            f"t{file_id % 3}"
        }


def test_topics_use_vocabulary_excluding_stop_words(spark, odd_dir):
    actual = rows(models.word_topics(spark, odd_dir))
    topic_words = {word for kind, _, word, *_ in actual if kind == "topic_word"}
    assert topic_words == {"cat", "dog", "mouse", "οδος"}
    assert {topic_no for kind, topic_no, *_ in actual if kind == "file_topic"} == set(
        range(8)
    )


@pytest.mark.parametrize(
    "query", [models.genre_classifier, models.file_clusters, models.word_topics]
)
def test_empty_corpus_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
