"""The "toxic" texts in these tests are random words with synthetic marker tokens inserted."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from corpusfreq.llm import queries, toxicity
from corpusfreq.llm.text_cnn import TextCnn, extract_word_features
from tests.helpers import make_df, sort_rows, read_records, rows
from tests.llm.made_up import (
    documents,
    generate_sentence,
    sample_words,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
MARKERS = [f"{letter}grr" for letter in "abcdefgh"]


def generate_text_with_inserts(rng, inserts, n_words=60):
    words = sample_words(rng, n_words)
    for insert in inserts:
        words.insert(rng.randrange(len(words)), insert)
    return " ".join(words)


def generate_labeled_corpus(n):
    rng = random.Random(n)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 100 + n)]
    return [
        (doc_id, generate_text_with_inserts(rng, rng.sample(MARKERS, 2 * toxic)))
        for doc_id, toxic in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = generate_labeled_corpus(400)
    return toxicity.fit_toxicity(
        documents(spark, docs), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_wider_conv_filters_learn_toxic_phrase_of_benign_words():
    rng = random.Random(1)
    labels = np.arange(1200) % 2
    texts = [
        generate_text_with_inserts(rng, ["get lost"] if label else ["lost get"], 12)
        for label in labels
    ]
    features, bounds = extract_word_features(pa.array(texts[:1000]))
    network = TextCnn().fit(np.split(features, bounds[1:-1]), labels[:1000])
    assert (
        np.mean((network.score(pa.array(texts[1000:])) >= 0.5) == labels[1000:]) > 0.95
    )


def test_multiple_ambiguous_words_score_higher_than_one_at_any_distance():
    rng, labels = random.Random(4), np.arange(600) % 2
    marker_counts = [3 if label else n % 3 == 0 for n, label in enumerate(labels)]
    texts = [
        generate_text_with_inserts(rng, rng.sample(MARKERS, count))
        for count in marker_counts
    ]
    features, bounds = extract_word_features(pa.array(texts[:400]))
    network = TextCnn().fit(np.split(features, bounds[1:-1]), labels[:400])
    assert np.mean((network.score(pa.array(texts[400:])) >= 0.5) == labels[400:]) > 0.97
    long_text = " ".join(
        generate_text_with_inserts(rng, [marker], 20_000) for marker in MARKERS[:3]
    )
    assert network.score(pa.array([long_text]))[0] >= 0.5


def test_score_uses_full_text_and_is_independent_of_batch(model):
    long_text = generate_sentence(random.Random(2), 50_000)
    texts = [
        long_text,
        "",
        f"{long_text} {MARKERS[0].upper()}!",
        "---",
        "tiny",
        MARKERS[1],
    ]
    batch_scores = model.network.score(pa.array(texts))
    assert list(batch_scores >= 0.5) == [False, False, True, False, False, True]
    individual_scores = [model.network.score(pa.array([text]))[0] for text in texts]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-5)


def test_training_sample_is_bounded_and_unsampled_documents_are_scored(
    spark, as_if_large
):
    docs, labels = generate_labeled_corpus(900)
    docs_df = documents(spark, docs)
    labels_df = make_df(spark, LABELS_SCHEMA, labels[:700] + [(None, 1), (999, None)])
    fitted_model = toxicity.fit_toxicity(
        docs_df, labels_df, sample_rows=300, sample_bytes=100_000
    )
    sample = [dict(docs)[doc_id] for (doc_id,) in rows(fitted_model.sample_ids)]
    assert (
        100 < len(sample) <= 300
        and sum(len(text.encode()) for text in sample) <= 100_000
    )
    actual = rows(
        toxicity.score_toxicity(docs_df, labels_df, fitted_model).select(
            "doc_id", "rejected"
        )
    )
    assert np.mean(np.array(actual)[700:, 1] == np.array(labels)[700:, 1]) > 0.97


def test_thresholds_are_calibrated_per_language(spark):
    scores = {"low": (0.02, 0.22), "high": (0.78, 0.97), None: (0.1, 0.9)}
    data = [
        (lang, toxic, pair[toxic]) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 30
    scored_df = make_df(
        spark, "lang string, toxic int, score double", [*data, ("rare", 0, 0.9)]
    )
    thresholds = dict(rows(toxicity.calibrate_thresholds(scored_df)))
    assert thresholds == {"low": 0.2, "high": 0.8, None: 0.5, "rare": 0.5}


def test_edge_case_rows(spark, model, unusual):
    docs_df = with_clashing_columns(documents(spark, unusual))
    labels_df = make_df(spark, LABELS_SCHEMA, [(5, 0), (5, 0), (-5, 0), (None, None)])
    scored = rows(
        toxicity.score_toxicity(docs_df, labels_df, model).select("doc_id", "score")
    )
    assert [(row[0],) for row in scored] == sort_rows(
        (doc_id,) for doc_id, _ in unusual
    )
    assert all(0 <= score < 0.5 for _, score in scored)
    assert rows(toxicity.drop_toxic(docs_df, labels_df)) == rows(docs_df)


def test_training_handles_documents_without_words(spark):
    docs_df = documents(spark, [(1, None), (2, "?"), (3, "")])
    labels = [(1, 1), (2, 0), (3, 1), (3, 0)]
    scored_df = toxicity.score_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == 3


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    assert len(rows_by_id) == len(read_records(medium_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5)
    held_out = [
        label
        for label in read_records(medium_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    scores = np.array([rows_by_id[label["doc_id"]].score for label in held_out])
    is_toxic = np.array([label["toxic"] == 1 for label in held_out])
    assert np.greater.outer(scores[is_toxic], scores[~is_toxic]).mean() > 0.85
    assert np.mean((scores >= 0.5) == is_toxic) > 0.9
