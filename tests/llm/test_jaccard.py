import random
from collections import Counter

import pytest

from corpusfreq.llm import jaccard, queries
from tests.helpers import rows
from tests.llm.brute_force import jaccard_components
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    sample_words,
    with_clashing_columns,
)
from tests.sql_check import assert_matches_sql


def joined(df, *join_args):
    result_df = jaccard.jaccard_join(df, *join_args)
    return Counter(
        rows(result_df.select("doc_id", "n_shingles", "component_id", "n_links"))
    )


def generate_similar_documents(seed):
    """Generate borderline near-duplicates, an edit chain, exact duplicates and texts sharing a passage."""
    rng = random.Random(seed)
    texts = []
    for cluster_size, n_words in [(90, 80), (15, 300), (6, 20), (2, 40)]:
        original = sample_words(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4))
            for _ in range(cluster_size)
        ]
    for _ in range(25):
        texts.append(
            apply_random_edits(
                rng, texts[-1] if len(texts[-1]) > 90 else sample_words(rng, 120), 1
            )
        )
    passage = sample_words(rng, 60)
    texts += [passage + sample_words(rng, rng.randrange(25)) for _ in range(50)]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 900)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 12)


def test_finds_all_links_in_clusters_spanning_many_blocks(
    spark, small_blocks, as_if_large
):
    docs = generate_similar_documents(1)
    assert joined(documents(spark, docs)) == jaccard_components(docs)


@pytest.mark.parametrize("threshold", ["0.6", "0.85"])
def test_sets_with_same_prefix_and_size_are_verified_individually(
    spark, small_blocks, threshold
):
    rng = random.Random(3)
    rare_prefixes = [" ".join(f"r{group}{n}" for n in range(4)) for group in range(8)]
    docs = [
        (n, " ".join([rare_prefixes[n % 8], *rng.sample("abcdefghij", 5)]))
        for n in range(160)
    ]
    actual = joined(documents(spark, docs), float(threshold), 1)
    assert actual == jaccard_components(docs, threshold, 1)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert sorted(joined(documents(spark, docs))) == [
        (1, 100, 1, 1),
        (2, 80, 1, 1),
        (3, 79, 3, 0),
    ]


def test_handles_edge_case_rows(spark, unusual):
    assert joined(
        with_clashing_columns(documents(spark, unusual))
    ) == jaccard_components(unusual)


def test_deduplication_keeps_one_document_per_component(spark):
    text = " ".join(f"w{n}" for n in range(60))
    docs = [
        (9, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (None, text),
        (9, "own"),
    ]
    empty_docs = [(None, None), (1, None), (2, "")]
    docs_df = with_clashing_columns(documents(spark, docs + empty_docs))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        *empty_docs,
        docs[1],
        docs[4],
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard.jaccard_join(documents(spark, []), 0)


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.near_duplicates(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries.NEAR_DUPLICATE_COMPONENTS_SQL)
