import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from corpusfreq.llm import components, corpus_counts, hash_filter
from corpusfreq.llm.arrays import merge_intervals
from corpusfreq.llm.components import connected_components
from corpusfreq.llm.frames import document_key, drop_documents, apply_text_udf
from corpusfreq.llm.words import tokenize_normalized, hash_ngrams, tokenize_whitespace
from tests.helpers import executed_plans, make_df, rows, count_column_shuffles
from tests.llm.brute_force import WORD
from tests.llm.made_up import documents, generate_sentence, with_clashing_columns

TEXTS = st.lists(st.none() | st.text("ab \n\x00é\u00a0", max_size=40), max_size=8)
hypothesis_settings = settings(deadline=None, database=None)


def extract_words(words):
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in pairwise(words.bounds)]


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@hypothesis_settings
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_word_and_ngram_hashes_are_one_to_one(texts, n, keep_short):
    expected = [WORD.findall(text or "") for text in texts]
    words = tokenize_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    assert extract_words(words) == expected
    assert_one_to_one([word for text in expected for word in text], words.hashes())
    ngrams = [
        [
            tuple(text[i : i + n])
            for i in range(max(len(text) - n + 1, keep_short and bool(text)))
        ]
        for text in expected
    ]
    hashes, bounds = hash_ngrams(words.hashes(), words.bounds, n, keep_short)
    assert list(np.diff(bounds)) == list(map(len, ngrams))
    assert_one_to_one([ngram for text in ngrams for ngram in text], hashes)


def test_long_word_hash_depends_on_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    assert (
        len(
            set(
                tokenize_whitespace(
                    pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c}"])
                ).hashes()
            )
        )
        == 3
    )


def test_normalization_lowercases_and_strips_punctuation():
    texts = pa.array(["“Ça VA,” dit-il\u00a0— №7…", "東京、大阪"])
    assert extract_words(tokenize_normalized(texts)) == [
        ["ça", "va", "dit", "il", "№7"],
        ["東京", "大阪"],
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_intervals_merge_into_their_union(intervals):
    mask = bytearray(40)
    for start, size in intervals:
        mask[start : start + size] = b"x" * size
    starts, sizes = np.array(intervals, np.int64).reshape(-1, 2).T
    merged = list(zip(*merge_intervals(starts, starts + sizes)))
    assert merged == [match.span() for match in re.finditer(b"x+", mask)]


@pytest.mark.parametrize(
    "fan_out", [3, 6, 100], ids=["three hops", "two hops", "one hop"]
)
def test_every_shard_receives_global_counts(spark, monkeypatch, fan_out):
    monkeypatch.setattr(corpus_counts, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(corpus_counts, "SHARD_BYTES", 1000)
    rng = random.Random(1)
    docs = [(n, generate_sentence(rng, 20)) for n in range(100)] + [
        (None, None),
        (0, ""),
    ]

    def compute_fingerprints(texts):
        hashes = tokenize_whitespace(texts).hashes()
        return corpus_counts.Fingerprints(hashes, hashes, None)

    def attach_counts(shard, _, counts):
        return {
            "word": " ".join(shard["text"].drop_null().to_pylist()).split(),
            "cnt": counts,
        }

    with executed_plans(spark) as plans:
        result_df = corpus_counts.map_with_corpus_counts(
            documents(spark, docs),
            compute_fingerprints,
            attach_counts,
            "word string, cnt bigint",
        )
    assert count_column_shuffles("text", plans) == 1
    counts = Counter(word for _, text in docs for word in (text or "").split())
    assert rows(result_df) == sorted((word, counts[word]) for word in counts.elements())


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_component_root_is_smallest_connected_node(edges):
    roots = list(range(20))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    assert list(components.find_component_roots(20, np.array(edges, int).T)) == roots


@pytest.mark.parametrize("lot_edges", [1, 7, 1000])
def test_connected_components_of_path_and_star_graphs(
    spark, configure, monkeypatch, lot_edges
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    monkeypatch.setattr(components, "LOT_EDGES", lot_edges)
    chain = random.Random(2).sample(range(24), 24)
    edges = [
        *pairwise(chain),
        *((400, leaf) for leaf in range(100, 400)),
        (999, 999),
        (150, 400),
    ]
    actual = rows(
        connected_components(make_df(spark, "node bigint, other bigint", edges))
    )
    assert actual == [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in range(101, 401)
    ]


def test_saturated_hash_filter_has_no_false_negatives(spark, monkeypatch):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 2000)
    members_df = make_df(
        spark, "h bigint", [(value,) for value in hashes[:500].tolist()]
    )
    assert list(
        hash_filter.passing(hash_filter.build_filter(members_df, "h"), hashes)
    ) == list(range(500))
    monkeypatch.setattr(hash_filter, "MAX_BITS", 1024)
    small_filter = hash_filter.build_filter(members_df, "h")
    assert small_filter.nbytes == 128 and set(range(500)) < set(
        hash_filter.passing(small_filter, hashes)
    )


def test_documents_are_dropped_by_id_and_text(spark, as_if_large):
    docs_df = with_clashing_columns(
        documents(spark, [(1, "a"), (1, "b"), (None, "a"), (None, None)])
    )
    result_df = drop_documents(
        docs_df, documents(spark, [(1, "b"), (None, "a")]).select(*document_key())
    )
    assert result_df.dtypes == docs_df.dtypes
    assert rows(result_df.select("doc_id", "text")) == [(None, None), (1, "a")]


def test_text_udf_replaces_nulls_and_invalid_utf8_in_input(spark):
    def passthrough(texts):
        return texts.to_pylist()

    # Synthetic test bytes that are not valid UTF-8.
    raw_df = make_df(spark, "content binary", [(None,), (b"a\xc2",)])
    result_df = raw_df.select(
        apply_text_udf(passthrough, "string", col("content").cast("string"))
    )
    assert rows(result_df) == [("",), ("a\ufffd",)]
