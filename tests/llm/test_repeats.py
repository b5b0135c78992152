import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusfreq.llm import queries, repeats
from corpusfreq.llm.arrays import unpack
from corpusfreq.llm.run_index import RunIndex
from tests.helpers import read_records, rows
from tests.llm.brute_force import find_repeated_word_spans, remove_repeated_spans
from tests.llm.made_up import documents, generate_sentence, with_clashing_columns


def collect_removal_results(df, min_bytes):
    result_rows = repeats.remove_repeats(df, min_bytes).collect()
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in result_rows
    )


def marked(df, min_words):
    result_rows = repeats.remove_repeats(df, min_words=min_words).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.word_spans))) for row in result_rows
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", max_size=25).map(str.encode), min_size=1, max_size=5))
def test_matching_statistics_equal_longest_repeated_prefix_lengths(passages):
    suffixes = [
        passage[start:] for passage in passages for start in range(len(passage))
    ]
    substring_counts = Counter(
        suffix[:size] for suffix in suffixes for size in range(1, len(suffix) + 1)
    )
    expected = [
        sum(substring_counts[s[:size]] > 1 for size in range(1, len(s) + 1))
        for s in suffixes
    ]
    index = RunIndex(*unpack(pa.array(passages, pa.binary())))
    assert list(index.matching_statistics()) == expected


def test_duplicate_texts_add_few_index_runs():
    text = generate_sentence(random.Random(1), 200)
    baseline_runs, duplicated_runs = (
        RunIndex(*unpack(pa.array([text] * copies))).n_runs for copies in (1, 40)
    )
    assert duplicated_runs <= baseline_runs + 5


@pytest.mark.parametrize("min_bytes", [1, 12, 41])
def test_removal_handles_periodic_texts_and_random_matches(spark, min_bytes):
    rng = random.Random(min_bytes)

    def generate_periodic_text():
        pattern = "".join(rng.choices("abé", k=rng.randint(1, 30)))
        return (pattern * 30)[: rng.randint(1, 70)]

    docs = [
        (n, "".join(generate_periodic_text() for _ in range(rng.randrange(5))))
        for n in range(300)
    ]
    assert collect_removal_results(
        documents(spark, docs), min_bytes
    ) == remove_repeated_spans(docs, min_bytes)


def test_splitting_skewed_passage_preserves_all_byte_matches(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 300)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2000)
    rng = random.Random(2)
    passage = generate_sentence(rng, 15)

    def generate_context():
        return "".join(rng.choices("abc", k=rng.randrange(40)))

    docs = [(n, generate_context() + passage + generate_context()) for n in range(150)]
    docs += docs[:10]
    assert collect_removal_results(documents(spark, docs), 64) == remove_repeated_spans(
        docs, 64
    )


def test_match_requires_minimum_length_within_one_document(spark):
    shared = "".join(random.Random(3).choices("abcdefgh", k=400))
    docs = [
        (1, f"<{shared}>"),
        (2, f"[{shared}]"),
        (3, shared[:399]),
        (4, shared[399:] + shared[1:]),
    ]
    retained_lengths = {
        doc_id: len(text)
        for doc_id, _, _, text in collect_removal_results(documents(spark, docs), 400)
    }
    assert retained_lengths == {1: 2, 2: 2, 3: 399, 4: 400}


def test_handles_edge_case_rows(spark, unusual):
    docs_df = with_clashing_columns(documents(spark, unusual))
    assert collect_removal_results(docs_df, 50) == remove_repeated_spans(unusual, 50)


def test_query_matches_brute_force(spark, small_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_records(small_dir, "documents")
    ]
    n_repeated_words = {
        doc_id: sum(end - start for start, end in spans)
        for doc_id, spans in find_repeated_word_spans(docs, 50)
    }
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            n_repeated_words[doc_id],
        )
        for doc_id, size, spans, retained in remove_repeated_spans(docs, 400)
    ]
    assert rows(queries.repeated_spans(spark, small_dir)) == sorted(expected)


def test_query_reports_repeated_passages_too_short_to_remove(spark, tmp_path):
    shared_words, unique_words = (
        [f"{letter}{n}" for n in range(55)] for letter in "wx"
    )
    docs = [
        (1, " ".join(["first", *shared_words, "one"])),
        (2, " ".join(["second", *shared_words, "two"])),
        (3, "\n".join(shared_words[:50])),
        (4, " ".join(shared_words[:49])),
        (5, " ".join(unique_words)),
    ]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_spans(spark, str(tmp_path))
    assert result_df.dtypes[-1] == ("n_repeated_words", "bigint")
    assert rows(result_df.select("doc_id", "n_removed", "n_repeated_words")) == [
        (1, 0, 55),
        (2, 0, 55),
        (3, 0, 50),
        (4, 0, 0),
        (5, 0, 0),
    ]


def test_index_supports_large_alphabet_of_64_bit_symbols():
    symbols = np.arange(70_000, dtype=np.uint64) << 40
    data = np.append(symbols, symbols[:3])
    offsets = np.append(np.arange(0, len(data), 50), len(data))
    statistics = RunIndex(data, offsets).matching_statistics()
    assert statistics.tolist() == [3, 2, 1] + [0] * (len(symbols) - 3) + [3, 2, 1]


@pytest.mark.parametrize("min_words", [1, 9])
def test_word_span_detection_handles_periodic_texts_and_random_matches(
    spark, min_words
):
    rng = random.Random(min_words)

    def generate_periodic_text():
        pattern = rng.choices(["a", "A", "é\u00a0b"], k=rng.randint(1, 20))
        return rng.choice([" ", "\t\n"]).join((pattern * 20)[: rng.randint(1, 40)])

    docs = [
        (n, " ".join(generate_periodic_text() for _ in range(rng.randrange(4))))
        for n in range(200)
    ]
    assert marked(documents(spark, docs), min_words) == find_repeated_word_spans(
        docs, min_words
    )


def test_splitting_skewed_passage_preserves_all_word_matches(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 600)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 4000)
    rng = random.Random(4)
    passage = generate_sentence(rng, 22)

    def generate_context():
        return " ".join(rng.choices("abc", k=rng.randrange(15)))

    docs = [
        (n, f"{generate_context()} {passage} {generate_context()}") for n in range(150)
    ]
    docs += docs[:10]
    assert marked(documents(spark, docs), 24) == find_repeated_word_spans(docs, 24)


def test_word_span_detection_does_not_affect_removal_on_edge_case_rows(spark, unusual):
    docs_df = with_clashing_columns(documents(spark, unusual))
    result_rows = repeats.remove_repeats(docs_df, 50, min_words=4).collect()
    assert Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained, _ in result_rows
    ) == remove_repeated_spans(unusual, 50)
    word_spans = Counter(
        (row.doc_id, tuple(map(tuple, row.word_spans))) for row in result_rows
    )
    assert word_spans == find_repeated_word_spans(unusual, 4)
