"""Compare approximate query results with exact values computed in plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from corpusfreq.operators.estimates import (
    SKETCH_DEPTH,
    SKETCH_WIDTH,
    build_count_min_sketch,
)
from corpusfreq.plans import estimates
from tests.helpers import at, count_corpus_words, raw_tokens, read_records, rows, words
from tests.made_up_tables import write_tables


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request):
    """Override the shared fixture with enough data for sketches to become approximate."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


def tokens_by_folder(data_dir):
    folders = {
        file["file_id"]: file["folder"]
        for file in read_records(data_dir, "corpus_files")
    }
    counts_by_folder = defaultdict(Counter)
    for line in read_records(data_dir, "corpus_lines"):
        for token in raw_tokens(line["text"]):
            counts_by_folder[folders.get(line["file_id"])][token] += 1
    return counts_by_folder


def about(expected):
    return pytest.approx(expected, rel=0.03, abs=1)


def test_vocabulary_size(spark, data_dir):
    groups = {
        (False, folder): counts for folder, counts in tokens_by_folder(data_dir).items()
    }
    if groups:
        groups[True, None] = count_corpus_words(data_dir, raw_tokens)
    actual = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_vocabulary_size(spark, data_dir))
    }
    assert actual == {
        key: (counts.total(), about(len(counts))) for key, counts in groups.items()
    }


def test_rolling_vocabulary(spark, data_dir):
    words_by_day = defaultdict(set)
    for line in read_records(data_dir, "corpus_lines"):
        for word in words(line["text"]) if line["written_at"] else ():
            words_by_day[line["written_at"].date()].add(word)

    def vocab_size(end_day, window_days):
        window = (
            words_by_day[day]
            for day in words_by_day
            if 0 <= (end_day - day).days < window_days
        )
        return about(len(set().union(*window)))

    expected = [
        (day, vocab_size(day, 1), vocab_size(day, 7), vocab_size(day, math.inf))
        for day in sorted(words_by_day)
    ]
    assert rows(estimates.approx_rolling_vocabulary(spark, data_dir)) == expected


def test_vocabulary_overlap(spark, data_dir):
    counts_by_folder = tokens_by_folder(data_dir)
    vocabs = {
        name: set(tokens)
        for name, tokens in counts_by_folder.items()
        if name is not None
    }
    assert rows(estimates.approx_vocabulary_overlap(spark, data_dir)) == [
        (
            a,
            b,
            pytest.approx(
                len(vocabs[a] & vocabs[b]) / len(vocabs[a] | vocabs[b]), abs=0.02
            ),
        )
        for a, b in combinations(sorted(vocabs), 2)
    ]


def test_overlap_of_vocabularies_exceeding_sketch_size(spark, tmp_path):
    spans = {1: range(200_000), 2: range(100_000, 300_000), 3: range(200_000)}
    tables = {
        "corpus_lines": [
            (n, 1, " ".join(map(str, span)), None, at()) for n, span in spans.items()
        ],
        "corpus_files": [(n, f"f{n}", "name", None) for n in spans],
    }
    actual = rows(
        estimates.approx_vocabulary_overlap(spark, write_tables(tmp_path, tables))
    )
    assert [jaccard for _, _, jaccard in actual] == pytest.approx(
        [1 / 3, 1, 1 / 3], abs=0.02
    )
    assert max(jaccard for _, _, jaccard in actual) <= 1


def test_heavy_hitters(spark, data_dir):
    counts = count_corpus_words(data_dir, raw_tokens)
    n = counts.total()
    expected = sorted((word, cnt, n) for word, cnt in counts.items() if cnt * 1000 >= n)
    assert rows(estimates.approx_heavy_hitters(spark, data_dir)) == expected


def test_word_lookup(spark, data_dir):
    counts = count_corpus_words(data_dir, words)
    actual = rows(estimates.approx_word_lookup(spark, data_dir))
    n = counts.total()
    vocabulary = sorted(row["word"] for row in read_records(data_dir, "vocabulary"))
    assert [word for word, _, _ in actual] == vocabulary
    assert all(
        estimate >= counts[word] and total == n for word, estimate, total in actual
    )
    error_bound = math.ceil(n / 10_000)
    outliers = [
        word for word, estimate, _ in actual if estimate - counts[word] > error_bound
    ]
    assert len(outliers) <= len(actual) / 100


def test_count_min_sketch_size_is_bounded(spark):
    words_df = spark.range(1_000_000).selectExpr("string(id) AS word")
    assert build_count_min_sketch(words_df).count() <= SKETCH_WIDTH * SKETCH_DEPTH


def test_quantiles(spark, data_dir):
    lines = read_records(data_dir, "corpus_lines")
    counts = count_corpus_words(data_dir, raw_tokens)
    measures = {
        "line_tokens": sorted(len(raw_tokens(line["text"])) for line in lines),
        "token_chars": sorted(map(len, counts.elements())),
        "word_cnt": sorted(counts.values()),
    }
    actual = rows(estimates.approx_count_quantiles(spark, data_dir))
    assert len(actual) == 6 * sum(map(bool, measures.values()))
    for measure, permille, value in actual:
        values = measures[measure]
        target_rank = len(values) * permille / 1000
        assert bisect_left(values, value) < target_rank <= bisect_right(values, value)


def test_sampled_counts_approximate_exact_counts(spark, medium_dir, configure):
    lines = [
        Counter(raw_tokens(row["text"]))
        for row in read_records(medium_dir, "corpus_lines")
    ]
    actual = rows(estimates.sampled_word_count(spark, medium_dir))
    (sampled_rows,) = {n for _, _, n in actual}
    assert abs(sampled_rows - len(lines) / 10) < 1.5 * math.sqrt(len(lines))
    estimated = {word: estimate for word, estimate, _ in actual}
    for word, cnt in count_corpus_words(medium_dir, raw_tokens).most_common(20):
        assert abs(estimated[word] - cnt) < 15 * math.sqrt(
            sum(line[word] ** 2 for line in lines)
        )
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    assert rows(estimates.sampled_word_count(spark, medium_dir)) == actual
    assert rows(estimates.sampled_word_count(spark, medium_dir, seed=1)) != actual


def test_duplicate_lines_are_sampled_independently(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"corpus_lines": [(1, 1, "same", None, at())] * 10_000}
    )
    [(_, estimate, sampled_rows)] = rows(estimates.sampled_word_count(spark, data_dir))
    assert estimate == 10 * sampled_rows == pytest.approx(10_000, rel=0.15)
