"""Test spelling, phrase and similarity operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from corpusfreq.operators.centrality import word_graph_rank
from corpusfreq.operators.phrases import ngram_counts
from corpusfreq.operators.similarity import folder_similarity
from corpusfreq.operators.spelling import fold_misspellings
from corpusfreq.plans import vocabulary
from tests.helpers import (
    count_corpus_words,
    make_counts_df,
    make_df,
    rank_counts,
    rows,
    stage_tasks,
    words,
)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def merge_variants_brute_force(counts):
    eligible = [word for word, _ in rank_counts(counts) if 5 <= len(word) <= 30]
    parents = {}
    for word in eligible:
        best_match = next(
            (other for other in eligible if is_one_edit_apart(word, other)), None
        )
        if best_match and counts[best_match] >= 3 * counts[word]:
            parents[word] = best_match
    roots, totals = {}, Counter()
    for word, cnt in counts.items():
        root, hops = word, 0
        while root in parents:
            root, hops = parents[root], hops + 1
        roots[word] = root, hops
        totals[root] += cnt
    return sorted(
        (w, counts[w], root, hops, totals[root]) for w, (root, hops) in roots.items()
    )


def test_misspellings_are_merged_transitively(spark, as_if_large):
    rng = random.Random(2)
    spellings = ("".join(rng.choices("ab𝒜", k=rng.randint(4, 7))) for _ in range(700))
    counts = {word: 3 ** rng.randrange(6) for word in spellings}
    counts |= {"z" * 29: 1, "z" * 30: 3, "z" * 31: 900}
    expected = merge_variants_brute_force(counts)
    assert max(hops for *_, hops, _ in expected) >= 3
    assert rows(fold_misspellings(make_counts_df(spark, counts))) == expected


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_corpus_misspellings_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = merge_variants_brute_force(count_corpus_words(data_dir, words))
    assert rows(vocabulary.fold_misspellings(spark, data_dir)) == expected


def test_ngrams_span_short_lines_in_large_file(spark, as_if_large):
    rng = random.Random(4)
    line_nos = [*range(-50, 9000), *range(10**6, 10**9, 10**6)]
    lines = [(1, n, " ".join(rng.choices("ab-", k=rng.randrange(3)))) for n in line_nos]
    lines += [(2, 1, "a"), (2, 2, "b a")]
    expected = Counter()
    for file_id in (1, 2):
        tokens = [
            word for fid, _, text in lines if fid == file_id for word in words(text)
        ]
        for n in (1, 4):
            expected.update(
                (n, " ".join(tokens[i : i + n])) for i in range(len(tokens) - n + 1)
            )
    df = make_df(spark, "file_id bigint, line_no bigint, text string", lines)
    actual = rows(ngram_counts(df, sizes=(1, 4), min_count=1))
    assert {(n, phrase): cnt for n, phrase, cnt, _ in actual} == expected


def test_star_graph_scores_match_reference_pagerank(spark):
    star_edges = [("hub", f"w{n}", 2) for n in range(500)]
    edges_df = make_df(spark, "word_a string, word_b string, cnt bigint", star_edges)
    hub_score = leaf_score = 1.0
    for _ in range(7):
        hub_score, leaf_score = (
            0.15 + 0.85 * 500 * leaf_score,
            0.15 + 0.85 * hub_score / 500,
        )
    actual = rows(word_graph_rank(edges_df, iterations=7))
    assert actual[0] == ("hub", 1000, pytest.approx(hub_score))
    assert [score for _, _, score in actual[1:]] == pytest.approx([leaf_score] * 500)


def test_aggregated_scores_are_not_reshuffled(spark, as_if_large):
    data = [("hub", f"leaf{n}", 1) for n in range(200)]
    edges_df = make_df(spark, "word_a string, word_b string, cnt bigint", data)

    def count_stages(iterations):
        with stage_tasks(spark) as task_counts:
            actual = rows(word_graph_rank(edges_df, iterations))
        assert len(actual) == 201 and sum(
            score for *_, score in actual
        ) == pytest.approx(201)
        return sum(map(bool, task_counts))

    assert count_stages(4) - count_stages(1) == 3


def test_blockwise_folder_similarity_matches_brute_force(spark):
    rng = random.Random(6)
    folders = {f"f{n}": Counter(rng.choices("abcdefghijklmnop", k=4)) for n in range(7)}
    data = [
        (folder, *pair) for folder, counts in folders.items() for pair in counts.items()
    ]
    df = make_df(spark, "folder string, word string, cnt bigint", data)
    similarity_df = folder_similarity(df, matrix_cells=21)
    expected = []
    for (name_a, a), (name_b, b) in combinations(folders.items(), 2):
        dot = sum(a[word] * b[word] for word in a)
        cosine = dot / math.hypot(*a.values()) / math.hypot(*b.values())
        n_shared = len(a & b)
        expected.append(
            (name_a, name_b, n_shared, n_shared / len(a | b), pytest.approx(cosine))
        )
    assert rows(similarity_df) == expected
