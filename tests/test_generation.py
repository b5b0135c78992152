import math
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from corpusfreq import Tokenizer, count_files
from corpusfreq.jobs import generation
from corpusfreq.operators import synthesis
from corpusfreq.plans import generation as queries
from corpusfreq.sources.tables import SCHEMAS, load_table
from tests.helpers import (
    make_counts_df,
    make_df,
    rank_counts,
    format_ranked_counts,
    read_records,
    rows,
    read_output_text,
)


def expected_growth(counts, min_total, factor=1.2):
    steps = 0
    while (
        sum(counts) < min_total
        and (scaled := [int(n * factor) for n in counts]) != counts
    ):
        counts, steps = scaled, steps + 1
    return counts, steps


def test_standard_stems_generate_unique_words():
    stems = synthesis.STANDARD_STEMS
    assert len(set(stems)) ** 4 == 707_281
    assert not any(a != b and a.startswith(b) for a in stems for b in stems)


@pytest.mark.parametrize(
    ("stems", "expected"),
    [
        (["a", "b"], "aa ab ba bb"),
        (["a", "aa"], "aa aaa aaaa"),
        ([None, "", "a\n"], ""),
    ],
)
def test_gen_vocabulary_with_two_stems_per_word(spark, stems, expected):
    recipe_df = make_df(spark, "stems array<string>", [(stems,)])
    words_df = synthesis.gen_vocabulary(recipe_df, stems_per_word=2)
    assert [word for (word,) in rows(words_df)] == expected.split()


def test_frequencies_are_uniform_and_deterministic_per_seed(spark, medium_dir):
    frequencies = rows(queries.gen_frequencies(spark, medium_dir))
    vocabulary = {row["word"] for row in read_records(medium_dir, "shard_counts")} - {
        None
    }
    assert [word for word, _ in frequencies] == sorted(vocabulary)
    histogram = Counter(cnt for _, cnt in frequencies)
    mean = len(frequencies) / 21
    assert set(histogram) == set(range(21))
    assert all(abs(n - mean) < 5 * math.sqrt(mean) for n in histogram.values())
    reordered_df = make_df(
        spark, "word string", [(word,) for word, _ in reversed(frequencies)]
    )
    assert rows(synthesis.gen_frequencies(reordered_df)) == frequencies
    assert rows(synthesis.gen_frequencies(reordered_df, seed=1)) != frequencies


@pytest.mark.parametrize(
    ("counts", "min_total", "factor"),
    [
        ([0, 4, 5, 10], 19, 1.2),
        ([0, 4, 5, 10], 30, 1.2),
        ([1, 4], 6, 1.2),
        ([5], 10**15, 1.2),
        ([1, 1, 3], 1000, 2),
        ([99, 100], 500, 1.01),
    ],
)
def test_scale_to_total_matches_reference_implementation(
    spark, counts, min_total, factor
):
    counts_df = make_counts_df(spark, {str(n): cnt for n, cnt in enumerate(counts)})
    expected_counts, steps = expected_growth(counts, min_total, factor)
    assert rows(
        synthesis.scale_to_total(counts_df, min_total=min_total, factor=factor)
    ) == [
        (str(n), cnt, steps, sum(expected_counts) >= min_total)
        for n, cnt in enumerate(expected_counts)
    ]


def test_reports_groups_that_cannot_reach_min_total(spark):
    data = [(1, "a", 4), (1, "b", 3), (2, "a", 5)]
    scaled_df = synthesis.scale_to_total(
        make_df(spark, "g int, word string, cnt bigint", data), ["g"]
    )
    assert rows(synthesis.find_groups_below_total(scaled_df, ["g"])) == [(1, 7)]


def test_shuffle_tokens_yields_permutation_for_each_group_size(spark, as_if_large):
    data = [
        (n, word, cnt) for n in range(1, 60) for word, cnt in [("a", 1), ("b", n - 1)]
    ]
    shuffled_df = synthesis.shuffle_tokens(
        make_df(spark, "n int, word string, cnt bigint", data), ["n"]
    )
    assert rows(shuffled_df.select("n", "pos")) == [
        (n, pos) for n in range(1, 60) for pos in range(n)
    ]


def test_shuffle_tokens_is_uniform_and_independent_of_partitioning(
    spark, odd_dir, configure
):
    shuffled = rows(queries.shuffle_tokens(spark, odd_dir))
    positions = [pos for _, _, pos in shuffled]
    n = len(shuffled)
    assert sorted(positions) == list(range(n))
    assert abs(np.corrcoef(positions, range(n))[0, 1]) < 5 / math.sqrt(n)
    decile_counts = Counter(
        pos * 10 // n for word, _, pos in shuffled if word == "many"
    )
    assert all(abs(decile_counts[decile] - 1000) < 100 for decile in range(10))
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 5)
    assert rows(queries.shuffle_tokens(spark, odd_dir)) == shuffled
    assert rows(queries.shuffle_tokens(spark, odd_dir, seed=1)) != shuffled


def test_pack_lines_puts_one_token_on_first_line(spark):
    tokens_df = make_df(
        spark, "pos bigint, word string", reversed(list(enumerate("abcdef")))
    )
    lines = rows(synthesis.pack_lines(tokens_df, width=2))
    assert lines == [(0, 1, "a "), (1, 2, "b c "), (2, 2, "d e "), (3, 1, "f ")]


def test_generated_corpus_matches_expected_counts_for_all_tokenizers(
    spark, tmp_path, as_if_large
):
    stems = ["ab", "c", "de"]
    generation.generate_corpus(
        spark, str(tmp_path), stems, min_total=5000, line_width=70
    )
    lines = read_output_text(tmp_path / "corpus").splitlines()
    widths = [len(line.split()) for line in lines]
    assert sum(widths) >= 5000
    assert widths[0] == 1 and set(widths[1:-1]) == {70} and 0 < widths[-1] <= 70
    assert all(line == " ".join(line.split()) + " " for line in lines)
    for tokenizer in Tokenizer:
        count_files(spark, str(tmp_path / "corpus"), str(tmp_path / "found"), tokenizer)
        assert read_output_text(tmp_path / "found") == read_output_text(
            tmp_path / "answer"
        )


@pytest.mark.parametrize("settings", [{"line_width": 1}, {"stems": [""]}])
def test_generate_corpus_rejects_invalid_settings(spark, tmp_path, settings):
    with pytest.raises(ValueError):
        generation.generate_corpus(spark, str(tmp_path), **settings)
    assert not list(tmp_path.iterdir())


def test_generates_corpus_and_expected_counts_per_recipe(
    spark, odd_dir, tmp_path, as_if_large
):
    result = generation.generate_corpora(
        load_table(spark, odd_dir, "recipes"), str(tmp_path)
    )
    assert rows(result.problems) == [
        (3, generation.MIN_TOTAL_UNREACHABLE),
        (4, generation.LINE_WIDTH_TOO_SMALL),
    ]
    plans = defaultdict(list)
    for recipe_id, *rest in rows(
        generation.recount_corpora(result.plan, str(tmp_path))
    ):
        plans[recipe_id].append(rest)
    assert {recipe_id: len(plan) for recipe_id, plan in plans.items()} == {
        1: 16,
        2: 5,
        -5: 16,
    }
    recipes = {
        recipe["recipe_id"]: recipe for recipe in read_records(odd_dir, "recipes")
    }
    for recipe_id, plan in plans.items():
        words, initial_counts, counts, ranks, recounted = map(list, zip(*plan))
        assert (
            counts
            == expected_growth(initial_counts, recipes[recipe_id]["min_total"])[0]
            == recounted
        )
        nonzero_counts = {word: cnt for word, cnt in zip(words, counts) if cnt}
        rank_by_word = {
            word: rank for rank, (word, _) in enumerate(rank_counts(nonzero_counts), 1)
        }
        assert ranks == [rank_by_word.get(word) for word in words]
    text = read_output_text(tmp_path / "corpus" / "recipe_id=1")
    assert read_output_text(
        tmp_path / "answer" / "recipe_id=1"
    ) == format_ranked_counts(Counter(text.split()))
    assert [len(line.split()) for line in text.splitlines()][:3] == [1, 7, 7]


def test_recount_of_generated_corpora_matches_planned_counts(spark, data_dir):
    actual = rows(queries.generate_corpus(spark, data_dir).select("cnt", "recounted"))
    assert bool(actual) == bool(read_records(data_dir, "recipes"))
    assert all(cnt == recounted for cnt, recounted in actual)


def test_interrupted_generation_leaves_no_stale_corpus(spark, tmp_path):
    generation.generate_corpus(spark, str(tmp_path), ["old", "er"], min_total=0)
    assert generation.is_generated(spark, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "problems")).isEmpty()
    with patch.object(synthesis, "compose_corpus", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            generation.generate_corpus(spark, str(tmp_path), ["new", "er"], min_total=0)
    assert (
        "new" in read_output_text(tmp_path / "answer")
        and read_output_text(tmp_path / "corpus") == ""
    )
    assert not generation.is_generated(spark, str(tmp_path))
    assert not (tmp_path / "corpus" / "_SUCCESS").exists()


def test_writes_expected_counts_partitioned_by_plan(spark, tmp_path):
    data = [
        (1, "b", 2),
        (1, "a", 1),
        (1, "a", 1),
        (1, "c", 3),
        (1, "none", 0),
        (2, "x y", 1),
    ]
    generation.write_expected_counts(
        make_df(spark, SCHEMAS["plan_counts"], data), str(tmp_path)
    )
    assert read_output_text(tmp_path / "plan_id=1") == "c\t3\na\t2\nb\t2\n"
    assert read_output_text(tmp_path / "plan_id=2") == "x y\t1\n"


def test_verify_round_trip_reports_result_per_tokenizer(spark, tmp_path):
    plans_df = make_df(
        spark, SCHEMAS["plan_counts"], [(1, "a", 100_002), (2, "Big", 1)]
    )
    result = generation.verify_round_trip(plans_df, str(tmp_path))
    assert result.passed == {"whitespace": True, "space": True, "normalized": False}
    assert [len(line.split()) for line in read_output_text(tmp_path).splitlines()] == [
        1,
        100_000,
        2,
    ]
