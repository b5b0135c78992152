import random
from collections import Counter

from corpusfreq.operators import compounds, phrases
from corpusfreq.plans import vocabulary
from tests.helpers import (
    count_corpus_words,
    make_counts_df,
    executed_plans,
    make_df,
    is_checkpointed,
    rank_counts,
    read_records,
    rows,
    count_column_shuffles,
    words,
)

LINES_SCHEMA = "file_id bigint, line_no bigint, text string"


def find_best_segmentation(word, dictionary, max_length):
    segmentations = {len(word): []}
    for start in reversed(range(len(word))):
        ends = [
            end
            for end in range(start + 1, start + max_length + 1)
            if end in segmentations
        ]
        candidates = [
            [word[start:end], *segmentations[end]]
            for end in ends
            if word[start:end] in dictionary
        ]
        if candidates:
            segmentations[start] = min(
                candidates,
                key=lambda parts: (len(parts), [-len(part) for part in parts]),
            )
    return segmentations.get(0, [word])


def test_split_compounds_matches_reference_implementation(spark, data_dir):
    dictionary = {entry["word"] for entry in read_records(data_dir, "vocabulary")}
    max_length = max(map(len, dictionary), default=0)
    totals = Counter()
    counts_from_splits = Counter()
    for word, cnt in count_corpus_words(data_dir, words).items():
        for part in find_best_segmentation(word, dictionary, max_length):
            totals[part] += cnt
            counts_from_splits[part] += cnt * (part != word)
    expected = [
        (word, cnt, counts_from_splits[word], rank)
        for rank, (word, cnt) in enumerate(rank_counts(totals), 1)
    ]
    assert rows(vocabulary.split_compounds(spark, data_dir)) == sorted(expected)


def test_split_compounds_prefers_fewer_parts_over_longer_prefix(spark):
    dictionary_df = make_df(
        spark,
        "word string",
        [(word,) for word in ["", *"a ab abc bcde cd d e 𝔘".split()]],
    )
    counts_df = make_counts_df(
        spark, {"abcde": 1, "abcd": 10, "abx": 100, "ab": 1000, "𝔘" * 3000: 1}
    )
    assert rows(compounds.split_compounds(counts_df, dictionary_df).drop("rnk")) == [
        ("a", 1, 1),
        ("ab", 1000, 0),
        ("abc", 10, 10),
        ("abx", 100, 0),
        ("bcde", 1, 1),
        ("d", 10, 10),
        ("𝔘", 3000, 3000),
    ]


def test_concordance_context_spans_short_lines_and_blocks(spark, as_if_large):
    tokens = [f"t{n}" for n in range(400)]
    lines_df = make_df(
        spark, LINES_SCHEMA, [(1, 2 * n, token) for n, token in enumerate(tokens)]
    )
    actual = rows(
        phrases.concordance(lines_df).select("line_no", "left_text", "right_text")
    )
    assert actual == [
        (2 * n, " ".join(tokens[max(n - 5, 0) : n]), " ".join(tokens[n + 1 : n + 6]))
        for n in range(400)
    ]


def test_ngram_counts_shuffles_text_once_without_checkpointing_it(spark):
    lines_df = make_df(
        spark,
        LINES_SCHEMA,
        [(1, 1, "a b a"), (1, 1, "a b a"), (1, 2, "b"), (1, 4, "a b")],
    )
    with executed_plans(spark) as plans:
        actual = rows(phrases.ngram_counts(lines_df).drop("rnk"))
    assert actual == [(2, "a b", 3), (2, "b a", 2), (3, "a b a", 2), (3, "b a b", 2)]
    assert count_column_shuffles("text", plans) == 1 and not is_checkpointed(
        "text", plans
    )


def test_concordance_numbers_occurrences_without_shuffling_or_checkpointing_left_context(
    spark, as_if_large
):
    tokens = random.Random(1).choices(["a", "A.", "b", "--"], [20, 5, 2, 1], k=3000)
    data = [(1, n // 10, " ".join(tokens[n : n + 10])) for n in range(0, 3000, 10)]
    with executed_plans(spark) as plans:
        concordance_df = phrases.concordance(make_df(spark, LINES_SCHEMA, data))
        actual = rows(
            concordance_df.select(
                "word", "right_text", "line_no", "token_no", "left_text", "seq"
            )
        )
    sort_keys = sorted(
        (word, " ".join(tokens[n + 1 : n + 6]), n)
        for n in range(3000)
        for word in words(tokens[n])
    )
    occurrence_counts, expected = Counter(), []
    for word, right_text, n in sort_keys:
        occurrence_counts[word] += 1
        left_text = " ".join(tokens[max(n - 5, 0) : n])
        expected.append(
            (word, right_text, n // 10, n % 10 + 1, left_text, occurrence_counts[word])
        )
    assert actual == expected
    assert count_column_shuffles("left_text", plans) == 0 and not is_checkpointed(
        "left_text", plans
    )
