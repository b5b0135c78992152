import random
from collections import Counter

from pyspark.sql.functions import length

from corpusfreq.llm import quality, queries
from tests.helpers import get_executed_plan, read_records, rows
from tests.llm.brute_force import WORD
from tests.llm.made_up import documents, generate_sentence, with_clashing_columns

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def assert_metrics_match(df, docs):
    actual = rows(quality.clean_documents(df).select("doc_id", *METRIC_COLUMNS))
    assert Counter(actual) == Counter(expected_metrics(*doc) for doc in docs)


def test_computes_metrics_for_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "é| ", "\n", "\r\n", "\x0b"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(90)))) for n in range(300)
    ]
    assert_metrics_match(documents(spark, docs), docs)


def test_handles_edge_case_rows(spark, unusual):
    docs_df = with_clashing_columns(documents(spark, unusual))
    assert_metrics_match(docs_df, unusual)
    cleaned_df = quality.clean_documents(docs_df)
    assert cleaned_df.filter(
        "kept AND base_failed OR kept IS NULL OR `a.b` != lines"
    ).isEmpty()


def test_removes_failing_lines_without_dropping_document(spark):
    rng = random.Random(2)
    first = generate_sentence(rng, 40)
    second = f"Was it 5% or $3? {generate_sentence(rng, 40)}"
    low_quality_lines = [
        "Home | About us | Contact",
        "© 2024. All Rights Reserved.",
        "click here",
        "WIN!!! $$$ ###",
    ]
    text = "\n".join(
        [low_quality_lines[0], first, "", *low_quality_lines[1:], second, first]
    )
    (row,) = quality.clean_documents(documents(spark, [(1, text)])).collect()
    assert row.clean_text == f"{first}\n{second}"
    assert row.failed_lines.asDict() == {
        "navigation": 1,
        "boilerplate": 1,
        "punctuation": 2,
    }
    assert row.lost_share == 1 - len(first + second) / len(text.replace("\n", ""))


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    valid_line = generate_sentence(random.Random(3), 30)
    docs_df = documents(
        spark,
        [
            (extra, f"{valid_line}\n{'x' * (len(valid_line) + extra)}")
            for extra in (0, 1)
        ],
    )
    cleaned_df = quality.clean_documents(docs_df)
    assert rows(cleaned_df.select("doc_id", "base_failed", "kept")) == [
        (0, False, True),
        (1, False, False),
    ]
    lenient_df = quality.clean_documents(
        docs_df, {"short": lambda line: length(line) < 3}
    )
    assert rows(lenient_df.select("kept")) == [(True,), (True,)]
    assert "Exchange" not in get_executed_plan(cleaned_df)


def test_query_matches_expected_metrics_and_quality_labels(spark, medium_dir):
    actual = rows(queries.line_quality(spark, medium_dir))
    docs = read_records(medium_dir, "documents")
    assert [row[:7] for row in actual] == sorted(
        expected_metrics(doc["doc_id"], doc["text"]) for doc in docs
    )
    predictions = {row[0]: row[7] for row in actual if row[1] >= quality.MIN_WORDS}
    labels = [
        label
        for label in read_records(medium_dir, "labels")
        if label["doc_id"] in predictions
    ]
    assert sum(
        predictions[label["doc_id"]] == label["quality"] for label in labels
    ) > 0.98 * len(labels)
