"""All names, numbers and addresses in this file are synthetic test data."""

import copy
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from corpusfreq.llm import pii, pii_features, queries
from corpusfreq.llm.pii_examples import generate_synthetic_examples
from corpusfreq.llm.semi_crf import SemiCrf
from corpusfreq.llm.spans import Span
from tests.helpers import sort_rows, read_records, rows
from tests.llm.brute_force import span_digest
from tests.llm.made_up import documents, with_clashing_columns

TEXT_FRAGMENTS = [
    *"@. -+(_é٣",
    "a",
    "b.c",
    "1",
    "0",
    "255.",
    "256.",
    "0007.",
    "4242 ",
    "42424242",
]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x1c\0.,!_-[7٣²ⓐⅷǅİßª中😀\u0301𐐨",
    " so",
    " é",
    " So",
    "at",
    " dot",
    " van",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join), max_size=4
)


def is_luhn_valid(digits):
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def expected_base_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger():
    return pii.PiiTagger(generate_synthetic_examples(pii.SYNTHETIC_ROWS))


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert sorted(span[:3] for span in pii_features.find_base_spans(text)) == sorted(
        expected_base_spans(text)
    )


def test_long_character_runs_take_linear_time(tagger):
    start = time.process_time()
    assert tagger(f"@ {'a' * 200_000} {'1' * 200_000}.2.3.4") == []
    assert time.process_time() - start < 10


def build_lattice(letters):
    ends = range(1, len(letters) + 1)
    return [
        [(start, [letters[start:end]]) for start in range(max(end - 2, 0), end)]
        for end in ends
    ]


def enumerate_segmentations(letters, start=0):
    if start == len(letters):
        yield []
    for size, label in [(1, 0), *product((1, 2), (1, 2))]:
        if start + size <= len(letters):
            yield from (
                [(start, start + size, label), *rest]
                for rest in enumerate_segmentations(letters, start + size)
            )


def test_decoding_finds_highest_scoring_segmentation():
    crf = SemiCrf(3).fit([(build_lattice("aabba"), [])])
    rng = np.random.default_rng(0)

    def score_segmentation(letters, segments):
        labels = [0, *(label for *_, label in segments)]
        emission_scores = (
            crf._weights[crf._numbers[letters[a:b]], label]
            for a, b, label in segments
            if label
        )
        return sum(emission_scores) + crf._transitions[labels[:-1], labels[1:]].sum()

    for letters in map("".join, product("ab", repeat=4)):
        crf._weights[0, 1:] = crf._weights[1, 0] = 0
        crf._weights[2:] = rng.normal(size=crf._weights[2:].shape)
        crf._transitions[:] = rng.normal(size=(3, 3))
        scores = {
            tuple(segment for segment in segments if segment[2]): score_segmentation(
                letters, segments
            )
            for segments in enumerate_segmentations(letters)
        }
        assert scores[tuple(crf.decode(build_lattice(letters)))] == pytest.approx(
            max(scores.values())
        )


def test_span_accuracy_on_held_out_sentences(tagger):
    examples = list(generate_synthetic_examples(700, seed=99))
    assert sum(
        list(tagger.tag(text)) == spans for text, spans in examples
    ) > 0.97 * len(examples)


def test_crf_detects_pii_missed_by_regexes(tagger):
    text = (
        "Write to Dr. Okafor or John Smith at 221 Baker Street, or call (415) 555-0132. I was born "
        "on 04/12/1985. In 2019 we sold 1,200 units of version 3.2.1 on 2020-03-04. Ask Big Blue "
        "River.\nMail joe [at] example [dot] com, or try +1 (269) 555-0196 4242424242424242 today."
    )
    assert [(span.kind, text[span.start : span.end]) for span in tagger(text)] == [
        ("person", "Okafor"),
        ("person", "John Smith"),
        ("address", "221 Baker Street"),
        ("phone", "(415) 555-0132"),
        ("birth_date", "04/12/1985"),
        ("email", "joe [at] example [dot] com"),
        ("phone", "+1 (269) 555-0196"),
        ("card", "4242424242424242"),
    ]
    assert expected_base_spans(text) == []


@pytest.mark.parametrize(
    "name",
    [
        "Aisha Okafor",
        "Wei Zhang",
        "Kevin Miller",
        "Иван Петров",
        "Siobhan O'Connor",
        "Ngozi Adeyemi-Clarke",
        "Ruud van Dijk",
        "Priya K. Raman",
    ],
)
def test_detects_names_without_title_or_context_cue(tagger, name):
    for template in (
        "{} signed it.",
        "We met {} there.",
        "Ask {}.",
        "{}, (415) 555-0132",
        "{}",
    ):
        text = template.format(name)
        assert [text[s.start : s.end] for s in tagger(text) if s.kind == "person"] == [
            name
        ], text


@pytest.mark.parametrize(
    "address",
    [
        "joe at example dot com",
        "joe dot doe AT example DOT org",
        f"{'j' * 50} at example dot com",
    ],
)
def test_detects_full_span_of_obfuscated_emails(tagger, address):
    text = f"Look at the dot, and then write to {address} today."
    assert [(s.kind, text[s.start : s.end]) for s in tagger(text)] == [
        ("email", address)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *".-\n]@7",
                *" Wei, Zhang, K, The, van, Dr, at, dot, so,com".split(","),
                " so" * 13,
            ]
        ),
        max_size=30,
    ).map("".join)
)
@example(text=f".{' so' * 13} dot{' so' * 13}")
def test_windowed_decoding_matches_full_text_decoding(tagger, text):
    tokens = pii_features.Tokens(text)

    def list_candidates(start, end):
        lattice = enumerate(tokens.candidates(start, end), start)
        return [
            (start + first, last, features)
            for last, candidates in lattice
            for first, features in candidates
        ]

    assert [
        candidate
        for window in tokens.windows()
        for candidate in list_candidates(*window)
    ] == list_candidates(0, len(tokens))
    expected_segments = tagger._field.decode(tokens.candidates(0, len(tokens)))
    assert [span[1:3] for span in tagger.tag(text)] == [
        tokens.bounds(a, b) for a, b, _ in expected_segments
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *".-\n@7",
                *" Wei, Zhang, ZHANG, John, K, van, Dr, at,-so,.com".split(","),
                " so" * 5,
            ]
        ),
        max_size=30,
    ).map("".join),
    st.sets(st.sampled_from(["wei", "zhang", "john", "so"])),
)
@example(text=f"Wei Zhang at so{'-so' * 12}.com", ordinary={"wei"})
def test_resolved_drafts_match_tagging_with_all_common_words(tagger, text, ordinary):
    preloaded_tagger = copy.copy(tagger)
    preloaded_tagger._forms, preloaded_tagger._decoded = (
        pii._TokenFormCache(ordinary),
        {},
    )
    (draft,) = tagger.drafts([text])
    assert tagger.settle(
        draft._replace(words=ordinary & set(draft.words))
    ) == preloaded_tagger(text)


def test_common_word_join_matches_in_memory_lookup(spark, as_if_large):
    texts = [text for text, _ in generate_synthetic_examples(300, seed=5)]
    texts += [*map(str.lower, texts[::2]), *texts[:20], "", None]
    docs_df = with_clashing_columns(documents(spark, list(enumerate(texts))))
    preloaded_tagger = pii.fit_tagger(
        pii.build_weakly_labeled_examples(docs_df),
        ordinary=pii.collect_common_words(docs_df),
    )
    joined_df = pii.find_pii(docs_df)
    in_memory_df = pii.find_pii(docs_df, preloaded_tagger)
    assert joined_df.dtypes == in_memory_df.dtypes
    assert (
        joined_df.orderBy("doc_id").collect()
        == in_memory_df.orderBy("doc_id").collect()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(EDGE_CASE_TEXTS)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    batch_tokens = pii_features.Tokens.of_all(texts)
    assert list(map(vars, batch_tokens)) == [
        vars(pii_features.Tokens(text)) for text in texts
    ]


def test_plain_words_skip_per_token_feature_extraction(tagger, monkeypatch):
    seen_tokens = []

    def form_of_spy(token, common_words):
        seen_tokens.append(token)
        return pii_features.form_of(token, common_words)

    monkeypatch.setattr(pii, "form_of", form_of_spy)
    text = " ".join(map("".join, product("bcdfghjk", repeat=4)))
    assert list(tagger.drafts([text])) == [([], [], [])] and seen_tokens == ["bbbb"]


@settings(deadline=None, database=None, max_examples=500)
@given(EDGE_CASE_TEXTS)
@example(texts=["so ", "at so [at so, é. é so dot", "é", " So é So"])
def test_word_casing_counts_match_reference_regexes(texts):
    lowercase_pattern = r"(?<!\S)[^\W\d_A-Z]+(?=[.,;:!?]?(?!\S))(?! \W?(?:at|dot)\b)"
    capitalized_pattern = r" (?<=[\w,] )([^\W\d_a-z][^\W\d_]+)"
    expected = {"n_lower": Counter(), "n_capital": Counter()}
    for text in texts:
        expected["n_lower"].update(
            set(filter(str.islower, re.findall(lowercase_pattern, text)))
        )
        expected["n_capital"].update(
            {w.lower() for w in re.findall(capitalized_pattern, text) if w.istitle()}
        )
    actual = pii._count_cases(pa.record_batch({"text": pa.array(texts, pa.string())}))
    for name, counts in expected.items():
        assert {
            w: n for w, n in zip(actual["word"].to_pylist(), actual[name]) if n
        } == counts


def test_learns_names_without_context_cues_from_custom_annotations():
    custom_tagger = pii.PiiTagger(
        [("sent by Okafor today", [Span("person", 8, 14, False)])] * 20
    )
    assert custom_tagger("made by Zhang alone") == [Span("person", 8, 13, False)]


def test_redacts_names_but_not_words_seen_in_lowercase(spark):
    expected_by_text = {
        "We have fresh apples.": "We have fresh apples.",
        "Fresh Apples": "Fresh Apples",
        "Aisha Okafor +1 (269) 555-0196": "<PERSON> <PHONE>",
        "Kevin Miller reads kevin dot miller at example dot com.": "<PERSON> reads <EMAIL>.",
    }
    redacted_df = pii.redact_pii(documents(spark, list(enumerate(expected_by_text))))
    assert rows(redacted_df.select("doc_id", "text")) == list(
        enumerate(expected_by_text.values())
    )


def test_trains_on_bounded_sample_and_tags_all_documents(spark):
    docs_df = documents(
        spark, [(n, f"write to user{n}@example.org") for n in range(2000)]
    )
    examples_df = pii.build_weakly_labeled_examples(docs_df, sample_documents=100)
    sampled_rows = rows(examples_df.select("text"))
    assert 60 < len(sampled_rows) < 140
    assert (
        rows(
            pii.build_weakly_labeled_examples(docs_df.repartition(3), 100).select(
                "text"
            )
        )
        == sampled_rows
    )
    redacted_df = pii.redact_pii(docs_df, pii.fit_tagger(examples_df))
    assert rows(redacted_df.select("text")) == [("write to <EMAIL>",)] * 2000


def test_common_words_are_counted_across_all_documents(spark):
    words = ["".join(letters) for letters in product("bcdfghjk", repeat=5)]
    texts = [
        *words,
        *(f"ask {word.title()}{end}" for word in words[:100] for end in ".!"),
        None,
    ]
    assert len(texts) > pii.SAMPLE_DOCUMENTS
    common_words = pii.collect_common_words(documents(spark, list(enumerate(texts))))
    assert common_words == ["ask", *words[100:]]


def test_handles_edge_case_rows(spark, unusual):
    docs = [(doc_id, text and f"{text} me@example.org") for doc_id, text in unusual]
    docs_df = with_clashing_columns(documents(spark, docs))
    redacted_df = pii.redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(doc_id, text and f"{text} <EMAIL>") for doc_id, text in unusual]
    assert rows(redacted_df.select("doc_id", "text", "n_chars")) == sort_rows(
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    )


def test_query_keeps_all_base_spans_and_does_not_flag_clean_documents(
    spark, medium_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_records(medium_dir, "documents")
    }
    actual = rows(queries.personal_data(spark, medium_dir))
    assert len(actual) == len(texts)
    for doc_id, *digest, spans in actual:
        *expected, base_spans = span_digest(
            expected_base_spans(texts[doc_id]), ["email", "ip", "card", "phone"]
        )
        assert digest == expected and set(filter(None, base_spans.split(","))) <= set(
            spans.split(",")
        )
        assert base_spans or not spans or re.search("[0-9]{4}", texts[doc_id])
