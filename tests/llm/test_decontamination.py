import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusfreq.llm import decontamination, queries
from corpusfreq.llm.tables import SCHEMAS
from tests.helpers import make_df, sort_rows, read_records, rows
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    generate_sentence,
    sample_words,
    with_clashing_columns,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def benchmark(spark, items):
    return make_df(spark, SCHEMAS["benchmark"], items)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_implementation(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            candidates = (
                scores[i, j] + (2 if a == b else -1),
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
            scores[i + 1, j + 1] = max(0, *candidates)
    assert (
        decontamination.smith_waterman(np.array(item), np.array(passage))
        == scores.max()
    )


def test_flags_edited_copies_but_not_clean_documents(spark, as_if_large):
    rng = random.Random(1)
    items = [sample_words(rng, rng.randint(20, 50)) for _ in range(30)]
    perturbations = [
        " ".join,
        lambda words: ",\n".join(words).title(),
        lambda words: " ".join(apply_random_edits(rng, words, len(words) // 6)),
        lambda words: " ".join(
            "other" if n % 5 == 4 else word for n, word in enumerate(words)
        ),
        lambda words: " ".join(words[3:18]),
    ]
    contaminated = [
        (
            5 * item_index + variant,
            f"{generate_sentence(rng, 200 * variant)} {perturb(item)} {generate_sentence(rng, 30)}",
        )
        for item_index, item in enumerate(items)
        for variant, perturb in enumerate(perturbations)
    ]
    clean = [(-n, generate_sentence(rng, 300)) for n in range(1, 200)]
    for item_index, item in enumerate(items):
        clean.append((-200 - item_index, " ".join(item[:6] + sample_words(rng, 50))))
        clean.append((-300 - item_index, " ".join(rng.sample(item, len(item)))))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    actual = rows(
        decontamination.find_contamination(
            documents(spark, contaminated + clean), benchmark_df
        )
    )
    assert [
        (doc_id, item_id)
        for doc_id, is_contaminated, *_, item_id in actual
        if is_contaminated
    ] == [(doc_id, doc_id // 5) for doc_id, _ in contaminated]
    assert {row[1:] for row in actual if row[0] < 0} == {(False, 0, 0.0, None)}
    assert {row[3] for row in actual if row[0] >= 0 and row[0] % 5 == 0} == {1.0}


def test_drops_frequently_leaked_item_but_ignores_shared_template(spark):
    rng = random.Random(2)
    template = generate_sentence(rng, 16)
    items = [(n, f"{template} {generate_sentence(rng, 30)}") for n in range(60)]
    docs = [
        (n, f"{generate_sentence(rng, 5)} {items[0][1] if n % 2 else template}")
        for n in range(200)
    ]
    clean_df = decontamination.drop_contaminated(
        documents(spark, docs), benchmark(spark, items)
    )
    assert rows(clean_df.select("doc_id")) == [(n,) for n in range(0, 200, 2)]


def test_full_benchmark_dump_is_aligned_in_short_windows(spark, monkeypatch):
    rng = random.Random(3)
    original_align = decontamination._align
    items = [(n, generate_sentence(rng, 20)) for n in range(400)]

    def align_with_length_check(item_words, words):
        assert all(len(passage) <= 180 for passage in words)
        return original_align(item_words, words)

    monkeypatch.setattr(decontamination, "_align", align_with_length_check)
    dump_df = documents(spark, [(1, " ".join(text for _, text in items))])
    aligned_df = decontamination.align_items(dump_df, benchmark(spark, items))
    assert rows(aligned_df.select("item_id", "similarity")) == [
        (n, 1.0) for n, _ in items
    ]


def test_padded_copy_is_fully_aligned_from_seed_at_either_end(spark):
    item = [f"w{n}" for n in range(60)]
    padded = [f"{word} and" + " so" * (n % 2) for n, word in enumerate(item)]
    texts = [" ".join(item[:3] + padded[3:]), " ".join(padded[:-3] + item[-3:])]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, [(1, " ".join(item))])
    assert rows(
        decontamination.align_items(docs_df, benchmark_df).select(
            "doc_id", "similarity"
        )
    ) == [
        (
            n,
            decontamination.smith_waterman(np.array(item), np.array(text.split()))
            / 120,
        )
        for n, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark, unusual):
    leaked_texts = [text for doc_id, text in unusual if doc_id == 2**62]
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        *((item_id, text) for text in leaked_texts for item_id in (9, 9, 4)),
    ]
    docs_df, benchmark_df = map(
        with_clashing_columns, (documents(spark, unusual), benchmark(spark, items))
    )
    assert rows(decontamination.find_contamination(docs_df, benchmark_df)) == sort_rows(
        (
            (doc_id, True, 2, 1.0, 4)
            if text in leaked_texts
            else (doc_id, False, 0, 0.0, None)
        )
        for doc_id, text in unusual
    )


def test_empty_benchmark_drops_nothing(spark):
    docs_df = documents(spark, [(1, "some words in a row")])
    assert rows(
        decontamination.drop_contaminated(docs_df, benchmark(spark, []))
    ) == rows(docs_df)


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark, medium_dir):
    items = [item["text"] for item in read_records(medium_dir, "benchmark")]
    docs = read_records(medium_dir, "documents")
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        row[0] for row in rows(queries.benchmark_leaks(spark, medium_dir)) if row[1]
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) < 0.005 * len(docs)
    )
