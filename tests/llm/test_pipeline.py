"""Pipeline tests on a synthetic corpus that exercises every stage."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpusfreq.llm import pii
from corpusfreq.llm.tables import SCHEMAS
from tests.helpers import arrow_table, sort_rows, rows
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_sentence,
    with_clashing_columns,
)


def write_tables(data_dir, docs, labels, benchmark):
    tables = {"documents": docs, "labels": labels, "benchmark": benchmark}
    for name, data in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], data), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_applies_each_stage_and_resumes_interrupted_run(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    benchmark_text = generate_sentence(rng, 30)
    clean = [(n, generate_sentence(rng, 80)) for n in range(100, 400)]
    toxic = [
        (n, f"{generate_sentence(rng, 40)} grrr {generate_sentence(rng, 40)}")
        for n in range(400, 480)
    ]
    duplicates = [(500, clean[0][1]), (501, f"{clean[1][1]} more")]
    contaminated = [(600, f"{generate_sentence(rng, 50)} {benchmark_text}")]
    pii_docs = [(700, "Write to someone@example.org today.")]
    edge_cases = make_edge_case_documents()
    labels = [(doc_id, 1, int(doc_id >= 400)) for doc_id, _ in clean + toxic[:60]]
    data_dir = write_tables(
        tmp_path,
        clean + toxic + duplicates + contaminated + pii_docs + edge_cases,
        labels,
        [(1, benchmark_text)],
    )
    output_dir = str(tmp_path / "out")
    packed_rows = rows(corpus_pipeline.run(spark, data_dir, output_dir))

    def read_stage_output(stage):
        return rows(
            spark.read.parquet(f"{output_dir}/{stage}").select("doc_id", "text")
        )

    distinct_edge_cases = [
        doc for index, doc in enumerate(edge_cases) if index not in (4, 6, 8)
    ]
    assert read_stage_output("toxicity") == sort_rows(
        clean + duplicates + contaminated + pii_docs + edge_cases
    )
    assert read_stage_output("near_duplicates") == sort_rows(
        clean + contaminated + pii_docs + distinct_edge_cases
    )
    assert read_stage_output("decontamination") == sort_rows(
        clean + pii_docs + distinct_edge_cases
    )
    assert read_stage_output("pii") == sort_rows(
        [*clean, (700, "Write to <EMAIL> today."), *distinct_edge_cases]
    )
    assert [row[0] for row in packed_rows if row[1] == 0] == [
        doc_id for doc_id, _ in read_stage_output("pii")
    ]

    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES[:-1]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*completed_stages, corpus_pipeline.STAGES[-1]]
    )
    (tmp_path / "out" / "packing" / "_SUCCESS").unlink()
    assert rows(corpus_pipeline.run(spark, data_dir, output_dir)) == packed_rows


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(tmp_path, [], [], []))) == []


@pytest.mark.parametrize(
    "name", ["toxicity", "near_duplicates", "decontamination", "pii"]
)
def test_stage_preserves_input_schema(spark, small_dir, name):
    docs_df = with_clashing_columns(
        documents(spark, [(None, None), (-1, "A harmless line.")])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir)
    assert result_df.dtypes == docs_df.dtypes and rows(result_df) == rows(docs_df)


def test_redaction_uses_common_words_from_all_documents(spark, tmp_path):
    bigrams = [f"fresh{letter} apple{letter}" for letter in "abcdefghijklmnopqrst"]
    texts = [*(f"We have {bigram}." for bigram in bigrams), *map(str.title, bigrams)]
    docs = list(enumerate(texts + ["nothing here"] * pii.SAMPLE_DOCUMENTS))
    redacted_df = corpus_pipeline.mask_personal_data(
        spark, documents(spark, docs), str(tmp_path)
    )
    assert rows(redacted_df.select("doc_id", "text")) == docs


def test_redaction_preserves_rarest_words_in_large_vocabulary(spark, tmp_path):
    frequent_words = ["".join(letters) for letters in product("bcdfghjk", repeat=6)]
    filler = [" ".join(frequent_words[start::64]) for start in range(64)]
    texts = ["We have fresh apples.", "Fresh Apples", "Aisha Okafor", *filler, *filler]
    docs_df = documents(spark, list(enumerate(texts)))
    redacted_df = corpus_pipeline.mask_personal_data(spark, docs_df, str(tmp_path))
    texts[2] = "<PERSON>"
    assert rows(redacted_df.select("doc_id", "text")) == list(enumerate(texts))
