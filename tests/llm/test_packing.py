import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpusfreq.llm import packing, queries
from corpusfreq.llm.token_ids import TokenEncoder
from tests.helpers import read_records, rows
from tests.llm.made_up import documents, generate_sentence, with_clashing_columns

TEXT_FRAGMENTS = [
    *" \n\t'sa1é.<\u00a0\u3000\u2003\x85\x1f漢😀",
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(read_tokenizer_definition("byte_bpe_50k.json"))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(tokenizer, docs, capacity):
    for doc_id, text in docs:
        token_ids = [*encode_text(tokenizer, text), 2]
        start = 0
        piece_index = 0
        while start < len(token_ids):
            length = (len(token_ids) - start) % capacity or capacity
            crc = zlib.crc32(
                struct.pack(f"<{length}I", *token_ids[start : start + length])
            )
            yield doc_id, piece_index, start, length, crc
            start = start + length
            piece_index = piece_index + 1


def check_packing_and_get_ratio(packed_rows, tokenizer, docs, capacity=1024):
    """Validate the packed rows and return the ratio of the sequence count to its lower bound."""
    assert Counter(row[:5] for row in packed_rows) == Counter(
        expected_pieces(tokenizer, docs, capacity)
    )
    sequences = defaultdict(list)
    for *_, length, _, sequence_id, offset in packed_rows:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences) / max(-(-sum(row[3] for row in packed_rows) // capacity), 1)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_deduplicated_word_encoding_matches_reference_tokenizer(
    tokenizer, encoder, texts
):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in actual] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    text = "Some  Text, twice some text"
    (actual,) = TokenEncoder(definition).encode(pa.array([text]))
    assert actual.tolist() == encode_text(Tokenizer.from_str(definition), text)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def compute_sum_of_squares(gaps, target_bin, length):
        remaining_gaps = (
            gap - length * (bin_id == target_bin) for bin_id, gap in gaps.items()
        )
        return sum(n * n for gap, n in Counter(remaining_gaps).items() if gap)

    gaps = {}
    for item_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *packing.pack_by_sum_of_squares(lengths, 12))
    ):
        costs = [
            compute_sum_of_squares(gaps, candidate, length)
            for candidate in gaps
            if gaps[candidate] >= length
        ]
        assert (
            compute_sum_of_squares(gaps, bin_id, length) == min(costs)
            if costs
            else bin_id == item_index
        )
        assert offset == 12 - gaps.setdefault(bin_id, 12)
        gaps[bin_id] -= length


def test_sharded_packing_is_efficient_and_independent_of_partitioning(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 400)
    rng = random.Random(1)
    docs = [
        (n, generate_sentence(rng, rng.choice([3, 10, rng.randrange(60)])))
        for n in range(1500)
    ]
    packed_rows = rows(packing.pack_documents(documents(spark, docs), capacity=64))
    assert check_packing_and_get_ratio(packed_rows, tokenizer, docs, 64) < 1.02
    assert (
        rows(packing.pack_documents(documents(spark, docs).repartition(5), capacity=64))
        == packed_rows
    )


def test_splits_only_documents_exceeding_capacity(spark):
    docs_df = documents(spark, [(n, " a" * (n - 1)) for n in (7, 8, 9, 16)])
    pieces = rows(
        packing.tokenize_and_split(docs_df, capacity=8).select(
            "doc_id", "start", "length"
        )
    )
    assert pieces == [
        (7, 0, 7),
        (8, 0, 8),
        (9, 0, 1),
        (9, 1, 8),
        (16, 0, 8),
        (16, 8, 8),
    ]
    with pytest.raises(ValueError):
        packing.pack_pieces(packing.tokenize_and_split(docs_df, capacity=8), capacity=7)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = documents(
        spark, [(1, "a b c d e f g h i j"), (None, "twice"), (None, "twice"), (2, None)]
    )
    pieces_df = packing.tokenize_and_split(docs_df, capacity=8, with_ids=True)
    packed_df = packing.pack_pieces(pieces_df, 8)
    sequences = dict(rows(packing.assemble_sequences(packed_df, pieces_df)))
    assert sum(map(len, sequences.values())) == sum(
        row.length for row in packed_df.collect()
    )
    for row in packed_df.collect():
        token_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(struct.pack(f"<{row.length}I", *token_ids)) == row.ids_crc32


def test_handles_edge_case_rows(spark, tokenizer, unusual):
    packed_rows = rows(
        packing.pack_documents(with_clashing_columns(documents(spark, unusual)))
    )
    assert check_packing_and_get_ratio(packed_rows, tokenizer, unusual) < 1.01


def test_query_sequence_count_is_within_one_percent_of_lower_bound(
    spark, tokenizer, medium_dir
):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_records(medium_dir, "documents")
    ]
    assert (
        check_packing_and_get_ratio(
            rows(queries.packed_sequences(spark, medium_dir)), tokenizer, docs
        )
        < 1.01
    )
