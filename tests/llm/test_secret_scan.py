"""All keys, tokens and passwords in this file are synthetic test data and grant no access."""

import base64
import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusfreq.llm import checksums, queries, secret_scan
from tests.helpers import sort_rows, get_executed_plan, read_records, rows
from tests.llm.brute_force import span_digest
from tests.llm.made_up import documents, with_clashing_columns

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    *"=: \"'\nİſ😀g",
    "token",
    "Secret",
    "API_KEY",
    "paſswd",
    "AKIA",
    "akia",
    "X" * 9,
    "0a9f" * 3,
]
SCANNER = secret_scan.SecretScanner()


def expected_base_spans(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in range(width)
    )[::-1]


def append_crc32(body):
    return body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(
        int.from_bytes(payload + checksum, "big"), checksums.BASE58, 111
    )


def make_jwt(header):
    return f"{base64.urlsafe_b64encode(header).decode().rstrip('=')}.e30.{'s' * 20}"


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_prefiltered_scan_matches_full_scan(text):
    assert [span[:3] for span in SCANNER(text) if span.is_base] == expected_base_spans(
        text
    )


def test_rejected_match_is_not_rescanned():
    assert SCANNER("token=token 123456") == SCANNER("secret:token = abcdefgh") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github_token", "ghp_" + append_crc32("MadeUp" * 5)),
        ("npm_token", "npm_" + append_crc32("NoKey" * 6)),
        ("wallet_key", wallet_key()),
    ],
)
def test_detects_key_only_with_valid_checksum(kind, secret):
    assert SCANNER(f"é {secret}.") == [(kind, 2, 2 + len(secret), False)]
    assert SCANNER(f"é {secret[:20]}z{secret[21:]}.") == []


def test_bech32_accepts_spec_example_and_rejects_invalid_checksums():
    example = "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    assert checksums.is_bech32(example) and not checksums.is_bech32(
        example.replace("qqq", "qpq")
    )
    assert SCANNER("AGE-SECRET-KEY-1" + "Q" * 58) == []


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (make_jwt(b'{"alg":"none"}'), ["jwt"]),
        (make_jwt(b'{"cut off'), []),
        ("db://admin:madeup@db.example.com", ["url_password"]),
        ("https://example.com:8080/a@b", []),
        (
            f"-----BEGIN PRIVATE KEY-----\n{'Z' * 64}\n-----END PRIVATE KEY-----",
            ["private_key"],
        ),
        ("the secret of a good password is its length", []),
    ],
)
def test_formats_without_a_checksum(text, kinds):
    assert [span.kind for span in SCANNER(text)] == kinds


def test_overlapping_secrets_are_redacted_as_one_span(spark):
    docs_df = documents(spark, [(1, f"a token={'ab' * 12} b"), (2, None)])
    redacted_df = secret_scan.redact_secrets(docs_df)
    assert rows(redacted_df.select("text", "n_chars")) == [
        (None, None),
        ("a <ASSIGN> b", 12),
    ]
    assert "Exchange" not in get_executed_plan(redacted_df)


def test_edge_case_rows(spark, unusual):
    docs = [(doc_id, text and f"{text} passwd=madeup") for doc_id, text in unusual]
    result_df = secret_scan.scan_secrets(with_clashing_columns(documents(spark, docs)))
    expected = [(doc_id, [len(text)] if text else []) for doc_id, text in docs]
    assert rows(result_df.select("doc_id", "spans.end")) == sort_rows(expected)


def test_query_matches_full_scan(spark, medium_dir):
    expected = [
        (
            doc["doc_id"],
            *span_digest(expected_base_spans(doc["text"]), ["assign", "access", "hex"]),
        )
        for doc in read_records(medium_dir, "documents")
    ]
    assert rows(queries.secret_spans(spark, medium_dir)) == sorted(expected)
