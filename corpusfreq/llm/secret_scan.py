"""Secret detection using a keyword prefilter, regex matching at each hit and checksum validation.

A single Aho-Corasick pass finds the keywords of all rules, so scan cost is nearly independent of
the number of rules. The scan is a projection and requires no shuffle.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from corpusfreq.llm.checksums import has_crc32_suffix, is_base58check, is_bech32
from corpusfreq.llm.spans import Span, sort_spans, with_spans, with_spans_masked


class SecretRule(NamedTuple):
    """A detection rule. ``pattern`` is tried only where one of the lowercase ``keywords`` starts.

    A match is reported if ``is_valid`` accepts its last group, or the whole match if it has no
    groups. The rule resumes scanning after the match whether or not it is valid.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool


def _is_jwt_header(encoded: str) -> bool:
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(encoded + "=="))
    except (ValueError, RecursionError):
        return False


# Hex strings have no keyword, so this placeholder matches the start of any 24 lowercase hex digits.
HEX_RUN = "0" * 24

BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda key: len(key) >= 20),
    SecretRule("hex", (HEX_RUN,), r"[0-9a-f]+"),
)

# Published formats of access tokens and private keys.
FORMAT_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_([A-Za-z0-9]{36})\b",
        has_crc32_suffix,
    ),
    SecretRule("npm_token", ("npm_",), r"npm_([A-Za-z0-9]{36})\b", has_crc32_suffix),
    SecretRule(
        "age_key",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        is_bech32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        is_base58check,
    ),
    SecretRule(
        "jwt", ("eyj",), r"(?<![\w-])(eyJ[\w-]+)\.[\w-]+\.[\w-]{16,}", _is_jwt_header
    ),
    SecretRule(
        "slack_token", ("xoxb-", "xoxp-"), r"\bxox[bp]-[0-9]{8,}-[A-Za-z0-9-]{20,}"
    ),
    SecretRule(
        "stripe_key", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"
    ),
    SecretRule("google_key", ("aiza",), r"\bAIza[\w-]{35}(?![\w-])"),
    SecretRule("url_password", ("://",), r"://[^\s/:@]+:[^\s/@]{3,}@"),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\sA-Za-z0-9+/=\\]{64,}-----END [A-Z ]+-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

_HEX_AS_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)
_ZEROS = re.compile(b"0+")


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add or replace ``spans`` with the secrets in ``text``, sorted by start and then rule order.

    Matches of the same rule are leftmost and non-overlapping; matches of different rules may
    overlap. Null or empty text yields no spans. Rows are scanned independently, and all other
    columns pass through.
    """
    return with_spans(docs, SecretScanner(rules))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Mask :func:`scan_secrets` matches with tags such as ``<ACCESS>``. Other text is unchanged."""
    return with_spans_masked(docs, SecretScanner(rules))


class SecretScanner:
    """A callable that returns the secret spans in a text, using one automaton for all keywords."""

    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        self._rules = rules
        self._kinds = [rule.kind for rule in rules]
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._rules_of: dict[str, list[int]] = {}
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._rules_of.setdefault(keyword, []).append(rule_idx)
        self._automaton = ahocorasick.Automaton()
        for keyword in self._rules_of.keys() - {HEX_RUN}:
            self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        spans, resume_at = [], [0] * len(self._rules)
        for start, keyword in sorted(self._hits(text)):
            for rule_idx in self._rules_of[keyword]:
                match = start >= resume_at[rule_idx] and self._patterns[rule_idx].match(
                    text, start
                )
                if match:
                    rule, resume_at[rule_idx] = self._rules[rule_idx], match.end()
                    if rule.is_valid(match[match.lastindex or 0]):
                        spans.append(
                            Span(rule.kind, *match.span(), rule.kind in BASE_KINDS)
                        )
        return sort_spans(spans, self._kinds)

    def _hits(self, text: str) -> Iterator[tuple[int, str]]:
        # Encode one byte per code point to preserve offsets; Unicode lowercasing can shift them.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._automaton):
            for last_idx, keyword in self._automaton.iter(ascii_bytes.lower().decode()):
                yield last_idx + 1 - len(keyword), keyword
        if HEX_RUN in self._rules_of:
            normalized = ascii_bytes.translate(_HEX_AS_ZERO)
            end = 0
            while (start := normalized.find(HEX_RUN.encode(), end)) >= 0:
                yield start, HEX_RUN
                end = _ZEROS.match(normalized, start).end()
