"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def jaccard_components(
    docs: list[tuple], threshold: str = "0.8", n: int = 5
) -> Counter:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)``."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    shingles = [shingle_set(text, n) for _, text in docs]
    components = [{i} for i in range(len(docs))]
    degrees = Counter()
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap * denominator >= numerator * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    member_ids = [
        {docs[member][0] for member in component} - {None} for component in components
    ]
    return Counter(
        (doc_id, len(shingles[i]), min(member_ids[i], default=None), degrees[i])
        for i, (doc_id, _) in enumerate(docs)
    )


def remove_repeated_spans(docs: list[tuple], size: int) -> Counter:
    """Return ``(doc_id, n_bytes, removed spans, remaining bytes)`` for each ``(doc_id, text)``."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                mask[i : i + size] = b"x" * size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        remaining = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        results[doc_id, len(text), spans, remaining] += 1
    return results


def find_repeated_word_spans(docs: list[tuple], size: int) -> Counter:
    """Return ``(doc_id, spans of repeated size-word n-grams)`` for each ``(doc_id, text)``."""
    texts = [tuple(WORD.findall(text or "")) for _, text in docs]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                mask[i : i + size] = b"x" * size
        results[doc_id, tuple(match.span() for match in re.finditer(b"x+", mask))] += 1
    return results


def span_digest(spans: list[tuple[str, int, int]], kinds: list[str]) -> tuple:
    """Return the span count per kind, the SHA-256 of the serialized spans, and that string."""
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = Counter(kind for kind, _, _ in spans)
    return (
        *(counts[kind] for kind in kinds),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )
