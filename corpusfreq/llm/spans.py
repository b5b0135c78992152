"""Typed text spans reported by the secret and PII scanners."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
    when,
)

from corpusfreq.llm.frames import limit_arrow_batch_size, apply_text_udf, sanitize_text

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean>>"


class Span(NamedTuple):
    """A ``[start, end)`` range of code points. ``is_base`` marks a match of a base pattern."""

    kind: str
    start: int
    end: int
    is_base: bool


Scanner = Callable[[str], list[Span]]


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the order of ``kinds``, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def with_spans(docs: DataFrame, scan: Scanner) -> DataFrame:
    """Add or replace the ``spans`` column by applying ``scan`` to ``text``."""

    def scan_texts(texts: pa.Array) -> list[list[Span]]:
        return [scan(text) for text in texts.to_pylist()]

    return docs.withColumn("spans", apply_text_udf(scan_texts, SPANS_TYPE, "text"))


def with_spans_masked(docs: DataFrame, scan: Scanner) -> DataFrame:
    """Replace each ``scan`` match in ``text`` with ``<KIND>`` and update ``n_chars`` if present.

    Overlapping spans share a single placeholder. Null text remains null.
    """

    def mask_texts(texts: pa.Array) -> list[str | None]:
        return [
            _mask(text, spans) if (spans := scan(text)) else None
            for text in texts.to_pylist()
        ]

    return _with_text(docs, apply_text_udf(mask_texts, "string", "text"))


def with_precomputed_spans_masked(docs: DataFrame, spans_col: str) -> DataFrame:
    """Mask text like :func:`with_spans_masked`, using the already sorted spans in ``spans_col``."""

    def mask_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        masked = [
            _mask(text, [Span(**s) for s in spans]) if spans else None
            for text, spans in pairs
        ]
        return pa.array(masked, pa.string())

    limit_arrow_batch_size(docs.sparkSession)
    text = when(size(spans_col) > 0, sanitize_text())
    return _with_text(docs, arrow_udf(mask_texts, "string")(text, spans_col))


def span_summary(base_kinds: Sequence[str]) -> list[Column]:
    """Summarize ``spans`` as counts per base kind, a base span digest and a string of all spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("bigint")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]


def _with_text(docs: DataFrame, masked: Column) -> DataFrame:
    updates = {"text": masked, "n_chars": length(masked)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def _mask(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]
