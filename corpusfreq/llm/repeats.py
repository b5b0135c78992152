"""Exact substring deduplication using run-length indexes over shards of the corpus.

No single index covers the corpus, so equal substrings must be shuffled to the same shard. Every
*window* of the minimum length has an *anchor* (a minimizer): the smallest hash among its substrings
of a fixed shorter length. Equal windows have equal anchors, and adjacent windows usually share one,
so a text splits into overlapping *passages*, one per run of windows with the same anchor.

A passage with a unique anchor contains no repeat and is not shuffled. Identical passages are
deduplicated and marked as repeats in full. Distinct passages that share an anchor are sent to that
anchor's shard, where the matching statistics of a :class:`RunIndex` identify the long matches.
Skewed anchors are handled by splitting their passages again with longer anchors. In the limit an
anchor covers a whole window, so every shard is bounded in size and no match is lost.

The search operates on *symbols*: the bytes of a text, or its word hashes when repeats are measured
in words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from corpusfreq.functions.numbers import sum_or_zero
from corpusfreq.llm.arrays import merge_intervals, mix, concat_ranges, unpack
from corpusfreq.llm.corpus_counts import Fingerprints, map_with_corpus_counts
from corpusfreq.llm.frames import (
    DOCUMENT_KEY,
    ddl_to_arrow_schema,
    document_key,
    map_chunks,
    materialize_and_release,
)
from corpusfreq.llm.run_index import RunIndex
from corpusfreq.llm.words import tokenize_whitespace
from corpusfreq.operators.joins import join_lookup
from corpusfreq.scratch import materialize
from corpusfreq.session import shuffle_partitions

INDEX_BYTES = 1 << 18
ANCHOR_BYTES = 1 << 20
SLACK_DIVISOR = 8

_HASH_STEP = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15

_PASSAGES_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint, "
    "anchor bigint, digest binary, passage binary, is_copy boolean"
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = f"digest binary, matches {_SPANS_TYPE}"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"

_Symbols = tuple[np.ndarray, np.ndarray]


class _SearchConfig(NamedTuple):
    """Settings for finding repeats of ``window`` symbols; ``read`` extracts them as ``dtype``."""

    read: Callable[[pa.Array], _Symbols]
    dtype: type
    window: int


class _Passages(NamedTuple):
    """Row indices, offsets, anchors and digests of the passages in a text column.

    A passage can contain the same window twice only if its anchor ``recurs``.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray
    recurs: np.ndarray


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, null is treated as empty, and matches never cross document
    boundaries. All occurrences are removed, including overlapping ones within a document, so a
    duplicate row of at least ``min_bytes`` becomes empty. Columns other than ``doc_id`` and
    ``text`` are ignored.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start`` inclusive, ``end`` exclusive) and the remaining text in ``kept``. ``kept`` is binary
    because a span may end inside a multi-byte character.

    A passage of many short words can repeat without reaching ``min_bytes``. If ``min_words`` is
    set, a second search adds ``word_spans``: the maximal spans, as word offsets into the input,
    covered by repeated sequences of that many words. These are reported but not removed. Words are
    compared verbatim, ignoring the whitespace between them.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    searches = {"spans": _SearchConfig(unpack, np.uint8, min_bytes)}
    schema = _RESULT_SCHEMA
    if min_words is not None:
        if min_words < 1:
            raise ValueError("min_words must be at least 1")
        searches["word_spans"] = _SearchConfig(_hash_words, np.uint64, min_words)
        schema += f", word_spans {_SPANS_TYPE}"
    span_dfs = (
        _find_repeated_spans(docs, search).withColumn("kind", lit(kind))
        for kind, search in searches.items()
    )
    span_bounds = array("start", "end")
    agg_exprs = (
        collect_set(when(col("kind") == kind, span_bounds)).alias(kind)
        for kind in searches
    )
    spans = reduce(DataFrame.union, span_dfs).groupBy(*DOCUMENT_KEY)
    spans = materialize_and_release(spans.agg(*agg_exprs))
    docs_with_spans = join_lookup(
        docs.select(*document_key(), "text"), spans, DOCUMENT_KEY, "left"
    )
    return map_chunks(docs_with_spans, _cut_out, schema)


def _find_repeated_spans(docs: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the ``start`` and ``end`` of spans that cover all repeats. Spans may overlap."""
    slack = search.window // 2
    passages = map_with_corpus_counts(
        docs,
        partial(_fingerprints, search=search, slack=slack),
        _select_candidates,
        _PASSAGES_SCHEMA,
    )
    candidates = passages.filter(isnotnull("passage"))
    matched = _match_passages(*_split_skewed_anchors(candidates, search, slack), search)
    return passages.filter(isnull("passage")).select(*matched.columns).union(matched)


def _hash_words(texts: pa.Array) -> _Symbols:
    words = tokenize_whitespace(texts)
    return words.hashes(), words.bounds


def _window_anchors(
    data: np.ndarray, window: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, the new anchors, and recurrence offsets.

    The anchor is the minimum rolling hash among a window's ``slack + 1`` equal-length substrings.
    It recurs when its substring slides out of the window but the next window has the same anchor.
    """
    anchor_length = window - slack
    powers, inverses = (
        np.cumprod(np.full(_HASH_STEP + window, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for start in range(0, len(data) - window + 1, _HASH_STEP):
        chunk = data[start : start + _HASH_STEP + window]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = mix(
            (prefix_sums[anchor_length:] - prefix_sums[:-anchor_length])
            * inverses[: len(prefix_sums) - anchor_length]
        )
        minima, covered = hashes, 1
        while covered <= slack:
            shift = min(covered, slack + 1 - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        unchanged = minima[1:] == minima[:-1]
        changes = np.flatnonzero(np.append(start == 0, ~unchanged))
        recurrences = np.flatnonzero(
            unchanged & (minima[:-1] == hashes[: len(unchanged)])
        )
        results.append((start + changes, minima[changes], start + recurrences))
    return tuple(map(np.concatenate, zip(*results)))


def _split_into_passages(texts: _Symbols, window: int, slack: int) -> _Passages:
    """Split texts into passages of at most ``slack + 1`` windows that share an anchor."""
    data, bounds = texts
    changes, anchors, recurrences = _window_anchors(data, window, slack)
    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([changes, bounds, window_ends]))
    rows = np.searchsorted(bounds[:-1], split_points[:-1], side="right") - 1
    n_windows = np.where(
        split_points[:-1] < window_ends[rows], np.diff(split_points), 0
    )

    n_passages = -(-n_windows // (slack + 1))
    run_ids = np.repeat(np.arange(len(rows)), n_passages)
    starts = split_points[run_ids] + concat_ranges(0, n_passages) * (slack + 1)
    ends = np.minimum(starts + slack + 1, split_points[run_ids + 1]) + window - 1
    view, rows = memoryview(data), rows[run_ids]
    spans = zip(starts.tolist(), ends.tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(view[start:end]) for start, end in spans]
    )
    return _Passages(
        rows,
        starts - bounds[rows],
        ends - bounds[rows],
        mix(anchors[np.searchsorted(changes, starts, side="right") - 1]),
        np.frombuffer(digests, np.uint64).reshape(-1, 2),
        np.searchsorted(recurrences, starts)
        < np.searchsorted(recurrences, ends - window),
    )


def _fingerprints(texts: pa.Array, search: _SearchConfig, slack: int) -> Fingerprints:
    """Return the anchors of all passages, followed by their digests."""
    symbols = search.read(texts)
    passages = _split_into_passages(symbols, search.window, slack)
    routes, keys = (np.append(passages.anchors, half) for half in passages.digests.T)
    return Fingerprints(routes, keys, (symbols, passages))


def _passage_columns(texts: _Symbols, passages: _Passages) -> dict:
    data, bounds = texts
    row_offsets = bounds[passages.rows]
    spans = zip(
        (row_offsets + passages.starts).tolist(), (row_offsets + passages.ends).tolist()
    )
    return {
        "anchor": passages.anchors.view(np.int64).tolist(),
        "digest": [digest.tobytes() for digest in passages.digests],
        "passage": [data[start:end].tobytes() for start, end in spans],
    }


def _select_candidates(
    shard: pa.Table, found: Fingerprints, counts: np.ndarray
) -> dict:
    """Return the passages to index, followed by exact-duplicate spans with a null ``passage``."""
    symbols, passages = found.layout
    anchor_counts, digest_counts = counts.reshape(2, -1)
    candidate_idx = np.flatnonzero((anchor_counts > digest_counts) | passages.recurs)
    candidate_idx = candidate_idx[
        np.unique(passages.digests[candidate_idx, 0], return_index=True)[1]
    ]
    candidates = _Passages(*(column[candidate_idx] for column in passages))
    columns = _passage_columns(symbols, candidates)
    columns["is_copy"] = (digest_counts[candidate_idx] > 1).tolist()

    is_duplicate = digest_counts > 1
    rows, starts, ends = _merge_by_row(
        passages.rows[is_duplicate],
        passages.starts[is_duplicate],
        passages.ends[is_duplicate],
    )
    return {
        **{
            name: shard[name].take(np.append(candidates.rows, rows))
            for name in DOCUMENT_KEY
        },
        "start": np.append(candidates.starts, starts),
        "end": np.append(candidates.ends, ends),
        **{name: values + [None] * len(rows) for name, values in columns.items()},
    }


def _merge_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    stride = ends.max(initial=0) + 1
    starts, ends = merge_intervals(rows * stride + starts, rows * stride + ends)
    return starts // stride, starts % stride, ends % stride


def _split_skewed_anchors(
    passages: DataFrame, search: _SearchConfig, slack: int
) -> tuple[DataFrame, int]:
    """Split passages until no anchor exceeds ``ANCHOR_BYTES``; also return the total byte size."""
    size = ((col("end") - col("start")) * np.dtype(search.dtype).itemsize).alias("size")
    distinct = passages.select("anchor", "digest", size).distinct()
    anchor_sizes = materialize(
        distinct.groupBy("anchor").agg(F.sum("size").alias("load"))
    )
    is_skewed = col("load") > ANCHOR_BYTES
    total_bytes, n_skewed = anchor_sizes.agg(
        sum_or_zero("load"), count_if(is_skewed)
    ).first()
    if not n_skewed or not slack:
        return passages, total_bytes
    next_slack = slack // SLACK_DIVISOR

    def split_batch(batch: pa.RecordBatch) -> dict:
        symbols = unpack(batch["passage"], search.dtype)
        subpassages = _split_into_passages(symbols, search.window, next_slack)
        parent_starts = batch["start"].to_numpy()[subpassages.rows]
        return {
            **{
                name: batch[name].take(subpassages.rows)
                for name in (*DOCUMENT_KEY, "is_copy")
            },
            "start": parent_starts + subpassages.starts,
            "end": parent_starts + subpassages.ends,
            **_passage_columns(symbols, subpassages),
        }

    skewed, non_skewed = (
        join_lookup(passages, anchor_sizes.filter(is_skewed), ["anchor"], how)
        for how in ("semi", "anti")
    )
    subpassages = materialize(
        map_chunks(skewed, split_batch, _PASSAGES_SCHEMA, "passage")
    )
    return _split_skewed_anchors(
        non_skewed.unionByName(subpassages), search, next_slack
    )


def _match_passages(
    passages: DataFrame, total_bytes: int, search: _SearchConfig
) -> DataFrame:
    """Index the distinct passages of each shard and map their long matches to document offsets."""
    schema = ddl_to_arrow_schema(_MATCHES_SCHEMA)
    window = search.window

    def find_matches(shard: pa.Table) -> pa.Table:
        data, bounds = unpack(shard["passage"], search.dtype)
        match_lengths = RunIndex(data, bounds).matching_statistics()
        # A deduplicated passage matches its own duplicates, so all of its windows are repeats.
        sizes = np.diff(bounds)
        duplicate_rows = np.flatnonzero(shard["is_copy"])
        match_lengths[
            concat_ranges(bounds[duplicate_rows], sizes[duplicate_rows] - window + 1)
        ] = window
        offsets = np.flatnonzero(match_lengths >= window)
        rows = np.searchsorted(bounds, offsets, side="right") - 1
        offsets -= bounds[rows]
        matches: dict[int, list] = {}
        merged = _merge_by_row(rows, offsets, offsets + window)
        for row, start, end in np.column_stack(merged).tolist():
            matches.setdefault(row, []).append((start, end))
        digests = shard["digest"].take(np.fromiter(matches, np.int64))
        return pa.table({"digest": digests, "matches": list(matches.values())}, schema)

    n_partitions = shuffle_partitions(passages.sparkSession)
    shard_id = pmod("anchor", max(n_partitions, total_bytes // INDEX_BYTES + 1))
    distinct = passages.groupBy(shard_id.alias("shard"), "digest").agg(
        first("passage").alias("passage"),
        (F.max("is_copy") | (count("*") > 1)).alias("is_copy"),
    )
    shards = distinct.repartition(n_partitions, "shard").groupBy("shard")
    matches = materialize_and_release(
        shards.applyInArrow(find_matches, _MATCHES_SCHEMA)
    )
    unresolved = passages.filter(~col("is_copy")).select(
        *DOCUMENT_KEY, "digest", "start"
    )
    doc_matches = join_lookup(unresolved, matches, ["digest"]).withColumn(
        "match", explode("matches")
    )
    span_bounds = (
        (col("start") + col(f"match.{field}")).alias(field)
        for field in ("start", "end")
    )
    return doc_matches.select(*DOCUMENT_KEY, *span_bounds)


def _merge_spans(spans: list | None) -> tuple[list, list]:
    """Return the start and end offsets of the union of ``spans``."""
    return (
        tuple(map(list, merge_intervals(*np.transpose(spans)))) if spans else ([], [])
    )


def _cut_out(batch: pa.RecordBatch) -> dict:
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    merged_spans, deduped_texts = [], []
    for text, spans in zip(texts, batch["spans"].to_pylist()):
        starts, ends = _merge_spans(spans)
        merged_spans.append(list(zip(starts, ends)))
        deduped_texts.append(
            b"".join(text[end:start] for end, start in zip([0, *ends], [*starts, None]))
        )
    sizes = [len(text) for text in texts]
    columns = {
        "doc_id": batch["doc_id"],
        "n_bytes": sizes,
        "spans": merged_spans,
        "kept": deduped_texts,
    }
    if "word_spans" in batch.schema.names:
        word_spans = batch["word_spans"].to_pylist()
        columns["word_spans"] = [
            list(zip(*_merge_spans(spans))) for spans in word_spans
        ]
    return columns
