"""Look up corpus-wide occurrence counts for each document's fingerprints.

Exploding shingles into rows takes many times the size of the text, and joining counts back to them
is extremely skewed. Instead, documents are hashed into shards of bounded size. A shard sends each
distinct fingerprint once, packed into one binary block per bucket. The buckets aggregate and return
only the counts, in request order, so no IDs are shuffled with the fingerprints.

There are as many buckets as shards. Above ``MAX_FAN_OUT``, the blocks would become tiny and a
fingerprint present in every shard would skew its bucket. Requests are then routed over several
hops, each of which resolves one digit of the bucket number and merges duplicate requests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from corpusfreq.functions.numbers import sum_or_zero
from corpusfreq.llm.arrays import to_contiguous, pack, find_run_offsets, unpack
from corpusfreq.llm.frames import (
    DOCUMENT_KEY,
    ddl_to_arrow_schema,
    document_key,
    materialize_and_release,
)
from corpusfreq.session import shuffle_partitions

SHARD_BYTES = 4 << 20
ROW_BYTES = 64
MAX_FAN_OUT = 5000

_REQUEST_SCHEMA = (
    "node bigint, sender bigint, onward binary, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "node bigint, sender bigint, counts binary"
_REQUEST_ARROW_SCHEMA = pa.schema(
    {
        "node": "int64",
        "sender": "int64",
        "onward": "binary",
        "keys": "binary",
        "counts": "binary",
    }
)


class Fingerprints(NamedTuple):
    """The fingerprints of a shard, with one entry per occurrence.

    ``routes`` are uniform 64-bit hashes that determine the bucket. ``keys`` are the grouping keys
    within a bucket: unsigned integers of any width, independent of the route's high bits.
    ``layout`` is caller-defined metadata for locating the occurrences.
    """

    routes: np.ndarray
    keys: np.ndarray
    layout: Any


class _Groups(NamedTuple):
    """Entry indices grouped by value: group ``i`` is ``order[bounds[i]:bounds[i + 1]]``.

    Groups are sorted by value, so their order does not depend on the input row order.
    """

    order: np.ndarray
    bounds: np.ndarray

    def one_of_each(self, values: np.ndarray) -> np.ndarray:
        return values[self.order[self.bounds[:-1]]]

    def totals(self, counts: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(counts[self.order], self.bounds[:-1], dtype=np.int64)
        return np.minimum(sums, np.iinfo(np.uint32).max).astype(np.uint32)

    def hand_out(self, totals: np.ndarray) -> np.ndarray:
        entry_totals = np.empty(len(self.order), totals.dtype)
        entry_totals[self.order] = np.repeat(totals, np.diff(self.bounds))
        return entry_totals


def map_with_corpus_counts(
    docs: DataFrame,
    fingerprint_fn: Callable[[pa.Array], Fingerprints],
    map_fn: Callable[[pa.Table, Fingerprints, np.ndarray], Mapping],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn(shard, fingerprints, counts)`` to each shard and checkpoint the result.

    ``map_fn`` returns the columns of ``schema``. A shard has ``doc_id``, ``text_hash`` and ``text``.
    ``counts`` holds the number of times ``fingerprint_fn`` produced each of the shard's
    fingerprints across all of ``docs``, capped at 2**32 - 1.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_BYTES
    min_shards = docs.agg(sum_or_zero(row_bytes)).first()[0] // SHARD_BYTES + 1
    min_shards = max(min_shards, shuffle_partitions(docs.sparkSession))
    n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= min_shards)
    fan_out = math.ceil(min_shards ** (1 / n_hops))
    n_shards = fan_out**n_hops
    output_schema = ddl_to_arrow_schema(schema)
    max_stride = n_shards // fan_out

    def request_counts(shard: pa.Table) -> pa.Table:
        fingerprints = fingerprint_fn(to_contiguous(shard["text"]))
        groups = _group(fingerprints.routes)
        buckets = (groups.one_of_each(fingerprints.routes) >> 32) * n_shards >> 32
        entries = buckets, groups.one_of_each(fingerprints.keys), np.diff(groups.bounds)
        return _build_requests(shard["node"][0].as_py(), max_stride, fan_out, *entries)

    def apply_counts(shard: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprints = fingerprint_fn(to_contiguous(shard["text"]))
        counts = _group(fingerprints.routes).hand_out(_read_response_counts(responses))
        return pa.table(map_fn(shard, fingerprints, counts), output_schema)

    # Salt with the partition ID: it is stable across task retries and also spreads duplicate rows.
    shard_id = pmod(xxhash64(*DOCUMENT_KEY, spark_partition_id()), n_shards)
    shards = docs.select(*document_key(), "text").withColumn("node", shard_id)
    return materialize_and_release(
        _exchange_counts(
            shards, request_counts, apply_counts, schema, max_stride, fan_out
        )
    )


def _exchange_counts(
    df: DataFrame,
    send_fn: Callable,
    receive_fn: Callable,
    schema: str,
    stride: int,
    fan_out: int,
) -> DataFrame:
    """Send count requests from each ``node`` of ``df`` and pass the responses to ``receive_fn``.

    This hop routes on the bucket digit with place value ``stride``. The send and receive steps
    reuse the same shuffle of ``df``.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    next_stride = stride // fan_out

    def forward_requests(blocks: pa.Table) -> pa.Table:
        groups, remaining_digits, keys, counts = _read_requests(blocks)
        entries = (
            groups.one_of_each(remaining_digits),
            groups.one_of_each(keys),
            groups.totals(counts),
        )
        return _build_requests(
            blocks["node"][0].as_py(), next_stride, fan_out, *entries
        )

    def relay_responses(blocks: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            blocks, _read_requests(blocks)[0].hand_out(_read_response_counts(responses))
        )

    def sum_counts(blocks: pa.Table) -> pa.Table:
        groups, *_, counts = _read_requests(blocks)
        return _build_responses(blocks, groups.hand_out(groups.totals(counts)))

    nodes = df.repartition(n_partitions, "node")
    requests_df = (
        nodes.toDF(*nodes.columns)
        .groupBy("node")
        .applyInArrow(send_fn, _REQUEST_SCHEMA)
    )
    if stride > 1:
        responses_df = _exchange_counts(
            requests_df,
            forward_requests,
            relay_responses,
            _RESPONSE_SCHEMA,
            next_stride,
            fan_out,
        )
    else:
        responses_df = (
            requests_df.repartition(n_partitions, "node")
            .groupBy("node")
            .applyInArrow(sum_counts, _RESPONSE_SCHEMA)
        )
    return (
        nodes.groupBy("node")
        .cogroup(responses_df.groupBy("node"))
        .applyInArrow(receive_fn, schema)
    )


def _build_requests(
    sender: int,
    stride: int,
    fan_out: int,
    buckets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build one request block per destination node.

    A destination differs from ``sender`` at most in the digit with place value ``stride``.
    """
    digits, remaining_digits = np.divmod(buckets.astype(np.uint32), stride)
    offsets = find_run_offsets(digits)
    columns = {
        "node": sender
        + (digits[offsets[:-1]].astype(np.int64) - sender // stride % fan_out) * stride,
        "sender": np.full(len(offsets) - 1, sender),
        "onward": (
            pack(remaining_digits, offsets)
            if stride > 1
            else pa.nulls(len(offsets) - 1, pa.binary())
        ),
        "keys": pack(keys, offsets),
        "counts": pack(counts.astype(np.uint32), offsets),
    }
    return pa.table(columns, _REQUEST_ARROW_SCHEMA)


def _read_requests(
    blocks: pa.Table,
) -> tuple[_Groups, np.ndarray, np.ndarray, np.ndarray]:
    """Return groups of duplicate requests, and each request's remaining digits, key and count."""
    remaining_digits, counts = (
        unpack(blocks[name], np.uint32)[0] for name in ("onward", "counts")
    )
    key_bytes, _ = unpack(blocks["keys"])
    keys = key_bytes.view(f"u{len(key_bytes) // len(counts)}")
    if not len(remaining_digits):
        return _group(keys), remaining_digits, keys, counts
    order = np.lexsort([keys, remaining_digits])
    offsets = np.union1d(
        find_run_offsets(keys[order]), find_run_offsets(remaining_digits[order])
    )
    return _Groups(order, offsets), remaining_digits, keys, counts


def _build_responses(requests: pa.Table, counts: np.ndarray) -> pa.Table:
    blocks = pack(counts, unpack(requests["counts"], np.uint32)[1])
    return pa.table(
        {"node": requests["sender"], "sender": requests["node"], "counts": blocks}
    )


def _read_response_counts(responses: pa.Table) -> np.ndarray:
    return unpack(responses.sort_by("sender")["counts"], np.uint32)[0]


def _group(values: np.ndarray) -> _Groups:
    order = np.argsort(values)
    return _Groups(order, find_run_offsets(values[order]))
