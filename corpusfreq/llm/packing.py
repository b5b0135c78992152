"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Packing shuffles only the piece lengths, never their tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from corpusfreq.llm.arrays import chunks
from corpusfreq.llm.frames import (
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
    sanitize_text,
)
from corpusfreq.llm.token_ids import TokenEncoder
from corpusfreq.operators.ordering import with_position
from corpusfreq.scratch import materialize
from corpusfreq.session import shuffle_partitions
from corpusfreq.sources.storage import Location

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARD_PIECES = 20_000

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def get_default_tokenizer_uri() -> str:
    """The URI of ``byte_bpe_50k.json`` in the local folder that ``TOKENIZER_DIR`` names."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Assign document pieces to sequences via :func:`tokenize_and_split` and :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, capacity, end_id), capacity
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity``.

    Only a document's first piece can be partial. Null or empty text produces just ``end_id``. Each
    row is a separate document regardless of its ``doc_id``, and other columns are ignored.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset),
    ``length`` and ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers), plus
    ``ids`` if ``with_ids`` is set.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = Location(
        docs.sparkSession, tokenizer_path or get_default_tokenizer_uri()
    ).read_text()
    encoder = TokenEncoder(definition)
    schema = f"{_PIECES_SCHEMA}, ids array<bigint>" if with_ids else _PIECES_SCHEMA
    arrow_schema = ddl_to_arrow_schema(schema)

    def split_tokens(doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(ids, np.array(end_id, "<u4"))
        offsets = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece, (start, end) in enumerate(pairwise(offsets)):
            row = (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            yield (*row, ids[start:end].tolist()) if with_ids else row

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            for rows in chunks(batch["text"]):
                doc_ids = batch["doc_id"][rows].to_pylist()
                pieces = [
                    row
                    for doc_id in doc_ids
                    for row in split_tokens(doc_id, next(encoded))
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(pieces, pa.struct(arrow_schema))
                )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to the output of :func:`tokenize_and_split`.

    Each full piece is its own sequence. Partial pieces are ranked by length and assigned to shards
    round-robin, so each shard has at most ``SHARD_PIECES`` and the same length distribution as the
    corpus. Packing shards independently therefore loses almost no efficiency. Ties are broken by
    the other columns, so the result does not depend on the partitioning.
    """
    columns = ddl_to_arrow_schema(_PIECES_SCHEMA).names
    pieces = materialize(
        pieces.select(*columns, monotonically_increasing_id().alias("row_no"))
    )
    is_full = col("length") == capacity
    n_partial, max_length = pieces.agg(count_if(~is_full), F.max("length")).first()
    if max_length is not None and max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    n_shards = n_partial // SHARD_PIECES + 1
    ranked = with_position(pieces, [desc("length"), *columns, "row_no"], name="rank")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        bin_ids, offsets = pack_by_sum_of_squares(shard["length"].to_pylist(), capacity)
        assigned = shard.select(columns).append_column(
            "sequence_id", shard["rank"].take(bin_ids)
        )
        return assigned.append_column("offset", pa.array(offsets, pa.int64()))

    sharded = ranked.filter(~is_full).withColumn("shard", col("rank") % n_shards)
    grouped = sharded.repartition(
        shuffle_partitions(pieces.sparkSession), "shard"
    ).groupBy("shard")
    packed = grouped.applyInArrow(
        pack_shard, f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint"
    )
    return packed.union(ranked.filter(is_full).select(*columns, "rank", lit(0)))


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in order. Return each item's bin id (the bin's first item index) and offset.

    Let ``N(g)`` be the number of open bins with remaining capacity ``g``. Each item goes into the
    bin that minimizes the sum of ``N(g)**2``, with ties broken by tightest fit. A new bin is opened
    only if none has room: items arrive longest first, so no space is reserved for larger ones.
    """
    bin_counts = np.zeros(capacity, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        residual_gaps = bin_counts[length:].nonzero()[0]
        if len(residual_gaps):
            cost_decrease = 2 * bin_counts[residual_gaps + length] - 1
            cost_increase = (2 * bin_counts[residual_gaps] + 1) * (residual_gaps > 0)
            gap = length + int(residual_gaps[(cost_increase - cost_decrease).argmin()])
            bin_id = bins_by_gap[gap].pop()
            bin_counts[gap] -= 1
        else:
            gap, bin_id = capacity, item_index
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            bin_counts[gap - length] += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return bin_ids, offsets


def assemble_sequences(
    packed_pieces: DataFrame, pieces_with_ids: DataFrame
) -> DataFrame:
    """Build ``ids`` per ``sequence_id`` from :func:`pack_pieces` and :func:`tokenize_and_split`."""
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    tokens = pieces_with_ids.select(join_key, "ids").dropDuplicates(["key"])
    joined = packed_pieces.select(join_key, "sequence_id", "offset").join(tokens, "key")
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return joined.groupBy("sequence_id").agg(flatten(sorted_pieces["ids"]).alias("ids"))
