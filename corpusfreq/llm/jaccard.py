"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros et al., 2012).

1. Sort shingles by ascending document frequency. Two sets can only be similar if their *prefixes*
   in that order overlap. Shingles unique to one document cannot match, so they are counted but not
   stored. This prunes most documents.
2. Deduplicate the sets, sort them so that similar ones are close together, and split them into
   blocks of bounded weight. Sets in a block with the same prefix and size form a *group*.
3. Self-join the blocks' prefix indexes to find each group's candidate blocks. A *tile* contains
   the candidate groups for one pair of blocks, so it is never larger than two blocks.
4. Filter, expand and verify the group pairs in each tile, emitting only link counts and a spanning
   forest. Pairs are never materialized as rows, and a large cluster of near-duplicates is
   distributed across many tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from corpusfreq.functions.numbers import trunc_div
from corpusfreq.llm.arrays import (
    sizes_to_offsets,
    chunks,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
    unpack,
)
from corpusfreq.llm.components import connected_components
from corpusfreq.llm.corpus_counts import Fingerprints, map_with_corpus_counts
from corpusfreq.llm.frames import DOCUMENT_KEY, document_key, materialize_and_release
from corpusfreq.llm.words import hash_ngrams, tokenize_whitespace
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import with_running_totals
from corpusfreq.scratch import materialize
from corpusfreq.session import shuffle_partitions

BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 512

_PROFILES_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, digest binary, "
    "min_hash bigint, prefix array<bigint>, shared binary"
)


def jaccard_join(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text with fewer than ``shingle_words`` words becomes a single shingle. Null or blank text has
    an empty set and matches nothing. Rows with the same ``doc_id`` are treated as separate
    documents. Columns other than ``doc_id`` and ``text`` are ignored.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the connected component; null only if all ids are null), ``n_links``, ``text_hash``, and
    ``is_first`` (true for the component's smallest ``(doc_id, text_hash)``).
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    profiles = map_with_corpus_counts(
        docs,
        partial(_build_shingle_sets, n=shingle_words),
        partial(_build_profiles, ratio=ratio),
        _PROFILES_SCHEMA,
    )
    identity = struct(isnull("doc_id").alias("no_id"), *DOCUMENT_KEY)
    profiles = profiles.withColumn("identity", identity)
    groups = _build_prefix_groups(profiles)
    members = groups.select("block", "group_no", "size", inline("members"))
    edges = _verify_tiles(
        members, _find_candidate_blocks(groups, ratio), profiles, ratio
    )

    with_components = join_lookup(
        profiles, _resolve_components(members, edges), ["digest"], "left"
    )
    representative = coalesce("first", "identity")
    return with_components.select(
        "doc_id",
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "text_hash",
        (representative == col("identity")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the first document of each :func:`jaccard_join` component, with all its columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated. Blank texts are otherwise retained.
    """
    duplicates = jaccard_join(docs, threshold, shingle_words).filter(~col("is_first"))
    duplicate_keys = duplicates.select(struct(*DOCUMENT_KEY).alias("key")).distinct()
    keyed_docs = docs.select(
        struct(*document_key()).alias("key"), struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(duplicate_keys, "key", "anti")
        .select("row.*")
    )


def _build_shingle_sets(texts: pa.Array, n: int) -> Fingerprints:
    """Return each text's distinct shingles sorted by hash, with row offsets as the layout."""
    sets, sizes = [], []
    for rows in chunks(texts):
        words = tokenize_whitespace(pc.ascii_lower(texts[rows]))
        shingles, offsets = hash_ngrams(
            words.hashes(), words.bounds, n, keep_short=True
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.zeros(len(shingles) + 1, bool)
        is_run_start[find_run_offsets(shingles)] = is_run_start[offsets] = True
        sets.append(shingles[is_run_start[:-1]])
        sizes.append(row_sums(is_run_start, offsets))
    shingles = np.concatenate(sets)
    # 32-bit key collisions can only inflate frequencies, which adds work but never misses a match.
    return Fingerprints(
        shingles, shingles.astype(np.uint32), sizes_to_offsets(np.concatenate(sizes))
    )


def _prefix_size(size: np.ndarray, n_shared: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return each set's prefix length, excluding the shingles unique to that set."""
    min_overlap = -(-size * ratio.numerator // ratio.denominator)
    return n_shared - np.maximum(min_overlap, 1) + 1


def _build_profiles(
    shard: pa.Table, sets: Fingerprints, counts: np.ndarray, ratio: Fraction
) -> dict:
    """Build one row per document. Candidates get a digest and, once per shard, their shingles."""
    shingles = sets.routes.view(np.int64)
    offsets = sets.layout
    sizes = np.diff(offsets)
    prefix_sizes = _prefix_size(sizes, row_sums(counts > 1, offsets), ratio)
    columns = {
        name: [None] * len(shard) for name in ("digest", "min_hash", "prefix", "shared")
    }
    seen = set()
    for row in np.flatnonzero(prefix_sizes > 0):
        span = slice(offsets[row], offsets[row + 1])
        digest = columns["digest"][row] = xxhash.xxh3_128_digest(shingles[span])
        if digest not in seen:
            seen.add(digest)
            is_shared = counts[span] > 1
            shared = shingles[span][is_shared][
                np.argsort(counts[span][is_shared], kind="stable")
            ]
            columns["min_hash"][row] = shared.min()
            columns["prefix"][row] = shared[: prefix_sizes[row]]
            columns["shared"][row] = shared.tobytes()
    return {
        "doc_id": shard["doc_id"],
        "text_hash": shard["text_hash"],
        "size": sizes,
        **columns,
    }


def _build_prefix_groups(profiles: DataFrame) -> DataFrame:
    """Number the distinct sets, split them into blocks and group them by size and prefix."""
    sets = (
        profiles.filter(isnotnull("digest"))
        .groupBy("digest", "size")
        .agg(
            count("*").alias("copies"),
            F.min("identity").alias("identity"),
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("min_hash", "prefix")
            ),
        )
    )
    weight = greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS))
    ranked_sets = with_running_totals(
        sets,
        ["min_hash", "size", xxhash64("prefix"), "digest"],
        {"node": lit(1), "weight": weight},
    )
    groups = ranked_sets.groupBy(
        trunc_div(col("weight"), BLOCK_SHINGLES).alias("block"), "size", "prefix"
    ).agg(
        F.min("node").alias("group_no"),
        collect_list(struct("node", "digest", "copies", "identity")).alias("members"),
    )
    return materialize_and_release(groups)


def _find_candidate_blocks(groups: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``(group_no, host)`` for each ``host`` block passing the size and prefix filters."""
    index = (
        groups.select(
            "block", "group_no", "size", F.size("members").alias("n_sets"), "prefix"
        )
        .withColumn("shingle", explode("prefix"))
        .groupBy("shingle", "block")
        .agg(
            collect_list("group_no").alias("groups"),
            F.sum("n_sets").alias("n_sets"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    index = materialize_and_release(index)
    blocks = index.select("shingle", "block", "smallest", "largest")
    pairs = index.join(
        blocks.toDF("shingle", "host", "host_smallest", "host_largest"), "shingle"
    )
    candidates = pairs.filter(
        ((col("host") != col("block")) | (col("n_sets") > 1))
        & (col("host_largest") * ratio.denominator >= col("smallest") * ratio.numerator)
        & (col("largest") * ratio.denominator >= col("host_smallest") * ratio.numerator)
    )
    return candidates.select(explode("groups").alias("group_no"), "host").distinct()


def _verify_tiles(
    members: DataFrame, candidates: DataFrame, profiles: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return ``node``, ``n_links`` and the local root (``other``) per tile and matched set."""
    shingles = profiles.select("digest", "shared").dropna().dropDuplicates(["digest"])
    tile_key = {"low": least("block", "host"), "high": greatest("block", "host")}
    tile_sets = (
        members.join(candidates, "group_no")
        .withColumns(tile_key)
        .join(shingles, "digest")
    )

    def verify_tile(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by([("group_no", "ascending"), ("node", "ascending")])
        nodes = sets["node"].to_numpy()
        copies = sets["copies"].to_numpy()
        roots = nodes.copy()
        n_links = np.zeros(len(sets), np.int64)
        for row, matches in _find_similar_sets(sets, ratio):
            n_links[row] += copies[matches].sum()
            n_links[matches] += copies[row]
            roots_to_merge = np.unique(roots[np.append(matches, row)])
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
        return pa.table({"node": nodes, "other": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    # Tiles are expensive for their size, so repartition explicitly to prevent AQE coalescing.
    tiles = tile_sets.select(
        *tile_key, "block", "group_no", "node", "size", "copies", "shared"
    )
    tiles = tiles.repartition(
        shuffle_partitions(members.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return materialize_and_release(
        tiles.applyInArrow(verify_tile, "node bigint, other bigint, n_links bigint")
    )


def _find_similar_sets(
    sets: pa.Table, ratio: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices with the later rows similar to them. The tile must be sorted by group."""
    hashes, offsets = unpack(sets["shared"], np.int64)
    vocabulary, shingles = np.unique(hashes, return_inverse=True)
    sizes = sets["size"].to_numpy()
    n_shared = np.diff(offsets)
    group_offsets = find_run_offsets(sets["group_no"].to_numpy())
    group_starts = group_offsets[:-1]
    group_ids = offsets_to_row_indices(group_offsets)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator

    prefix_sizes = _prefix_size(sizes[group_starts], n_shared[group_starts], ratio)
    is_candidate = _find_prefix_overlaps(
        shingles[concat_ranges(offsets[group_starts], prefix_sizes)],
        sizes_to_offsets(prefix_sizes),
    )
    max_overlap = np.minimum.outer(n_shared[group_starts], n_shared[group_starts])
    is_candidate &= meets_threshold(
        max_overlap, np.add.outer(sizes[group_starts], sizes[group_starts])
    )
    if sets["low"][0] != sets["high"][0]:
        blocks = sets["block"].to_numpy()[group_starts]
        is_candidate &= np.not_equal.outer(blocks, blocks)

    in_probe_set = np.zeros(len(vocabulary), bool)
    for row in np.flatnonzero(is_candidate.any(axis=1)[group_ids]):
        candidates = (
            row + 1 + np.flatnonzero(is_candidate[group_ids[row], group_ids[row + 1 :]])
        )
        if len(candidates):
            probe_set = shingles[offsets[row] : offsets[row + 1]]
            in_probe_set[probe_set] = True
            hits = in_probe_set[
                shingles[concat_ranges(offsets[candidates], n_shared[candidates])]
            ]
            in_probe_set[probe_set] = False
            overlap = row_sums(hits, sizes_to_offsets(n_shared[candidates]))
            yield row, candidates[
                meets_threshold(overlap, sizes[row] + sizes[candidates])
            ]


def _find_prefix_overlaps(prefixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of prefixes that share a shingle, using a bitmap inverted index."""
    vocabulary, shingle_ids = np.unique(prefixes, return_inverse=True)
    prefix_ids = offsets_to_row_indices(offsets)
    n = len(offsets) - 1
    index = np.zeros((len(vocabulary), n // 64 + 1), "<u8")
    np.bitwise_or.at(
        index, (shingle_ids, prefix_ids // 64), 1 << (prefix_ids % 64).astype(np.uint64)
    )
    overlaps = np.bitwise_or.reduceat(index[shingle_ids], offsets[:-1])
    return np.unpackbits(
        overlaps.view(np.uint8), axis=1, count=n, bitorder="little"
    ).astype(bool)


def _resolve_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each digest's per-document link count and component representative (``first``)."""
    roots = connected_components(edges.select("node", "other"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    sets = members.join(roots, "node", "left").join(link_counts, "node", "left")
    sets = materialize(
        sets.select(
            "digest",
            "identity",
            coalesce("root", "node").alias("root"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    first_docs = sets.groupBy("root").agg(F.min("identity").alias("first"))
    return materialize(
        join_lookup(sets, first_docs, ["root"]).select("digest", "first", "n_links")
    )
