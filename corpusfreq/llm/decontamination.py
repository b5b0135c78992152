"""Detect exact or edited copies of benchmark items in training documents by seeded alignment.

1. Scan the corpus for the frequencies of the benchmark's words. An item's *seeds* are its word
   n-grams that are unlikely to occur by chance and are shared with few other items.
2. Scan again to extract the *passages* around candidate seed matches. The rest of the corpus is
   never shuffled. A text with many seeds, such as a dump of the benchmark, yields many overlapping
   passages of bounded length.
3. Join the deduplicated passages to items on their seeds. Each item gets a Smith-Waterman score
   against the window of words that an alignment through one of its seeds can span.

The benchmark can be any size, since only Bloom filters of bounded size are sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    percent_rank,
    posexplode,
    size,
    struct,
    xxhash64,
)

from corpusfreq.llm.arrays import (
    sizes_to_offsets,
    chunks,
    offsets_to_row_indices,
    concat_ranges,
)
from corpusfreq.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    drop_documents,
    map_chunks,
    sanitize_text,
)
from corpusfreq.llm.hash_filter import build_filter, passing
from corpusfreq.llm.words import tokenize_normalized, hash_ngrams
from corpusfreq.operators.joins import join_lookup
from corpusfreq.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# Maximum document words spanned per item word: the match plus the gaps its score can offset.
REACH_PER_WORD = 1 + MATCH // -GAP

SEED_WORDS = 3
RARE_CHANCE = 1e-9
MIN_SIMILARITY = 0.45

# Shorter matches occur by chance; longer matches count as leaks regardless of item length.
FEWEST_WORDS, ENOUGH_WORDS = 8, 13

_ITEMS_SCHEMA = (
    "item_id bigint, item bigint, item_words array<bigint>, grams array<bigint>"
)
_PASSAGES_SCHEMA = (
    "doc_id bigint, text_hash bigint, "
    "words array<bigint>, grams array<bigint>, places array<bigint>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Summarize the leaks found by :func:`align_items` for each input row.

    Returns ``doc_id``, ``contaminated``, ``n_items`` (the number of leaked items), their highest
    ``similarity`` (0 if none) and the corresponding ``item_id`` (the smallest on a tie).
    """
    leaks = align_items(docs, benchmark, min_similarity, seed_words).filter("is_leak")
    leak_stats = leaks.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
    )
    joined = join_lookup(
        docs.select(*document_key()), materialize(leak_stats), DOCUMENT_KEY, "left"
    )
    return joined.select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        "n_items",
        "similarity",
        "item_id",
    ).fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop documents in which :func:`align_items` finds a leak, preserving all columns."""
    return drop_documents(
        docs, align_items(docs, benchmark, min_similarity).filter("is_leak")
    )


def align_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Score each ``benchmark`` item (``item_id``, ``text``) against documents with a seed match.

    Case and punctuation are ignored. Null texts and texts shorter than ``seed_words`` words never
    match. Duplicate rows count once, and other columns are ignored. Returns ``doc_id``,
    ``text_hash``, ``item_id``, ``similarity`` (the best local alignment score as a fraction of an
    exact match's score) and ``is_leak``. The leak threshold is ``min_similarity``, clamped between
    the scores of ``FEWEST_WORDS`` (or the whole item, if shorter) and ``ENOUGH_WORDS`` matches.
    """
    items = materialize(_hash_items(benchmark, seed_words))
    texts = docs.select(*document_key(), sanitize_text().alias("text"))
    seeds = materialize(_select_rare_seeds(items, texts, seed_words))
    max_reach = seeds.agg(F.max("reach")).first()[0] or 0
    doc_passages = _extract_seeded_passages(
        texts, build_filter(seeds, "gram"), seed_words, max_reach
    )
    doc_passages = materialize(
        doc_passages.withColumn("passage", xxhash64("words", "places"))
    )

    unique_passages = materialize(
        doc_passages.drop(*DOCUMENT_KEY).dropDuplicates(["passage"])
    )
    pairs = materialize(_build_candidate_pairs(unique_passages, seeds))
    scores = join_lookup(pairs, items.drop("grams"), ["item"]).select(
        "passage",
        "item",
        "item_id",
        size("item_words").alias("n_words"),
        arrow_udf(_align, "bigint")("item_words", "words").alias("score"),
    )

    doc_scores = join_lookup(
        doc_passages.select(*DOCUMENT_KEY, "passage"), materialize(scores), ["passage"]
    )
    grouped_scores = doc_scores.groupBy(*DOCUMENT_KEY, "item", "item_id", "n_words")
    matched_words = F.max("score") / MATCH
    n_words = col("n_words")
    threshold = greatest(n_words * min_similarity, lit(FEWEST_WORDS))
    return grouped_scores.agg(
        (matched_words / n_words).alias("similarity"),
        (matched_words >= least(threshold, n_words, lit(ENOUGH_WORDS))).alias(
            "is_leak"
        ),
    ).drop("item", "n_words")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> int:
    """Return the best local alignment score, using a running maximum for gaps within a row."""
    row = np.zeros(len(passage) + 1, np.int64)
    best_score = 0
    gap_penalties = GAP * np.arange(len(row))
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best_score = max(best_score, row.max())
    return int(best_score)


def _align(items: pa.Array, passages: pa.Array) -> pa.Array:
    pairs = (
        (item.values.to_numpy(), words.values.to_numpy())
        for item, words in zip(items, passages)
    )
    return pa.array([smith_waterman(*pair) for pair in pairs], pa.int64())


def _to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def _hash_items(benchmark: DataFrame, n: int) -> DataFrame:
    def hash_items(batch: pa.RecordBatch) -> dict:
        words = tokenize_normalized(batch["text"])
        hashes = words.hashes()
        return {
            "item_id": batch["item_id"],
            "item": batch["item"],
            "item_words": _to_list_array(hashes, words.bounds),
            "grams": _to_list_array(*hash_ngrams(hashes, words.bounds, n)),
        }

    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    return map_chunks(
        items.withColumn("item", xxhash64("item_id", "text")), hash_items, _ITEMS_SCHEMA
    )


def _select_rare_seeds(items: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """Return ``(gram, item, reach)`` for all rare n-grams, always including each item's rarer half.

    Rarity is estimated from unigram counts. Using the n-gram's own count would make the most
    frequently leaked items the least likely to be detected.
    """
    vocabulary = materialize(
        items.select(explode("item_words").alias("word")).distinct()
    )
    counts = materialize(_count_words(texts, build_filter(vocabulary, "word")))
    n_words = counts.agg(F.sum("cnt")).first()[0] or 0

    ngrams = items.select(
        "item", "item_words", posexplode("grams").alias("place", "gram")
    ).select(
        "item",
        "gram",
        (REACH_PER_WORD * size("item_words")).alias("reach"),
        F.slice("item_words", col("place") + 1, n).alias("words"),
    )
    ngrams = materialize(ngrams.distinct())
    with_item_counts = join_lookup(
        ngrams, ngrams.groupBy("gram").agg(count("*").alias("n_items")), ["gram"]
    )
    ngram_words = with_item_counts.select(
        "item", "gram", "reach", "n_items", explode("words").alias("word")
    )
    log_frequency = log((coalesce("cnt", lit(0)) + 1) / (n_words + 1))
    log_probs = (
        join_lookup(ngram_words, counts, ["word"], "left")
        .groupBy("item", "gram", "reach", "n_items")
        .agg(F.round(F.sum(log_frequency) + n * log("n_items"), 6).alias("log_chance"))
    )
    rarity_rank = percent_rank().over(
        Window.partitionBy("item").orderBy("n_items", "log_chance")
    )
    is_rare = (col("log_chance") <= math.log(RARE_CHANCE)) | (col("place") <= 0.5)
    return (
        log_probs.withColumn("place", rarity_rank)
        .filter(is_rare)
        .select("gram", "item", "reach")
    )


def _count_words(texts: DataFrame, bloom_filter: np.ndarray) -> DataFrame:
    """Return ``(word, cnt)`` for words that pass the Bloom filter, counting the rest under null."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = []
            for row_slice in chunks(batch["text"]):
                hashes = (
                    tokenize_normalized(batch["text"][row_slice])
                    .hashes()
                    .view(np.int64)
                )
                words, counts = np.unique(
                    hashes[passing(bloom_filter, hashes)], return_counts=True
                )
                words = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
                chunk_counts.append(
                    pa.table(
                        [words, np.append(counts, len(hashes) - counts.sum())],
                        ["word", "n"],
                    )
                )
            if chunk_counts:
                totals = (
                    pa.concat_tables(chunk_counts)
                    .group_by("word", False)
                    .aggregate([("n", "sum")])
                )
                yield from totals.rename_columns({"n_sum": "cnt"}).to_batches()

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word bigint, cnt bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def _extract_seeded_passages(
    texts: DataFrame, seed_filter: np.ndarray, n: int, reach: int
) -> DataFrame:
    """Extract passages of the ``words`` within ``reach`` of n-grams that pass the Bloom filter.

    ``places`` holds the positions of those n-grams in the passage. They are at most ``reach``
    apart, so a passage has at most ``3 * reach`` words.
    """

    def extract_passages(batch: pa.RecordBatch) -> dict:
        words = tokenize_normalized(batch["text"])
        hashes, offsets = words.hashes(), words.bounds
        ngrams, ngram_offsets = hash_ngrams(hashes, offsets, n)
        hits = passing(seed_filter, ngrams)
        row_indices = np.searchsorted(ngram_offsets, hits, side="right") - 1
        positions = hits - ngram_offsets[row_indices] + offsets[row_indices]
        # Add a gap of `reach` between documents so that a passage never spans two of them.
        hit_offsets = _group_nearby_positions(positions + row_indices * reach, reach)
        first_hits = hit_offsets[:-1]
        last_hits = hit_offsets[1:] - 1
        row_indices = row_indices[first_hits]
        starts = np.maximum(positions[first_hits] - reach, offsets[row_indices])
        sizes = (
            np.minimum(positions[last_hits] + reach, offsets[row_indices + 1]) - starts
        )
        return {
            **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
            "words": _to_list_array(
                hashes[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
            ),
            "grams": _to_list_array(ngrams[hits], hit_offsets),
            "places": _to_list_array(
                positions - starts[offsets_to_row_indices(hit_offsets)], hit_offsets
            ),
        }

    return map_chunks(texts, extract_passages, _PASSAGES_SCHEMA)


def _group_nearby_positions(places: np.ndarray, width: int) -> np.ndarray:
    """Split sorted positions into groups spanning at most ``width`` and return their offsets."""
    offsets = [0]
    while offsets[-1] < len(places):
        offsets.append(places.searchsorted(places[offsets[-1]] + width, side="right"))
    return np.array(offsets)


def _build_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(passage, item)`` pairs that share a seed, with the window of ``words`` to align."""
    hits = passages.select("passage", inline(arrays_zip("grams", "places")))
    seed_matches = join_lookup(hits.toDF("passage", "gram", "place"), seeds, ["gram"])
    pos = col("place").cast("int")
    reach = col("reach")
    pairs = seed_matches.groupBy("passage", "item").agg(
        greatest(F.min(pos - reach), lit(0)).alias("start"),
        F.max(pos + reach).alias("end"),
    )
    window_words = F.slice("words", col("start") + 1, col("end") - col("start"))
    return pairs.join(passages, "passage").select(
        "passage", "item", window_words.alias("words")
    )
