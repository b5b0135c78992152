"""Line-level quality filtering: drop lines that fail a rule, flag documents with too much removed.

The line rules are Spark column expressions. Only repeated n-gram detection runs in NumPy. No
shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from corpusfreq.llm.arrays import (
    merge_intervals,
    mix,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
)
from corpusfreq.llm.frames import apply_text_udf, sanitize_text
from corpusfreq.llm.words import hash_ngrams, tokenize_whitespace

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
MAX_REMOVED_SHARE = 0.5

MAX_NOISE_SHARE = 0.1
MAX_NOTICE_CHARS = 200

# Boilerplate phrases from legal, cookie and account notices.
NOTICE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "©",
    "privacy policy",
    "terms of use",
    "terms of service",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_COUNTS_TYPE = (
    "struct<n_words: bigint, word_chars: bigint, n_repeat_words: bigint>"
)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def is_navigation(line: Column) -> Column:
    """Flag menus and breadcrumbs: two or more separators, averaging at most three words per item."""
    n_separators = _count_matches(line, r"[|»›·•>]")
    return (n_separators >= 2) & (
        _count_matches(line, r"[\p{L}\p{N}]+") <= 3 * (n_separators + 1)
    )


def is_boilerplate(line: Column) -> Column:
    """Flag short lines that contain one of the ``NOTICE_PHRASES``."""
    return (length(line) <= MAX_NOTICE_CHARS) & lower(line).rlike(
        "|".join(NOTICE_PHRASES)
    )


def has_bad_punctuation(line: Column) -> Column:
    """Flag lines with no sentence-ending punctuation, or too many symbols and exclamation marks."""
    max_symbols = greatest(length(line) * MAX_NOISE_SHARE, lit(2))
    return ~line.rlike("[.!?…。！？؟।]") | (
        _count_matches(line, "[#*$%&<>!?=~^]") > max_symbols
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": has_bad_punctuation,
}


def clean_documents(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_removed_share: float = MAX_REMOVED_SHARE,
) -> DataFrame:
    """Clean ``text`` line by line and add quality metrics. Null counts as empty and is rejected.

    Rows are processed independently. These columns are added or replaced; all others pass through:

    - ``clean_text``: the non-blank lines, deduplicated in order, that pass all of the
      ``rules``;
    - ``failed_lines``: line counts per rule, attributing each line to the first rule it fails;
    - ``lost_share``: the fraction of characters in non-blank lines that were removed;
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in
      repeated n-grams of length ``REPEAT_WINDOW``), all computed on the original text;
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` repeated;
    - ``kept``: not ``base_failed``, and ``lost_share`` is at most ``max_removed_share``.
    """

    def apply_rules(line: Column) -> Column:
        failures = (when(rule(line), name) for name, rule in rules.items())
        return struct(line.alias("text"), coalesce(*failures, lit("")).alias("failure"))

    def count_failures(rule_name: str) -> Column:
        return size(F.filter("distinct", lambda line: line.failure == rule_name))

    lines = F.filter(split(sanitize_text(), "\n"), lambda line: line.rlike(_WORD))
    evaluated_df = (
        docs.select(
            struct("*").alias("row"),
            apply_text_udf(_count_words, _WORD_COUNTS_TYPE, "text").alias("counts"),
            _count_matches(sanitize_text(), "[#*$%&|<>]").alias("n_symbols"),
            lines.alias("lines"),
        )
        .withColumn("distinct", transform(array_distinct("lines"), apply_rules))
        .withColumn(
            "passing", F.filter("distinct", lambda line: line.failure == "")["text"]
        )
    )
    counts = col("counts")
    retained_chars, total_chars = (
        length(array_join(name, "")) for name in ("passing", "lines")
    )
    removed_share = coalesce(1 - try_divide(retained_chars, total_chars), lit(0.0))
    base_failed = (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
    )
    new_cols = {
        "clean_text": array_join("passing", "\n"),
        "failed_lines": struct(*(count_failures(name).alias(name) for name in rules)),
        "lost_share": removed_share,
        "n_words": counts.n_words,
        "word_chars": counts.word_chars,
        "n_symbols": col("n_symbols"),
        "n_dup_lines": (size("lines") - size("distinct")).cast("bigint"),
        "n_repeat_words": counts.n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_share <= max_removed_share),
    }
    passthrough_cols = {
        name: col("row")[name] for name in docs.columns if name.lower() not in new_cols
    }
    return evaluated_df.select(
        *(column.alias(name) for name, column in (passthrough_cols | new_cols).items())
    )


def _count_words(texts: pa.Array) -> pa.Array:
    words = tokenize_whitespace(texts)
    ngram_hashes, ngram_bounds = hash_ngrams(
        words.hashes(), words.bounds, REPEAT_WINDOW
    )
    keys = ngram_hashes + mix(offsets_to_row_indices(ngram_bounds).astype(np.uint64))
    order = np.argsort(keys)
    occurrences = np.diff(find_run_offsets(keys[order]))
    repeat_indices = order[np.repeat(occurrences > 1, occurrences)]
    repeat_starts = concat_ranges(words.bounds[:-1], np.diff(ngram_bounds))[
        repeat_indices
    ]
    starts, ends = merge_intervals(repeat_starts, repeat_starts + REPEAT_WINDOW)
    n_repeated = np.diff(
        np.searchsorted(concat_ranges(starts, ends - starts), words.bounds)
    )

    # Count code points by subtracting UTF-8 continuation bytes, which only occur inside words.
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_starts = np.append(words.starts, len(words.data))[words.bounds]
    word_bytes = row_sums(words.ends - words.starts, words.bounds)
    word_chars = word_bytes - np.diff(np.searchsorted(continuations, text_starts))
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), word_chars, n_repeated],
        ["n_words", "word_chars", "n_repeat_words"],
    )
