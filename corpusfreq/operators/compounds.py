"""Dictionary-based segmentation of compound words.

Each distinct word is segmented once. Its substrings are joined to the dictionary, which can
therefore be any size, and only choosing among a word's matched segments runs in Python.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    left,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    substring,
    when,
)

from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import rank_counts
from corpusfreq.scratch import materialize


def split_compounds(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Split each ``word`` into the fewest dictionary entries, and rank the segments by count.

    Ties are broken by the longest first segment, then the longest second, and so on. Dictionary
    entries and words that cannot be split are left intact. ``piece_cnt`` is the portion of ``cnt``
    that comes from splitting longer words.
    """
    words = materialize(counts.withColumn("word_no", monotonically_increasing_id()))
    segmented = words.join(
        _find_dictionary_spans(words, dictionary.select("word")), "word_no", "left"
    )
    segmented = segmented.select(
        "cnt", _segment_word(col("word"), col("places")).alias("pieces")
    )
    piece_cnt = when(size("pieces") > 1, col("cnt")).otherwise(0).alias("piece_cnt")
    grouped = segmented.select(
        explode("pieces").alias("word"), "cnt", piece_cnt
    ).groupBy("word")
    return rank_counts(
        grouped.agg(*(F.sum(name).alias(name) for name in ("cnt", "piece_cnt")))
    )


def _find_dictionary_spans(words: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``[start, end]`` spans of dictionary matches as ``places``, per ``word_no``."""
    # Safe to collect: there are fewer distinct lengths than sqrt(2 * total dictionary characters).
    lengths = (
        entries.filter(col("word") != "").agg(collect_set(F.length("word"))).first()[0]
    )
    start = explode(sequence(lit(0), greatest(F.length("word") - 1, lit(0))))
    suffix = substring("word", col("start") + 1, max(lengths, default=0))
    suffixes = words.withColumn("start", start).select(
        "word_no", "start", suffix.alias("tail")
    )
    valid_lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda length: length <= F.length("tail")
    )
    candidates = suffixes.withColumn("length", explode(valid_lengths)).select(
        "word_no", "start", "length", left("tail", "length").alias("word")
    )
    span = array("start", col("start") + col("length"))
    matches = join_lookup(candidates, entries, ["word"], "semi")
    return matches.groupBy("word_no").agg(collect_list(span).alias("places"))


def _segment_word(word_col: Column, spans_col: Column) -> Column:
    def segment(text: str, spans: list[list[int]]) -> list[str]:
        # Iterate right to left, trying the longest span at each start first so that it wins ties.
        min_segments, best_end = {len(text): 0}, {}
        for start, end in sorted(spans, reverse=True):
            if end in min_segments and min_segments[end] + 1 < min_segments.get(
                start, len(text) + 1
            ):
                min_segments[start], best_end[start] = min_segments[end] + 1, end
        segments, start = [], 0
        while start in best_end:
            segments.append(text[start : best_end[start]])
            start = best_end[start]
        return segments or [text]

    def segment_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [segment(text, spans or []) for text, spans in pairs], pa.list_(pa.string())
        )

    return arrow_udf(segment_batch, "array<string>")(word_col, spans_col)
