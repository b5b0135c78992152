"""N-grams, concordances and co-occurrence counts of normalized words.

Sliding windows are built by zipping a line's word array with shifted copies of itself, so the work
is linear in the line length and tokens are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    posexplode,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from corpusfreq.functions.numbers import sum_or_zero
from corpusfreq.functions.text import Tokenizer, has_word, normalize
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import (
    ranking,
    secondary_sort_unmaterialized,
    with_lag_lead,
    with_position,
    with_lags,
)
from corpusfreq.operators.tokens import deduplicate_lines
from corpusfreq.scratch import materialize, materialize_to_parquet
from corpusfreq.session import sized_for_text

LINE_KEY = ("file_id", "line_no")


def ngram_counts(
    lines: DataFrame, sizes: Sequence[int] = (2, 3), min_count: int = 2
) -> DataFrame:
    """Count and rank, for each size ``n``, the n-grams that occur at least ``min_count`` times.

    Lines are deduplicated on ``file_id`` and ``line_no``, and a file's words form one sequence.
    N-grams within a line are counted in place. For those that span line boundaries, only the first
    and last few words of each line go through the sort.
    """
    reach = max(sizes) - 1
    words = Tokenizer.NORMALIZED.tokens("text")
    line_words = deduplicate_lines(lines).select(
        concat(_null_array(reach), words).alias("words")
    )
    segments = line_words.withColumn("is_seam", lit(False)).union(
        _get_line_boundary_words(lines, reach)
    )
    windows, word_cols = _explode_sliding_windows(segments, reach + 1)

    def build_ngram(n: int) -> Column:
        should_count = ~col("is_seam") | (col("place") < n - 1)
        text = when(
            word_cols[-n].isNotNull() & should_count, concat_ws(" ", *word_cols[-n:])
        )
        return struct(lit(n).alias("n"), text.alias("phrase"))

    ngrams = windows.select(inline(array(*map(build_ngram, sizes)))).dropna()
    counts = ngrams.groupBy("n", "phrase").agg(count("*").alias("cnt"))
    frequent_ngrams = counts.filter(col("cnt") >= min_count)
    with sized_for_text(lines):
        return with_position(frequent_ngrams, ranking("phrase"), ["n"], "rnk")


def concordance(lines: DataFrame, reach: int = 5) -> DataFrame:
    """Build a keyword-in-context (KWIC) index of the tokens that normalize to a ``word``.

    Each token gets up to ``reach`` tokens of left and right context from its file. Lines are
    deduplicated on ``file_id`` and ``line_no``. ``seq`` numbers a word's occurrences by
    ``right_text`` and then by position, so that similar usages sort together.

    The result repeats each token many times, so its rows are never materialized or shuffled. Only
    their sort keys are shuffled, once. The sequence numbers are then joined back to the lines,
    which are exploded last.
    """
    with sized_for_text(lines):
        segments = materialize_to_parquet(_with_context(lines, reach))
        n_tokens = segments.agg(sum_or_zero("n_tokens")).first()[0]
        order = ["right_text", *LINE_KEY, "token_no"]
        numbered = secondary_sort_unmaterialized(
            _explode_occurrences(segments, reach), ["word"], order, n_tokens
        )
        seq_array = sort_array(collect_list(struct("token_no", "seq")))["seq"]
        line_seqs = (
            numbered.repartition(*LINE_KEY)
            .groupBy(*LINE_KEY)
            .agg(seq_array.alias("seq"))
        )
        joined = materialize_to_parquet(
            segments.join(materialize_to_parquet(line_seqs), list(LINE_KEY))
        )
    return _explode_occurrences(joined, reach, "seq").filter(has_word("token"))


def count_cooccurrences(lines: DataFrame, reach: int) -> DataFrame:
    """Count word pairs (``word_a`` < ``word_b``) at most ``reach`` positions apart in a line."""
    words = concat(Tokenizer.NORMALIZED.tokens("text"), _null_array(reach))
    padded = lines.select(words.alias("words"))
    windows, (word, *next_words) = _explode_sliding_windows(padded, reach + 1)
    cooccurrences = windows.select(
        word.alias("word"), explode(array(*next_words)).alias("other")
    )
    pair_key = [
        least("word", "other").alias("word_a"),
        greatest("word", "other").alias("word_b"),
    ]
    non_self_pairs = cooccurrences.filter(col("word") != col("other"))
    return non_self_pairs.groupBy(*pair_key).agg(count("*").alias("cnt"))


def word_cooccurrence(
    lines: DataFrame, reach: int = 3, min_count: int = 5
) -> DataFrame:
    """Return the word pairs that co-occur at least ``min_count`` times, with their ``lift``.

    Per-word co-occurrence totals come from a second pass over the text. This costs about as much
    as a word count and avoids materializing the many rare pairs.
    """
    pairs = frequent_pairs = materialize(
        count_cooccurrences(lines, reach).filter(col("cnt") >= min_count)
    )
    word_totals = materialize(_count_cooccurrences_per_word(lines, reach))
    grand_total = word_totals.agg(F.sum("meetings")).scalar()
    frequent_words = word_totals.filter(col("meetings") >= min_count)
    for side in "ab":
        side_totals = frequent_words.toDF(f"word_{side}", f"meetings_{side}")
        pairs = join_lookup(
            pairs, side_totals, [f"word_{side}"], keys_like=frequent_pairs
        )
    marginal_product = col("meetings_a").cast("double") * col("meetings_b")
    lift = col("cnt").cast("double") * grand_total / marginal_product
    return pairs.select("word_a", "word_b", "cnt", lift.alias("lift"))


def _with_context(lines: DataFrame, reach: int) -> DataFrame:
    """Return each line's ``n_tokens`` and its tokens with ``reach`` context tokens on each side.

    The tokens are joined by single spaces into ``stretch``. Context beyond the start or end of the
    file is padded with empty tokens.
    """
    non_blank_lines = deduplicate_lines(lines).filter(
        Tokenizer.WHITESPACE.n_tokens("text") > 0
    )
    tokens = Tokenizer.WHITESPACE.tokens("text")
    numbered = (
        with_position(non_blank_lines, LINE_KEY)
        .withColumn("tokens", tokens)
        .drop("text")
    )
    offsets = range(1, reach + 1)
    lags = {f"before_{n}": (_last(col("tokens"), reach), -n) for n in reversed(offsets)}
    leads = {f"after_{n}": (F.slice("tokens", 1, reach), n) for n in offsets}
    padded = concat(
        _last(concat(_null_array(reach), _concat_arrays(lags)), reach),
        "tokens",
        F.slice(concat(_concat_arrays(leads), _null_array(reach)), 1, reach),
    )
    return with_lag_lead(numbered, ["file_id"], lags | leads).select(
        *LINE_KEY,
        array_size("tokens").alias("n_tokens"),
        array_join(padded, " ", "").alias("stretch"),
    )


def _explode_occurrences(
    segments: DataFrame, reach: int, *per_token_cols: str
) -> DataFrame:
    """Explode the output of :func:`_with_context` into one row per token.

    Each row also gets the token's element from every array column in ``per_token_cols``.
    """
    padded = segments.select(
        *LINE_KEY, *per_token_cols, split("stretch", " ").alias("words")
    )
    windows, token_cols = _explode_sliding_windows(
        padded, 2 * reach + 1, *per_token_cols
    )
    return windows.select(
        *LINE_KEY,
        (col("place") + 1).cast("bigint").alias("token_no"),
        token_cols[reach].alias("token"),
        normalize(token_cols[reach]).alias("word"),
        ltrim(concat_ws(" ", *token_cols[:reach])).alias("left_text"),
        rtrim(concat_ws(" ", *token_cols[reach + 1 :])).alias("right_text"),
        *(col("run")[name].alias(name) for name in per_token_cols),
    )


def _count_cooccurrences_per_word(lines: DataFrame, reach: int) -> DataFrame:
    words = concat(
        _null_array(reach), Tokenizer.NORMALIZED.tokens("text"), _null_array(reach)
    )
    windows, word_cols = _explode_sliding_windows(
        lines.select(words.alias("words")), 2 * reach + 1
    )
    word = word_cols.pop(reach)
    n_cooccurrences = sum(when(other != word, 1).otherwise(0) for other in word_cols)
    return windows.groupBy(word.alias("word")).agg(
        F.sum(n_cooccurrences).alias("meetings")
    )


def _get_line_boundary_words(lines: DataFrame, reach: int) -> DataFrame:
    """Return each line's first ``reach`` words, prefixed with the ``reach`` words before them."""
    tokenized = lines.filter(has_word("text")).withColumn(
        "words", Tokenizer.NORMALIZED.tokens("text")
    )
    head = F.slice("words", 1, reach)
    tail = _last(col("words"), reach)
    line_ends = tokenized.select(*LINE_KEY, head.alias("head"), tail.alias("tail"))
    lag_cols = [f"earlier_{lag}" for lag in range(1, reach + 1)]
    numbered = with_position(line_ends.distinct(), LINE_KEY)
    left_context = _last(
        concat(_null_array(reach), _concat_arrays(lag_cols[::-1])), reach
    )
    return with_lags(numbered, ["file_id"], col("tail"), lag_cols).select(
        concat(left_context, "head").alias("words"), lit(True).alias("is_seam")
    )


def _concat_arrays(array_cols: Iterable[str]) -> Column:
    return concat(
        _null_array(0), *(coalesce(name, _null_array(0)) for name in array_cols)
    )


def _explode_sliding_windows(
    df: DataFrame, width: int, *extra_cols: str
) -> tuple[DataFrame, list[Column]]:
    """Explode ``words`` into one row per sliding window of ``width`` consecutive words.

    Returns the exploded DataFrame, with the window index in ``place``, and one column per word in
    the window. Each array column in ``extra_cols`` must have one element per window, which becomes
    a field of the ``run`` struct.
    """
    names = [f"word_{offset}" for offset in range(width)]
    n_windows = array_size("words") - (width - 1)
    shifted = (
        F.slice("words", start, n_windows).alias(name)
        for start, name in enumerate(names, 1)
    )
    zipped = arrays_zip(*shifted, *extra_cols)
    windows = df.select("*", posexplode(zipped).alias("place", "run")).drop(
        "words", *extra_cols
    )
    return windows, [col("run")[name] for name in names]


def _null_array(n: int) -> Column:
    return array_repeat(lit(None).cast("string"), n)


def _last(words: Column, n: int) -> Column:
    return F.slice(words, greatest(array_size(words) - n + 1, lit(1)), n)
