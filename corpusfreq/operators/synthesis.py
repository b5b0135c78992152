"""Building test corpora whose word counts are known before a token is written.

The steps run in the order of this module: vocabulary, frequencies, scaling, answer, occurrences,
shuffle, lines. Each takes ``by``, the columns that tell several corpora apart. All chance comes
from a seeded hash, so the same seed gives the same corpus on any cluster and after any retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from corpusfreq.functions.numbers import (
    WIDE_DECIMAL_TYPE,
    ceil_div,
    trunc_div,
    seeded_hash,
)
from corpusfreq.functions.text import WHITESPACE
from corpusfreq.operators.counting import merge_counts
from corpusfreq.operators.expansion import repeat_rows
from corpusfreq.operators.joins import join_lookup
from corpusfreq.operators.ordering import rank_counts, with_running_totals
from corpusfreq.scratch import materialize
from corpusfreq.session import shuffle_partitions

# The standard test corpus: 707,281 words, about seven million tokens and 130 MB.
STANDARD_STEMS = (
    "cat pig dog rabbit mouse elephant panda tiger duck fish bird monkey chicken "
    "leg foot mouth hand finger toe "
    "one two three four five six seven eight nine ten"
).split()
STEMS_PER_WORD = 4
MAX_FREQUENCY = 20
MIN_TOTAL = 6_000_000
GROWTH = 1.2
LINE_WIDTH = 100_000
SEED = 42

# Four rotations already pass for a random permutation; small grids need a few more.
ROTATIONS = 8
CHUNK_TOKENS = 256


def gen_vocabulary(
    recipes: DataFrame, by: Sequence[str] = (), stems_per_word: int = STEMS_PER_WORD
) -> DataFrame:
    """Every distinct ``word`` made of ``stems_per_word`` of a row's ``stems``, repeats allowed.

    Stems that are null, empty or hold a separator are ignored. With n stems, the digits of the
    numbers below n to the power ``stems_per_word`` pick the stems in base n, so any task can
    spell any stretch of the vocabulary and no join is needed.
    """
    usable = array_distinct(
        F.filter("stems", lambda stem: stem.rlike(rf"\A[^{WHITESPACE}]+\z"))
    )
    base = array_size("stems").cast("bigint")
    place_values = [lit(1)]
    for _ in range(stems_per_word):
        place_values.append(place_values[-1] * base)
    numbered = repeat_rows(
        recipes.select(*by, usable.alias("stems")), place_values.pop(), "number"
    )
    digits = (trunc_div(col("number") - 1, value) % base for value in place_values)
    word = concat(*(col("stems")[digit] for digit in digits))
    return numbered.select(*by, word.alias("word")).distinct()


def gen_frequencies(
    vocabulary: DataFrame,
    by: Sequence[str] = (),
    max_frequency: int = MAX_FREQUENCY,
    seed: int = SEED,
) -> DataFrame:
    """Add ``cnt``, drawn for each word uniformly from 0 to ``max_frequency``, both included."""
    return vocabulary.withColumn(
        "cnt", pmod(seeded_hash(seed, *by, "word"), max_frequency + 1)
    )


def sum_planned_counts(plans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum hand-set frequencies by word, ignoring missing words and missing or negative counts."""
    return merge_counts(plans.filter((col("word") != "") & (col("cnt") >= 0)), by=by)


def scale_to_total(
    counts: DataFrame,
    by: Sequence[str] = (),
    min_total: Column | int = MIN_TOTAL,
    factor: float = GROWTH,
) -> DataFrame:
    """Multiply a group's counts by ``factor``, truncating each time, until they reach a total.

    Counts must not be negative, and a ``min_total`` column must be constant within a group. Adds
    ``n_rounds``, the multiplications done, and ``reached``. That is false for a group whose
    counts are all too small to grow; such a group stays as it is.

    Truncation leaves no closed form, but equal counts grow alike. So the growth is traced once
    per distinct count, of which a table of t tokens has at most about the square root of 2t.
    """
    if factor <= 1:
        raise ValueError(f"factor must be above 1, not {factor}")
    counts = materialize(counts.withColumn("_target", lit(min_total).cast("bigint")))
    spectrum = counts.groupBy(*by, "_target", "cnt").agg(count("*").alias("n_words"))
    if by:
        # Tracing multiplies the rows, which adaptive coalescing cannot foresee.
        spectrum = spectrum.repartition(shuffle_partitions(counts.sparkSession), *by)
    outcome = materialize(_build_scaled_count_lookup(spectrum, by, factor))
    scaled = join_lookup(counts, outcome, [*by, "cnt"])
    return scaled.withColumn("cnt", col("_grown")).drop("_grown", "_target")


def find_groups_below_total(scaled: DataFrame, by: Sequence[str]) -> DataFrame:
    """The groups that :func:`scale_to_total` could not grow, with the ``n_tokens`` they have."""
    return (
        scaled.filter(~col("reached")).groupBy(*by).agg(F.sum("cnt").alias("n_tokens"))
    )


def _build_scaled_count_lookup(
    spectrum: DataFrame, by: Sequence[str], factor: float
) -> DataFrame:
    """Map each distinct count to its value at the first step where its group is large enough."""
    group = Window.partitionBy(*by)
    target = col("_target")

    def is_enough(value: str, rows: WindowSpec) -> Column:
        return (
            F.sum(col(value).cast(WIDE_DECIMAL_TYPE) * col("n_words")).over(rows)
            >= target
        )

    def extend(path: Column, _: Column) -> Column:
        last = element_at(path, -1)
        return array_append(
            path, when(last < target, floor(last * factor)).otherwise(last)
        )

    # Any count that grows at all passes the target on its own within this many steps.
    horizon = ceil(log(float(factor), target)).cast("int") + 1
    can_grow = bool_or(floor(col("cnt") * factor) > col("cnt")).over(group)
    steps = when(~is_enough("cnt", group) & can_grow, horizon).otherwise(0)
    start = array(col("cnt").cast("bigint"))
    path = aggregate(array_repeat(lit(0), "_steps"), start, extend)
    first_enough = F.min(when(col("reached"), col("_step"))).over(group)
    return (
        spectrum.withColumn("_steps", steps)
        .select("*", posexplode(path).alias("_step", "_grown"))
        .withColumn(
            "reached", is_enough("_grown", group.orderBy("_step").rangeBetween(0, 0))
        )
        .withColumn("n_rounds", coalesce(first_enough, lit(0)).cast("bigint"))
        .filter(col("_step") == col("n_rounds"))
        .select(*by, "cnt", "_grown", "n_rounds", "reached")
    )


def rank_expected_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ranked list that counting the corpus must give: every word that occurs at all."""
    return rank_counts(counts.filter(col("cnt") != 0), by)


def expand_counts(counts: DataFrame) -> DataFrame:
    """The inverse of counting: one row per occurrence, with ``occ`` from 1 to ``cnt``."""
    return repeat_rows(counts, col("cnt"), "occ").drop("cnt")


def shuffle_tokens(
    counts: DataFrame, by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Like :func:`expand_counts`, with ``pos``, from 0, in a random permutation of the group.

    No occurrence is sorted or shuffled. In word order they fill a square grid row by row. Then
    each row is rotated by a random amount, then each column, and so on in turn (a Feistel
    network). Rotations move no two occurrences to one cell, and each can work out its own path.
    """
    ends = with_running_totals(
        counts, ["word"], {"_end": col("cnt")}, by, {"_end": "_size"}
    )
    size, side, row, column = map(col, ["_size", "_side", "_row", "_column"])
    starts = ends.withColumns(
        {"_start": col("_end") - col("cnt"), "_side": ceil(sqrt(size))}
    )
    cell = col("_start") + col("occ") - 1
    grid = expand_counts(starts).withColumns(
        {"_row": trunc_div(cell, side), "_column": cell % side}
    )
    # The last row may be short, and with it some of the columns.
    row_length = least(side, size - row * side)
    column_height = ceil_div(size - column, side)

    def rotated(place: Column, line: Column, length: Column, turn: int) -> Column:
        return (place + pmod(seeded_hash(seed, *by, lit(turn), line), length)) % length

    for turn in range(0, ROTATIONS, 2):
        grid = grid.withColumn("_column", rotated(column, row, row_length, turn))
        grid = grid.withColumn("_row", rotated(row, column, column_height, turn + 1))
    # A filter on a plain column would be pushed below the rotations and double in size with each.
    pos = explode(array(row * side + column))
    return grid.select(*counts.drop("cnt").columns, "occ", pos.alias("pos"))


def pack_lines(
    sequence: DataFrame, by: Sequence[str] = (), width: Column | int = LINE_WIDTH
) -> DataFrame:
    """Join tokens into ``text`` in ``pos`` order, each followed by one space.

    Line 0 holds position 0 alone and each later line the next ``width`` positions, so ``width``
    bounds what one group collects. Null words and negative positions are left out.
    """
    if isinstance(width, int) and width < 2:
        raise ValueError(f"width must be at least 2, not {width}")
    tokens = sequence.filter(col("word").isNotNull() & (col("pos") >= 0))
    line = [*by, "line_no"]
    placed = tokens.withColumn("line_no", ceil_div(col("pos"), width)).repartition(
        *line
    )
    # Loose tokens take far more memory than their text, so short stretches are joined first.
    stretches = placed.groupBy(
        trunc_div(col("pos"), CHUNK_TOKENS).alias("stretch"), *line
    ).agg(
        count("*").alias("n_tokens"), _concat_ordered("word", order="pos").alias("text")
    )
    return stretches.groupBy(*line).agg(
        F.sum("n_tokens").alias("n_tokens"),
        concat(_concat_ordered("text", order="stretch"), lit(" ")).alias("text"),
    )


def _concat_ordered(column: str, order: str) -> Column:
    return array_join(sort_array(collect_list(struct(order, column)))[column], " ")


def compose_corpus(
    counts: DataFrame,
    by: Sequence[str] = (),
    width: Column | int = LINE_WIDTH,
    seed: int = SEED,
) -> DataFrame:
    """The lines of a shuffled corpus that holds each word ``cnt`` times.

    They are checkpointed, since sorting them for writing would otherwise pack them twice.
    """
    return materialize(pack_lines(shuffle_tokens(counts, by, seed), by, width))
