"""Parse and format frequency lines: alternating words and counts, usually one pair per line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    exists,
    lit,
    regexp_like,
    struct,
    when,
    zip_with,
)

from corpusfreq.functions.text import WHITESPACE

# An optional sign followed by ASCII digits. A cast alone would also accept padded values.
INTEGER = r"\A[+-]?[0-9]+\z"


def is_simple_count_line(text: Column | str) -> Column:
    """Run a fast-path check that accepts most valid lines and never a malformed one."""
    return regexp_like(text, lit(rf"\A[^{WHITESPACE}]+\t[0-9]{{1,18}}\z"))


def format_count_line(word: Column | str = "word", cnt: Column | str = "cnt") -> Column:
    """Format a pair as ``word<TAB>count``, without quoting or escaping."""
    return concat_ws("\t", word, cnt)


def pairs_of(fields: Column | str) -> Column:
    """Parse fields into ``(word, cnt)`` structs; ``cnt`` is null if missing or not a bigint."""
    words = F.filter(fields, lambda _, index: index % 2 == 0)
    return zip_with(
        words,
        _get_count_fields(fields),
        lambda word, count: struct(
            word.alias("word"),
            when(count.rlike(INTEGER), count.try_cast("bigint")).alias("cnt"),
        ),
    )


def is_malformed(pairs: Column | str) -> Column:
    """Return whether any pair from :func:`pairs_of` has a null count; false for a null line."""
    return coalesce(exists(pairs, lambda pair: pair["cnt"].isNull()), lit(False))


def get_malformed_reason(fields: Column | str) -> Column:
    """Return the error reason for a line already known to be malformed."""
    has_non_integer = exists(
        _get_count_fields(fields), lambda count: ~count.rlike(INTEGER)
    )
    return (
        when(has_non_integer, "count is not an integer")
        .when(array_size(fields) % 2 == 1, "count is missing")
        .otherwise("count exceeds 64 bits")
    )


def _get_count_fields(fields: Column | str) -> Column:
    return F.filter(fields, lambda _, index: index % 2 == 1)
