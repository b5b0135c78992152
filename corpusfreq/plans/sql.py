"""Shared DuckDB SQL fragments for the reference definitions of the queries."""

from __future__ import annotations

RANK_ORDER_BY = "ORDER BY cnt DESC, word"
DISTINCT_LINES = "(SELECT DISTINCT file_id, line_no, text FROM corpus_lines)"
CATALOGUED_LINES = "(SELECT * FROM corpus_lines LEFT JOIN corpus_files USING (file_id))"
WRITTEN_ON = "(written_at AT TIME ZONE 'UTC')::DATE"

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def token_list(text: str = "text", separators: str = r" \t\n\r\f") -> str:
    return f"regexp_extract_all({text}, '[^{separators}]+')"


def stripped(token: str) -> str:
    return rf"regexp_replace({token}, '[^\p{{L}}\p{{Nd}}]+', '', 'g')"


def lowered(token: str) -> str:
    """Return SQL that lowercases ``token``.

    DuckDB maps single characters only, so dotted capital I and final sigma are handled explicitly.
    """
    sigma_expr = (
        rf"regexp_replace({token}, '([{_CASED}])Σ([^{_CASED}]|$)', '\1ς\2', 'g')"
    )
    return f"lower(replace({sigma_expr}, 'İ', 'i' || chr(775)))"


def normalized(token: str) -> str:
    return lowered(stripped(token))


def word_list(text: str = "text") -> str:
    words = f"list_transform({token_list(text)}, lambda t: {normalized('t')})"
    return f"list_filter({words}, lambda w: w <> '')"


def tokens(lines: str = "corpus_lines") -> str:
    """Return SQL that explodes ``lines`` into one row per raw token, as ``word``."""
    return _unnest_words(token_list(), lines)


def space_tokens(lines: str = "corpus_lines") -> str:
    """Return SQL that explodes ``lines`` into one row per space-separated token, as ``word``."""
    return _unnest_words(token_list(separators=r" \n\r"), lines)


def words(lines: str = "corpus_lines") -> str:
    """Return SQL that explodes ``lines`` into one row per normalized ``word``."""
    return _unnest_words(word_list(), lines)


def count_by_word(occurrences: str, *group_cols: str) -> str:
    return f"(SELECT {', '.join([*group_cols, 'word'])}, count(*) AS cnt FROM {occurrences} GROUP BY ALL)"


def rank_by_count(counts: str, *partition_cols: str) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return f"SELECT *, row_number() OVER ({partition_clause} {RANK_ORDER_BY}) AS rnk FROM {counts}"


def _unnest_words(list_expr: str, lines: str) -> str:
    return f"""(
        SELECT * EXCLUDE (items), unnest(items) AS word, generate_subscripts(items, 1) AS place
        FROM (SELECT *, {list_expr} AS items FROM {lines}))"""


PARSED_LINES = f"""(
    SELECT *, coalesce(len(fields) % 2 = 1 OR len(list_filter(fields, lambda f, i: i % 2 = 0 AND
        NOT (regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL))) > 0,
        false) AS is_bad
    FROM (SELECT run_id, side, line_no, {token_list()} AS fields FROM count_lines))"""

PAIRS = f"""(
    SELECT run_id, side, line_no, pair_no,
           fields[2 * pair_no - 1] AS word, fields[2 * pair_no]::BIGINT AS cnt
    FROM (SELECT *, unnest(range(1, len(fields) // 2 + 1)) AS pair_no
          FROM {PARSED_LINES} WHERE NOT is_bad))"""
