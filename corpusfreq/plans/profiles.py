"""Data profiling and data quality queries for a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.operators import catalog, profiles
from corpusfreq.plans import sql
from corpusfreq.plans.inputs import corpus, load_deduplicated_corpus
from corpusfreq.sources.tables import load_table


def audit_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate lines per file, and whether the file is in the catalog."""
    lines, files = (
        load_table(spark, data_dir, name) for name in ("corpus_lines", "corpus_files")
    )
    return catalog.audit_corpus_lines(lines, files)


LINE_AUDIT_SQL = """
WITH lines AS (
    SELECT *, greatest(line_no, 0) - greatest(
        lag(line_no, 1, 0) OVER (PARTITION BY file_id ORDER BY line_no), 0) - 1 AS skipped
    FROM (SELECT file_id, line_no, text, count(*) AS copies FROM corpus_lines GROUP BY ALL))
SELECT file_id, bool_or(file_name IS NOT NULL) AS listed, count(line_no) AS n_lines,
       coalesce(sum(copies - 1), 0)::BIGINT AS n_repeats,
       count(line_no) FILTER (text IS NULL) AS n_null_lines,
       coalesce(sum(skipped) FILTER (skipped > 0), 0)::BIGINT AS n_missing,
       count(*) FILTER (skipped > 0) AS n_gaps
FROM lines FULL JOIN corpus_files USING (file_id) GROUP BY file_id"""


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens whose counts differ across the three tokenizers."""
    return profiles.tokenizer_comparison(corpus(spark, data_dir))


TOKENIZER_DIFFERENCES_SQL = f"""
SELECT word, count(*) FILTER (way = 1) AS whitespace_cnt, count(*) FILTER (way = 2) AS space_cnt,
       count(*) FILTER (way = 3) AS normalized_cnt
FROM (SELECT word, 1 AS way FROM {sql.tokens()}
      UNION ALL SELECT word, 2 FROM {sql.space_tokens()}
      UNION ALL SELECT word, 3 FROM {sql.words()})
GROUP BY word HAVING whitespace_cnt <> space_cnt OR whitespace_cnt <> normalized_cnt"""


def character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each character in the corpus and report how normalization treats it."""
    return profiles.character_counts(corpus(spark, data_dir))


CHARACTER_COUNTS_SQL = r"""
SELECT unicode(glyph) AS code_point, count(*) AS cnt, count(DISTINCT file_id) AS n_files,
       CASE WHEN unicode(glyph) IN (9, 10, 12, 13, 32) THEN 'separator'
            WHEN regexp_matches(glyph, '[\p{L}\p{Nd}]') THEN 'kept' ELSE 'deleted' END AS treatment
FROM (SELECT file_id, unnest(regexp_extract_all(text, '(?s).')) AS glyph FROM corpus_lines)
GROUP BY glyph"""


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, character, byte and token counts and vocabulary richness for each file."""
    raw_lines = load_table(spark, data_dir, "corpus_lines")
    return profiles.file_statistics(
        load_deduplicated_corpus(spark, data_dir), sized_like=raw_lines
    )


FILE_STATISTICS_SQL = f"""
WITH of_lines AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (n = 0) AS n_blank,
           coalesce(sum(length(text)), 0)::BIGINT AS n_chars,
           coalesce(sum(strlen(text)), 0)::BIGINT AS n_bytes,
           sum(n)::BIGINT AS n_tokens, max(n) AS max_line_tokens
    FROM (SELECT *, coalesce(len({sql.token_list()}), 0) AS n FROM {sql.DISTINCT_LINES})
    GROUP BY file_id)
SELECT file_id, n_lines, n_blank, n_chars, n_bytes, n_tokens, count(word) AS n_words,
       count(*) FILTER (cnt = 1) AS n_once, max_line_tokens,
       coalesce(max(length(word)), 0) AS max_token_chars
FROM of_lines LEFT JOIN {sql.count_by_word(sql.tokens(sql.DISTINCT_LINES), "file_id")} USING (file_id)
GROUP BY ALL"""


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact corpus and vocabulary sizes per folder and genre, per folder, and overall."""
    files = load_table(spark, data_dir, "corpus_files")
    return catalog.folder_rollup(corpus(spark, data_dir), files)


FOLDER_ROLLUP_SQL = f"""
SELECT CASE grouping(folder, genre) WHEN 0 THEN 'genre' WHEN 1 THEN 'folder' ELSE 'all' END
           AS grain,
       folder, genre, count(DISTINCT file_id) AS n_files, count(*) AS n_tokens,
       count(DISTINCT word) AS n_words
FROM {sql.words(sql.CATALOGUED_LINES)} GROUP BY ROLLUP (folder, genre) HAVING count(*) > 0"""
