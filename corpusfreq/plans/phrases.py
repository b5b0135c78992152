"""N-gram, concordance and word co-occurrence queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusfreq.operators import centrality, phrases
from corpusfreq.plans import sql
from corpusfreq.plans.inputs import corpus

_NUMBERED_ROWS = "(SELECT row_number() OVER () AS row_id, text FROM corpus_lines)"
_COOCCURRENCES = f"""(
    SELECT least(word, other) AS word_a, greatest(word, other) AS word_b, distance
    FROM (SELECT word, unnest(others) AS other, generate_subscripts(others, 1) AS distance
          FROM (SELECT word, [lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w]
                                 AS others
                FROM {sql.words(_NUMBERED_ROWS)} WINDOW w AS (PARTITION BY row_id ORDER BY place)))
    WHERE word <> other)"""


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank recurring bigrams and trigrams, including those that span lines."""
    return phrases.ngram_counts(corpus(spark, data_dir))


PHRASE_COUNTS_SQL = f"""
WITH runs AS (
    SELECT word || ' ' || lead(word, 1) OVER w AS two, two || ' ' || lead(word, 2) OVER w AS three
    FROM {sql.words(sql.DISTINCT_LINES)} WINDOW w AS (PARTITION BY file_id ORDER BY line_no, place))
SELECT n, phrase, count(*) AS cnt,
       row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, phrase) AS rnk
FROM (SELECT 2 AS n, two AS phrase FROM runs UNION ALL SELECT 3, three FROM runs)
WHERE phrase IS NOT NULL GROUP BY n, phrase HAVING count(*) >= 2"""


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each word's occurrences with five tokens on either side, numbered by right context."""
    return phrases.concordance(corpus(spark, data_dir))


CONCORDANCE_SQL = f"""
WITH uses AS (
    SELECT file_id, line_no, place AS token_no, word AS token,
           string_agg(word, ' ') OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS left_text,
           string_agg(word, ' ') OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS right_text
    FROM {sql.tokens(sql.DISTINCT_LINES)}
    WINDOW w AS (PARTITION BY file_id ORDER BY line_no, place))
SELECT *,
       row_number() OVER (PARTITION BY word ORDER BY right_text, file_id, line_no, token_no) AS seq
FROM (SELECT file_id, line_no, token_no, token, {sql.normalized("token")} AS word,
             coalesce(left_text, '') AS left_text, coalesce(right_text, '') AS right_text FROM uses)
WHERE word <> ''"""


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs that frequently co-occur within three positions, with their lift."""
    return phrases.word_cooccurrence(corpus(spark, data_dir))


COOCCURRENCE_SQL = f"""
WITH pairs AS (SELECT word_a, word_b, count(*) AS cnt FROM {_COOCCURRENCES} GROUP BY ALL),
totals AS (
    SELECT word, sum(cnt) AS n FROM (SELECT unnest([word_a, word_b]) AS word, cnt FROM pairs)
    GROUP BY word)
SELECT word_a, word_b, cnt, 2 * cnt * (SELECT sum(cnt) FROM pairs) / (a.n * b.n) AS lift
FROM pairs JOIN totals a ON a.word = word_a JOIN totals b ON b.word = word_b WHERE cnt >= 5"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's weighted PageRank in the graph of adjacent words."""
    return centrality.word_graph_rank(
        phrases.count_cooccurrences(corpus(spark, data_dir), reach=1)
    )


WORD_CENTRALITY_SQL = f"""
WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT word, other, count(*) AS cnt, sum(count(*)) OVER (PARTITION BY word) AS strength
    FROM (SELECT unnest([word_a, word_b]) AS word, unnest([word_b, word_a]) AS other
          FROM {_COOCCURRENCES} WHERE distance = 1)
    GROUP BY word, other),
scores(step, word, score) AS (
    SELECT DISTINCT 0, word, 1::DOUBLE FROM arcs
    UNION ALL
    SELECT step + 1, other, 0.15 + 0.85 * sum(score * cnt / strength)
    FROM scores JOIN arcs USING (word) WHERE step < 20 GROUP BY step, other)
SELECT word, strength::BIGINT AS strength, score
FROM scores JOIN (SELECT DISTINCT word, strength FROM arcs) USING (word) WHERE step = 20"""
