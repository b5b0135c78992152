"""Queries that run the training-data operators on a table directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from corpusfreq.llm import (
    decontamination,
    html_text,
    jaccard,
    packing,
    pii,
    pii_features,
    quality,
    repeats,
    secret_scan,
    toxicity,
    url_filter,
)
from corpusfreq.llm.spans import span_summary
from corpusfreq.llm.tables import is_held_out, load, read_training_labels
from corpusfreq.sources.tables import repartition_small_scan

# Curated URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using curated rules, falling back to rules mined from the crawl."""
    pages = load(spark, sf_dir, "pages").select("page_id", "url")
    curated_rules = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    )
    mined_rules = url_filter.mine_rules(url_filter.generate_seed_labels(pages))
    return url_filter.classify_urls(pages, curated_rules, mined_rules).drop("url")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return packing.pack_documents(
        repartition_small_scan(load(spark, sf_dir, "documents"))
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component and link count (Jaccard >= 0.8 on 5-word shingles)."""
    components = jaccard.jaccard_join(load(spark, sf_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM worded)
    QUALIFY place <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents"""


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is retained after line cleaning."""
    return quality.clean_documents(
        repartition_small_scan(load(spark, sf_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited benchmark item."""
    docs, benchmark = (load(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(repartition_small_scan(docs), benchmark)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document."""
    scanned = secret_scan.scan_secrets(
        repartition_small_scan(load(spark, sf_dir, "documents"))
    )
    return scanned.select("doc_id", *span_summary(secret_scan.BASE_KINDS))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = html_text.extract_main_text(
        repartition_small_scan(load(spark, sf_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the PII detected in each document."""
    tagged = pii.find_pii(repartition_small_scan(load(spark, sf_dir, "documents")))
    return tagged.select("doc_id", *span_summary(pii_features.BASE_KINDS))


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics on removing repeated substrings of at least 400 bytes.

    ``n_repeated_words`` counts the words in repeated passages of 50 words or more, removed or not.
    """
    zero = lit(0).cast("bigint")
    n_repeated_words = aggregate(
        "word_spans", zero, lambda acc, span: acc + span.end - span.start
    )
    return repeats.remove_repeats(
        load(spark, sf_dir, "documents"), min_words=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the 20% ``held_out`` split."""
    docs = repartition_small_scan(load(spark, sf_dir, "documents"))
    return toxicity.score_toxicity(docs, read_training_labels(spark, sf_dir)).select(
        "doc_id",
        coalesce(is_held_out(), lit(False)).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
