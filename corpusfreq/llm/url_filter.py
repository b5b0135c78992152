"""Classify URLs using a list of host and path rules, falling back to mined association rules.

FP-growth finds the token itemsets that are frequent among blocked URLs. Those that also meet the
confidence threshold on all labelled URLs become rules. Both kinds of rule are matched by an
equi-join to an index, which avoids a cross join and supports rule lists of any length.

FP-growth would enumerate all ``2**n`` itemsets of a common URL template with ``n`` tokens. For such
long URLs, itemsets are instead extended one token at a time, pruning those that cannot yield a rule.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from corpusfreq.operators.joins import join_lookup
from corpusfreq.scratch import materialize

MIN_SUPPORT = 0.01
MIN_URLS = 3
MIN_CONFIDENCE = 0.9
MINED_TOKENS = 8

# Hostname keywords that indicate gambling, pill, adult, spam and tracking sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return _part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct tokens of a URL as ``host:word``, ``path:word`` and ``query:word``."""

    def tokenize(name: str, group: int) -> Column:
        words = regexp_extract_all(lower(_part(url, group)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def generate_seed_labels(
    pages: DataFrame, words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Label an unlabelled crawl: a ``url`` is ``blocked`` if its host contains any of ``words``.

    Rules mined from these labels also capture tokens that co-occur with the seed words.
    """
    seeds = array(*(lit(f"host:{word}") for word in words))
    return pages.select(
        "url", arrays_overlap(url_tokens(col("url")), seeds).alias("blocked")
    )


def mine_rules(
    labels: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    mined_tokens: int = MINED_TOKENS,
) -> DataFrame:
    """Mine blocking rules (``tokens``, ``support``, ``confidence``) from ``url`` and ``blocked``.

    Null labels and duplicate rows are dropped. A rule's ``support`` is the number of blocked URLs
    containing all its tokens. It must reach both ``MIN_URLS`` and the ``min_support`` fraction of
    blocked URLs. Rules that are strict supersets of another rule are pruned. URLs with more than
    ``mined_tokens`` frequent tokens bypass FP-growth, which affects performance but not the result.
    """
    valid_labels = (
        labels.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    urls = materialize(
        valid_labels.select(url_tokens(col("url")).alias("url_tokens"), "blocked")
    )
    n_blocked = urls.filter("blocked").count()
    min_count = max(MIN_URLS, math.ceil(min_support * n_blocked))

    by_token = urls.select(explode("url_tokens").alias("token"), "blocked").groupBy(
        "token"
    )
    tokens = materialize(
        _compute_rule_metrics(by_token).filter(col("support") >= min_count)
    )
    baskets = _build_baskets(urls.filter("blocked"), tokens)
    is_long = size("items") > mined_tokens
    long_url_tokens = (
        baskets.filter(is_long).select(explode("items").alias("token")).distinct()
    )
    candidates = reduce(
        DataFrame.union,
        _grow_confident_itemsets(
            urls, tokens.join(long_url_tokens, "token"), min_count, min_confidence
        ),
        _mine_frequent_itemsets(baskets.filter(~is_long), min_count),
    )
    candidates = materialize(_index(candidates, tokens))

    metrics = _compute_rule_metrics(
        _match_itemsets(urls, candidates).groupBy("tokens", "token")
    ).drop("n_urls")
    rules = materialize(metrics.filter(col("confidence") >= min_confidence))
    supersets = _match_itemsets(rules.select(col("tokens").alias("url_tokens")), rules)
    redundant = supersets.filter(size("url_tokens") > size("tokens")).select(
        "url_tokens"
    )
    return materialize(rules.join(redundant.toDF("tokens"), "tokens", "anti"))


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each ``url`` by ``listed_rules``, falling back to the output of :func:`mine_rules`.

    A listed rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer
    host and then in favour of ``block``. Unmatched URLs, including nulls, are allowed.

    All rows are preserved. ``host``, ``path``, ``rule``, ``verdict``, and the highest-confidence
    ``mined_rule`` with its ``confidence`` are added or replaced; other columns pass through.
    """
    url = col("url")
    urls = materialize(
        pages.select(url)
        .distinct()
        .select(url, url_host(url).alias("host"), url_path(url).alias("path"))
    )
    listed_matches = _match_listed_rules(urls, listed_rules)
    rule_text = array_join("tokens", " & ").alias("mined_rule")
    mined_matches = _match_itemsets(
        urls.select(url, url_tokens(url).alias("url_tokens")), mined_rules
    ).select(url, struct("confidence", "support", rule_text).alias("mined"))
    matches = listed_matches.unionByName(
        mined_matches, allowMissingColumns=True
    ).groupBy(url)
    best = materialize(
        matches.agg(F.max("listed").alias("listed"), F.max("mined").alias("mined"))
    )

    fallback_verdict = when(isnull("mined"), "allow").otherwise("block")
    new_cols = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": col("listed.rule"),
        "verdict": coalesce("listed.verdict", fallback_verdict),
        "mined_rule": col("mined.mined_rule"),
        "confidence": col("mined.confidence"),
    }
    input_cols = {
        name: col("row")[name] for name in pages.columns if name.lower() not in new_cols
    }
    joined = join_lookup(
        pages.select(url, struct("*").alias("row")), best, ["url"], "left"
    )
    return joined.select(
        *(column.alias(name) for name, column in (input_cols | new_cols).items())
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _compute_rule_metrics(grouped_urls: GroupedData) -> DataFrame:
    return grouped_urls.agg(
        count("*").alias("n_urls"),
        count_if("blocked").alias("support"),
        avg(col("blocked").cast("int")).alias("confidence"),
    )


def _build_baskets(blocked_urls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Collect each URL's frequent ``tokens`` into an ``items`` array."""
    with_ids = materialize(
        blocked_urls.withColumn("url_no", monotonically_increasing_id())
    )
    exploded = with_ids.select("url_no", explode("url_tokens").alias("token"))
    by_url = join_lookup(exploded, tokens, ["token"], "semi").groupBy("url_no")
    return materialize(by_url.agg(collect_list("token").alias("items")))


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    # Subtract 0.5 so that rounding cannot raise FP-growth's minimum count.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return materialize(itemsets.select(sort_array("items").alias("tokens")))


def _grow_confident_itemsets(
    urls: DataFrame, tokens: DataFrame, min_count: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield itemsets that meet ``min_confidence``, by size, covering every rule made of ``tokens``.

    An itemset is not extended once it meets the threshold. It is pruned if its last token excluded
    no allowed URL, since any extension would have at least the same confidence without that token.
    """
    n_allowed = col("n_urls") - col("support")
    is_confident = col("confidence") >= min_confidence
    itemsets = materialize(tokens.withColumn("tokens", array("token")))
    while itemsets.count():
        yield itemsets.filter(is_confident).select("tokens")
        prefixes = itemsets.filter(~is_confident).select(
            "tokens", "token", n_allowed.alias("before")
        )
        extensions = _match_itemsets(urls, prefixes).withColumn(
            "next", explode("url_tokens")
        )
        candidates = extensions.filter(col("next") > array_max("tokens")).groupBy(
            array_append("tokens", col("next")).alias("tokens"), "token", "before"
        )
        is_viable = (col("support") >= min_count) & (n_allowed < col("before"))
        itemsets = materialize(_compute_rule_metrics(candidates).filter(is_viable))


def _index(itemsets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build an inverted index that keys each itemset by its rarest ``token``."""
    exploded = join_lookup(
        itemsets.withColumn("token", explode("tokens")), tokens, ["token"]
    )
    return exploded.groupBy("tokens").agg(
        min_by("token", struct("n_urls", "token")).alias("token")
    )


def _match_itemsets(urls: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to every itemset that is a subset of its ``url_tokens``."""
    candidates = join_lookup(
        urls.withColumn("token", explode("url_tokens")), index, ["token"]
    )
    return candidates.filter(size(array_except("tokens", "url_tokens")) == 0)


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Join each ``url`` to its matching rules, each as a ``listed`` struct that sorts by precedence.

    Each path is truncated to every prefix length in its domain's rules, and the prefix is part of
    the join key. This avoids joining the URLs of a large host to the rules for its other paths.
    """
    domain = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = listed_rules.dropna(subset=["host", "verdict"]).select(
        domain.alias("domain"), coalesce("path", lit("")).alias("prefix"), "verdict"
    )
    rules = materialize(rules)
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    by_domain = urls.withColumn("domain", explode(array_distinct(domains)))
    prefix_lengths = rules.select("domain", length("prefix").alias("cut")).distinct()
    prefixes = (
        join_lookup(by_domain, prefix_lengths, ["domain"])
        .filter(col("cut") <= length("path"))
        .select("url", "domain", left("path", "cut").alias("prefix"))
    )
    rule = concat("domain", "prefix")
    lengths = length(rule).alias("length"), length("domain").alias("depth")
    precedence = struct(*lengths, "verdict", rule.alias("rule")).alias("listed")
    return join_lookup(prefixes, rules, ["domain", "prefix"]).select("url", precedence)
