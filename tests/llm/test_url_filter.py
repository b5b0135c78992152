import random
import re
from collections import Counter
from itertools import combinations

import pytest

from corpusfreq.llm import queries, url_filter
from tests.helpers import executed_plans, make_df, sort_rows, read_records, rows
from tests.llm.brute_force import ASCII_LOWER
from tests.llm.made_up import with_clashing_columns

LABELS_SCHEMA = "url string, blocked boolean"
LONG_PATH = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://a.net",
    "http://a.net?x=/",
    "http://internet/x",
    "HTTP://Www.EXAMPLE.Net/en/A#b?c",
    "http://badexample.net/en/",
    "http://example.net/EN/",
    "http://example.net:80/en/",
    "http://example.net./en/",
    "http://É.org/fr/\nx?u=http://a.net/",
    "a/b?c://example.com/de/",
    "http://example.com/de/",
    "http://example.com/de/",
    f"http://{'a.' * 20_000}org/fr/{'b/' * 20_000}",
]


def by_the_list(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(ASCII_LOWER)
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for domain, prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def run_url_filter(spark, urls, mined_df, static_rules=queries.URL_RULES):
    pages_df = with_clashing_columns(
        make_df(spark, "url string", [(url,) for url in urls])
    )
    return url_filter.classify_urls(
        pages_df,
        make_df(spark, "host string, path string, verdict string", static_rules),
        mined_df,
    )


@pytest.mark.parametrize("mined_tokens", [8, 3], ids=["short_urls", "also_long_urls"])
def test_mines_minimal_rules_meeting_support_and_confidence(
    spark, as_if_large, mined_tokens
):
    rng = random.Random(1)
    paths = [frozenset(rng.sample("abcdefg", rng.randint(1, 5))) for _ in range(400)]
    labeled = [
        (words, {"a", "b"} <= words or {"c", "d", "e"} <= words or rng.random() < 0.1)
        for words in paths
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for words, is_blocked in labeled:
        itemsets = [
            frozenset(items)
            for size in range(1, 6)
            for items in combinations(words, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    min_support = 0.05 * sum(is_blocked for _, is_blocked in labeled)
    candidates = [
        words
        for words, n in blocked_counts.items()
        if n >= min_support and n / total_counts[words] >= 0.9
    ]
    expected = [
        (
            [f"path:{word}" for word in sorted(words)],
            blocked_counts[words],
            blocked_counts[words] / total_counts[words],
        )
        for words in candidates
        if not any(other < words for other in candidates)
    ]
    labels = [
        (f"http://{n}/{'-'.join(words)}", label)
        for n, (words, label) in enumerate(labeled)
    ]
    edge_case_labels = [*labels[:50], (None, True), ("http://0/f", None)]
    labels_df = make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    mined_df = url_filter.mine_rules(labels_df, 0.05, 0.9, mined_tokens)
    assert rows(mined_df.select("tokens", "support", "confidence")) == sorted(expected)
    assert len(expected) >= 2

    urls = [
        "http://x.com/B/z/a",
        "http://x.com/a/c/d",
        "http://a.b/",
        "http://x.org/fr/a/b",
    ]
    assert rows(
        run_url_filter(spark, urls, mined_df).select("url", "verdict", "mined_rule")
    ) == [
        (urls[2], "allow", None),
        (urls[0], "block", "path:a & path:b"),
        (urls[1], "allow", None),
        (urls[3], "allow", "path:a & path:b"),
    ]


def test_long_blocked_url_does_not_cause_combinatorial_explosion(spark):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(f"http://{n}/{LONG_PATH}", True) for n in range(5)]
    )
    assert url_filter.mine_rules(labels_df).count() == 64


def test_mines_rule_from_least_predictive_tokens_of_long_urls(spark):
    labeled = [
        (f"{LONG_PATH}/x/y", True),
        (f"{LONG_PATH}/x", False),
        (f"{LONG_PATH}/y", False),
    ]
    labeled += [("x", False), ("y", False)] * 4
    labels = [
        (f"http://{n}/{path}", label) for n, (path, label) in enumerate(labeled * 5)
    ]
    mined_df = url_filter.mine_rules(make_df(spark, LABELS_SCHEMA, labels))
    assert rows(mined_df.select("tokens", "support")) == [(["path:x", "path:y"], 5)]


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []], ids=["odd", "empty"])
def test_edge_case_urls_without_labels(spark, urls):
    result_df = run_url_filter(
        spark, urls, url_filter.mine_rules(make_df(spark, LABELS_SCHEMA, []))
    )
    expected = [
        (*match[:3], match[3] or "allow", "theirs") for match in map(by_the_list, urls)
    ]
    assert rows(
        result_df.select("host", "path", "rule", "verdict", "token")
    ) == sort_rows(expected)


def test_query_applies_static_rules_before_mined_rules(spark, medium_dir):
    urls = {page["page_id"]: page["url"] for page in read_records(medium_dir, "pages")}
    actual = rows(queries.url_verdicts(spark, medium_dir))
    assert len(actual) == len(urls)
    for page_id, host, path, rule, verdict, mined_rule, _ in actual:
        *expected_match, static_verdict = by_the_list(urls[page_id])
        assert [host, path, rule] == expected_match
        assert verdict == (static_verdict or ("block" if mined_rule else "allow"))
        assert not mined_rule or any(word in host for word in url_filter.ABUSE_WORDS)
    assert any(row[5] for row in actual)


def test_host_with_many_rules_uses_path_prefix_as_join_key(spark, as_if_large):
    static_rules = [("big.example", f"/é{n}/", "block") for n in range(0, 600, 2)]
    static_rules += [("big.example", f"/é{n}/open", "allow") for n in range(0, 600, 6)]
    static_rules += [("example", None, "allow")]
    urls = [f"http://www.big.example/é{n}/open" for n in range(600)]
    mined_df = url_filter.mine_rules(make_df(spark, LABELS_SCHEMA, []))
    with executed_plans(spark) as plans:
        actual = dict(
            rows(
                run_url_filter(spark, urls, mined_df, static_rules).select(
                    "url", "rule"
                )
            )
        )
    rules = [host + (path or "") for host, path, _ in static_rules]
    assert actual == {
        url: max((rule for rule in rules if rule in url), key=len) for url in urls
    }
    assert any(re.search(r"Left keys .*\bprefix#", plan) for plan in plans)
