"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from functools import cache

from tests.helpers import assert_rows_equal, create_df, read_records, collect_tuples
from tests.llm.corpora import ascii_lower, documents
from viatico.llm import queries
from viatico.llm.urls import (
    tokenize_addresses,
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
    parse_urls,
)

PAGES_SCHEMA = "page_id long, url string"


def create_rules_df(spark, site_rules: list[tuple], pattern_rules: list[tuple]):
    site_rules_df = compile_site_rules(
        create_df(spark, "action string, host string, path string", site_rules)
    )
    return site_rules_df.union(
        compile_pattern_rules(
            create_df(spark, "action string, pattern string", pattern_rules)
        )
    )


@cache
def as_regex(pattern: str) -> re.Pattern:
    wildcards = {"*": ".*", "^": r"(?:\A|[^a-z0-9]|\Z)"}
    return re.compile(
        "(?ais)" + "".join(wildcards.get(char) or re.escape(char) for char in pattern)
    )


def reference_url_verdict(
    url: str | None, site_rules: list[tuple], pattern_rules: list[tuple]
) -> tuple:
    host, path, rest = re.match(
        "(?s)([^/?#]*)([^?#]*)(.*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        (0, domain + prefix, action)
        for action, domain, prefix in site_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    matching_rules += [
        (1, pattern, action)
        for action, pattern in pattern_rules
        if as_regex(pattern).search(host + path + rest)
    ]
    ranked = sorted(
        matching_rules,
        key=lambda rule: (rule[0], -len(rule[1]), rule[2] != "block", rule[1]),
    )
    return host, path, *(ranked[0][1:] if ranked else (None, "allow"))


def test_indexed_lookup_matches_brute_force_reference(spark):
    rng = random.Random(13)
    fragments = [
        "a",
        "b",
        "ab",
        "ads",
        "Ads",
        "7",
        "é",
        ".",
        ".",
        "/",
        "/",
        "?",
        "#",
        "-",
        "\\E",
        "(",
        "\n",
    ]

    def random_string(max_fragments: int, extra_chars: str = "") -> str:
        return "".join(
            rng.choices([*fragments, *extra_chars], k=rng.randint(1, max_fragments))
        )

    def random_action() -> str:
        return rng.choice(["allow", "block"])

    hosts = [
        "net",
        "a.net",
        "b.a.net",
        "ba.net",
        "a-b.org",
        "é.org",
        "a.net:80",
        "A.NET",
        "a.com",
        "",
    ]
    site_rules = [
        (random_action(), host, path)
        for host in hosts[:6]
        for path in rng.sample(["", "/", "/a", "/ads/", "/A"], 2)
    ]
    pattern_rules = [
        (
            random_action(),
            random_string(3, "^^*") + random_string(3, "^") + random_string(2),
        )
        for _ in range(300)
    ]
    urls = [
        f"http://{rng.choice(hosts)}{rng.choice('//?')}{random_string(8)}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a.net/",
        "://",
        "http://a.net",
        "x?u=ftp://a.net/a",
        f"http://a.com/{'ab/' * 1000}",
    ]
    rows = [*enumerate(urls), (0, urls[0]), (0, urls[1]), (None, urls[2])]
    invalid_rules = [("block", None), ("block", ""), (None, "a"), ("warn", "a")]
    result = classify_urls(
        documents(spark, rows, PAGES_SCHEMA),
        create_rules_df(spark, site_rules * 2, pattern_rules + invalid_rules),
    ).drop("kind")
    assert_rows_equal(
        result,
        [
            (page_id, *reference_url_verdict(url, site_rules, pattern_rules))
            for page_id, url in rows
        ],
    )


def test_rule_is_indexed_by_its_rarest_whole_token(spark):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        enumerate(
            ["http://shop.net/en/ads", "http://blog.net/en/", "http://blog.net/de/"]
        ),
    )
    rules = create_rules_df(
        spark,
        [("block", "shop.net", "/en/")],
        [("block", "^net/en/ad"), ("block", "ads*/de")],
    )
    index = index_rules(rules, tokenize_addresses(parse_urls(pages)))
    assert_rows_equal(
        index.select("rule", "token"),
        [("shop.net/en/", "shop"), ("^net/en/ad", "en"), ("ads*/de", "")],
    )


def test_wildcards_avoid_catastrophic_backtracking_on_long_url(spark):
    pages = create_df(spark, PAGES_SCHEMA, [(1, "http://" + "a" * 300_000)])
    rules = create_rules_df(spark, [], [("block", "a*a*a*a*b")])
    assert collect_tuples(classify_urls(pages, rules).select("verdict")) == [("allow",)]


def test_empty_tables(spark):
    assert not collect_tuples(
        classify_urls(
            create_df(spark, PAGES_SCHEMA, []),
            create_rules_df(spark, queries.SITE_RULES, []),
        )
    )
    result = classify_urls(
        create_df(spark, PAGES_SCHEMA, [(1, "http://a.net/")]),
        create_rules_df(spark, [], []),
        default="block",
    )
    assert collect_tuples(result) == [(1, "a.net", "/", None, "block", None)]


def test_query_matches_reference(spark, sample_dir):
    pattern_rules = [("block", pattern) for pattern in queries.BLOCKED_PATTERNS]
    pattern_rules += [("allow", pattern) for pattern in queries.ALLOWED_PATTERNS]
    pages = read_records(sample_dir, "pages")
    result = queries.url_verdicts(spark, sample_dir)
    assert_rows_equal(
        result.selectExpr(
            "page_id", "host", "path", "coalesce(rule, pattern)", "verdict"
        ),
        [
            (
                page["page_id"],
                *reference_url_verdict(page["url"], queries.SITE_RULES, pattern_rules),
            )
            for page in pages
        ],
    )
    assert {rule for (rule,) in collect_tuples(result.select("rule"))} == {None} | {
        h + p for _, h, p in queries.SITE_RULES
    }
