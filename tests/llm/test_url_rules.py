"""Tests that compare URL rule matching with a brute-force reference. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

import pytest

from linewatch.llm import queries, sql
from linewatch.llm.url_rules import (
    candidate_rules,
    apply_url_rules,
    site_rules,
    wildcard_rules,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.samples import with_conflicting_columns

RESULT_COLUMNS = ["host", "path", "rule", "verdict"]


def make_site_rules(spark, rows):
    return site_rules(
        spark.createDataFrame(rows, "action string, host string, path string")
    )


def make_wildcard_rules(spark, rows):
    return wildcard_rules(spark.createDataFrame(rows, "action string, pattern string"))


def make_pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), sql.URL_VERDICTS, medium_dir
    )


def test_site_rules_on_edge_case_urls(spark):
    long_path = "/de/" + "a/" * 100_000
    cases = [
        ("http://a.net/", "a.net", "/", "net/", "block"),
        ("http://a.net/", "a.net", "/", "net/", "block"),
        ("http://net/x", "net", "/x", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?q=/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://a.net.io/a.net/", "a.net.io", "/a.net/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "HTTP://Ä.Example.NET/en/x#/",
            "Ä.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://my-example.net/en/", "my-example.net", "/en/", "net/", "block"),
        ("://a\n.org/fr/\n?u=http://b.net/", "a\n.org", "/fr/\n", "org/fr/", "allow"),
        (
            f"ftp://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = make_pages(spark, [case[0] for case in cases])
    result = apply_url_rules(pages, make_site_rules(spark, queries.SITE_RULES))
    assert (
        result.columns
        == [name for name in pages.columns if name not in RESULT_COLUMNS]
        + RESULT_COLUMNS
    )
    assert_rows(
        result.select("url", *RESULT_COLUMNS, "address"),
        [(*c, "my address") for c in cases],
    )


def test_wildcard_rules_match_brute_force(spark):
    rng = random.Random(3)
    words = ["ad", "ads", "img", "é", "x1"]

    def join_random_words(separators: list[str], max_words: int) -> str:
        return "".join(
            rng.choice(separators) + rng.choice(words)
            for _ in range(rng.randint(0, max_words))
        )

    addresses = [
        f"h{join_random_words(['.'], 2)}/p{join_random_words(['/', '.', '+'], 5)}"
        for _ in range(400)
    ]
    separators = ["*", "*", "/", ".", "+", "*/", "**"]
    suffixes = [f"/{word}{tail}" for word in words for tail in ("", "/*", ".*")]
    patterns = [
        f"{rng.choice('h*')}{join_random_words(separators, 1)}*{rng.choice(suffixes)}"
        for _ in range(60)
    ]
    rules = [(rng.choice(["allow", "block"]), pattern) for pattern in patterns]

    def find_longest_match(address: str) -> tuple:
        matches = [
            (len(rule), action, rule)
            for action, rule in rules
            if fnmatchcase(address, rule)
        ]
        return max(matches, default=(0, "block", None))[:0:-1]

    expected = [
        (f"s://{address}", *find_longest_match(address)) for address in addresses
    ]
    assert len({row[1] for row in expected}) > 15
    pages = make_pages(spark, [row[0] for row in expected])
    result = apply_url_rules(pages, make_wildcard_rules(spark, rules), default="block")
    assert_rows(result.select("url", "rule", "verdict"), expected)


def test_site_rule_path_can_be_null_or_end_mid_token(spark):
    rules = make_site_rules(spark, [("block", "A.io", None), ("block", "b.io", "/dr")])
    verdict_by_url = {
        "s://a.io": "block",
        "s://a.iot/": "allow",
        "s://b.io/drafts": "block",
    }
    assert_rows(
        apply_url_rules(make_pages(spark, verdict_by_url), rules).select(
            "url", "verdict"
        ),
        verdict_by_url.items(),
    )


def test_candidates_only_include_rules_indexed_by_rare_address_tokens(spark):
    rules = make_site_rules(
        spark, [("block", f"www.site{n}.com", "/news/") for n in range(500)]
    )
    addresses = [(f"www.site{n}.com/news/1",) for n in range(480, 520)]
    candidates = candidate_rules(
        spark.createDataFrame(addresses, "address string"), rules
    )
    assert_rows(
        candidates.select("address", "rule"), [(a, a[:-1]) for (a,) in addresses[:20]]
    )


def test_rules_without_complete_token_match_brute_force(spark):
    rng = random.Random(5)
    alphabet = "abc/.\n\U0001f600*"
    addresses = [
        "h/" + "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)
    ]
    substrings = [
        "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(150)
    ]
    patterns = ["", "*", *(f"*{substring}*" for substring in substrings)]

    def find_longest_match(address: str) -> str:
        return max(
            (len(rule), rule) for rule in patterns if fnmatchcase(address, rule)
        )[1]

    expected = [
        (f"s://{address}", find_longest_match(address)) for address in addresses
    ]
    assert len({rule for _, rule in expected}) > 40
    rules = make_wildcard_rules(spark, [("block", pattern) for pattern in patterns])
    result = apply_url_rules(make_pages(spark, [url for url, _ in expected]), rules)
    assert_rows(result.select("url", "rule"), expected)


def test_rule_without_complete_token_is_indexed_by_rarest_substring(spark):
    addresses = [
        (f"{prefix}{n}.io/",) for prefix in ("bann", "manner") for n in range(20)
    ]
    addresses_df = spark.createDataFrame(
        [*addresses, ("a.io/topbanners",)], "address string"
    )
    rules = make_wildcard_rules(spark, [("block", "*banners*")])
    assert_rows(
        candidate_rules(addresses_df, rules).select("address"), [("a.io/topbanners",)]
    )


def test_ignores_rules_with_null_required_fields(spark):
    rules = make_wildcard_rules(
        spark, [("block", None), (None, "a.io/*"), ("block", "b.io/*")]
    )
    rules = rules.union(
        make_site_rules(spark, [("block", None, "/"), (None, "a.io", "/")])
    )
    result = apply_url_rules(make_pages(spark, ["s://a.io/ads", "s://b.io/"]), rules)
    assert_rows(
        result.select("rule", "verdict"), [(None, "allow"), ("b.io/*", "block")]
    )


def test_rejects_unknown_action(spark):
    with pytest.raises(Exception, match="must allow or block"):
        apply_url_rules(
            make_pages(spark, ["s://a.io/ads"]),
            make_wildcard_rules(spark, [("deny", "a.io/*")]),
        )


def test_empty_input_or_rules(spark):
    assert_rows(
        apply_url_rules(
            make_pages(spark, []), make_site_rules(spark, queries.SITE_RULES)
        ),
        [],
    )
    result = apply_url_rules(
        make_pages(spark, ["s://a.net/"]), make_site_rules(spark, [])
    )
    assert_rows(result.select(RESULT_COLUMNS), [("a.net", "/", None, "allow")])
