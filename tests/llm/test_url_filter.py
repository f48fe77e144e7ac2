"""Tests that URL filtering applies site rules before the term blocklist. All URLs are synthetic."""

import pytest

from chronoledger.llm.queries import SITE_RULES
from chronoledger.llm.url_filter import SiteRule, TermBlocklist, classify_urls
from tests.llm.support import table, with_conflicting_columns
from tests.support.comparing import values

# URL -> (host, path, rule, verdict)
RULE_CASES = {
    "http://A.Example.NET/en/x?q": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en/porn": (
        "example.net",
        "/en/porn",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "https://example.com/de/#a/b": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://É.org?to=http://b.net/": ("É.org", "", None, "allow"),
    "x://a.org/fr/\nb": ("a.org", "/fr/\nb", "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

# URL -> (strict_hits, soft_hits, verdict)
TERM_CASES = {
    "http://a.test/XXX1": (1, 0, "block"),
    "http://a.test/%70orn": (1, 0, "block"),
    "http://essex.test/alphabet/roads": (0, 0, "allow"),
    "http://a.test/casino/casino/casino": (0, 1, "allow"),
    "http://a.test/cheap-free": (0, 2, "allow"),
    "http://casino7.test/?bonus": (0, 2, "block"),
    "http://a.test/" + "long/" * 100_000 + "warez": (1, 0, "block"),
}


@pytest.fixture(scope="module")
def judged(spark):
    urls = table(spark, "url string", [(url,) for url in (*RULE_CASES, *TERM_CASES)])
    return {row.url: row for row in classify_urls(urls, SITE_RULES).collect()}


@pytest.mark.parametrize("url", RULE_CASES)
def test_longest_matching_rule_takes_precedence(judged, url):
    row = judged[url]
    assert (row.host, row.path, row.rule, row.verdict) == RULE_CASES[url]


@pytest.mark.parametrize("url", TERM_CASES, ids=lambda url: url[:40])
def test_blocks_on_one_strict_term_or_multiple_high_weight_soft_terms(judged, url):
    row = judged[url]
    assert (row.strict_hits, row.soft_hits, row.verdict) == TERM_CASES[url]


def test_first_rule_wins_ties_with_duplicate_rows_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        table(spark, "url string", [("x://a.b/cd",)] * 2), "HOST", "fields"
    )
    rules = [SiteRule("block", "b", "/cd"), SiteRule("allow", "a.b")]
    result = classify_urls(pages, rules, TermBlocklist((), {}))
    assert values(result, "host", "verdict", "fields") == [("a.b", "block", "mine")] * 2
    assert classify_urls(pages.limit(0)).collect() == []


def test_site_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        SiteRule("deny", "a.test")
