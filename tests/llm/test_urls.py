"""Tests for URL rules and block propagation across aliases. All URLs and pages are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from earnwatch.llm import queries
from earnwatch.llm.urls.filtering import classify_urls
from earnwatch.llm.urls.links import extract_alias_links, declared_targets
from earnwatch.llm.urls.rules import UrlRules
from tests.llm.support import table, with_conflicting_columns

RULES = queries.URL_RULES
LINKS_SCHEMA = "source string, target string"


def plain_verdict(url: str | None) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)

    def matches_url(rule: str) -> bool:
        rule_host, _, rule_path = rule.partition("/")
        return f".{host}".endswith(f".{rule_host}") and path.startswith(f"/{rule_path}")

    rule = max(filter(matches_url, (*RULES.allow, *RULES.block)), key=len, default=None)
    return host, path, rule, "block" if rule in RULES.block else "allow"


def test_edge_case_urls_use_longest_matching_rule(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http:///en/",
            "http://com",
            "http://com/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/a",
            "http://m.www.example.com/en/",
            "http://É.net/es/\n",
        ),
        *(
            "http://example.com/en",
            "http://example.com/EN/",
            "http://badexample.com/en/",
        ),
        *(
            "http://example.com:80/en/",
            "http://a.net?/es/",
            "http://a.net#/es/",
            "x://.net/fr/",
        ),
        *(
            "http://a.org/?next=http://a.net/es/",
            "http://a.net/es/",
            "http://a.net/es/",
        ),
        "http://" + "a." * 100_000 + "net/fr/" + "x" * 100_000,
    ]
    pages_df = with_conflicting_columns(
        table(spark, zip(urls), "url string"), "host", "_address", "node"
    )
    rows = classify_urls(pages_df, RULES, table(spark, [], LINKS_SCHEMA)).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(
        map(plain_verdict, urls)
    )
    assert {(row["_address"], row.node) for row in rows} == {("theirs", "theirs")}


def test_allow_rule_wins_ties_and_rules_require_host_and_path(spark):
    tied_rules = UrlRules(allow=["a.org/"], block=["org/xy"])
    empty_rules = UrlRules()
    matches = [
        rules.match(F.lit("a.org"), F.lit("/xy"))["rule"]
        for rules in (tied_rules, empty_rules)
    ]
    assert spark.range(1).select(*matches).first() == ("a.org/", None)
    with pytest.raises(ValueError):
        UrlRules(block=["example.org"])


@pytest.mark.parametrize(
    "html, targets",
    [
        (
            '<link rel="canonical" href="/b?x=1&amp;y&copy=2">',
            ["http://a.org/b?x=1&y&copy=2"],
        ),
        (
            "<LINK title='a>b' HREF=c REL='alternate Canonical'/>",
            ["http://a.org/dir/c"],
        ),
        ("<meta content=\"0; URL='//b.org/'\" http-equiv=Refresh>", ["http://b.org/"]),
        (
            '<base href="http://b.org/x/"><link rel=canonical href=y>',
            ["http://b.org/x/y"],
        ),
        (
            '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="s">',
            [],
        ),
        (
            "<!-- <link rel=canonical href=x> --><script>'<link rel=canonical href=x>'",
            [],
        ),
        ('<link rel=canonical href="http://[broken"><link rel=canonical>', []),
        pytest.param(
            "<link a=\"<!--<meta '" * 50_000, [], id="very long and never closed"
        ),
    ],
)
def test_declared_targets(html, targets):
    assert declared_targets("http://a.org/dir/page", html) == targets


@pytest.mark.parametrize("allow_spreads", [False, True])
def test_blocks_propagate_to_aliases_except_allowlisted_urls(spread, allow_spreads):
    def make_canonical_link(target: str) -> str:
        return f'<link rel="canonical" href="{target}">'

    pages = [
        ("http://far.org/", make_canonical_link("https://HOP.org/0#top")),
        (
            "http://sibling.org",
            '<meta http-equiv="refresh" content="0;url=http://far.org">',
        ),
        ("http://shop.com/", make_canonical_link("http://b.net/fr/")),
        ("http://mirror.org/", make_canonical_link("http://shop.com/")),
        ("http://b.net/fr/", None),
        ("http://far.org/?other", make_canonical_link("http://fine.org/")),
        (None, make_canonical_link("http://b.net/fr/")),
    ]
    redirects = [(f"http://hop.org/{n}", f"http://hop.org/{n + 1}") for n in range(30)]
    redirects += [
        ("http://uncrawled.net/es/", "http://hop.org/30"),
        redirects[0][::-1],
        (None, "junk"),
    ]
    pages = table(spread, pages, "url string, html string")
    links_df = extract_alias_links(pages).union(table(spread, redirects, LINKS_SCHEMA))
    rows = classify_urls(pages, RULES, links_df, allow_spreads).collect()
    assert {row.url: (row.verdict, row.alias_of) for row in rows} == {
        "http://far.org/": ("block", "uncrawled.net/es/"),
        "http://sibling.org": ("block", "uncrawled.net/es/"),
        "http://shop.com/": ("allow", None),
        "http://mirror.org/": (
            ("allow", None) if allow_spreads else ("block", "b.net/fr/")
        ),
        "http://b.net/fr/": ("block", None),
        "http://far.org/?other": ("allow", None),
        None: ("allow", None),
    }


def test_url_verdicts_on_sample_and_empty_input(spark, sample_dir, empty_corpus):
    pages = queries.read_table(spark, sample_dir, "pages").collect()
    actual = {
        row.page_id: row[1:5]
        for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    assert actual == {page.page_id: plain_verdict(page.url) for page in pages}
    assert queries.url_verdicts(spark, empty_corpus).collect() == []
