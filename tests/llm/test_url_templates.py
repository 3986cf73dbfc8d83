"""Test URL rules and learned path templates on synthetic URLs."""

import uuid

import pytest

from foldwright.llm.jobs import URL_RULES
from foldwright.llm.url_templates import PathTemplates
from tests.support import frame, collect_sorted_rows

LABELLED_SCHEMA = "url string, bad boolean"


def classify_urls(spark, templates, urls, rules, *columns):
    pages_df = frame(
        spark,
        "page_id bigint, url string, host int, rule int",
        [(*row, 0, 0) for row in enumerate(urls)],
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            templates.judge(pages_df, rules), "page_id", *columns
        )
    ]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Example.COM/en/a?x=/y": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://b.net/es/": ("example.com", "", None, "allow"),
        "ftp://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://Ä.net:80/fr/\n": ("Ä.net:80", "/fr/\n", None, "allow"),
        "http://a.net/es/"
        + "deep/" * 5_000: ("a.net", "/es/" + "deep/" * 5_000, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_templates = PathTemplates.fit(frame(spark, LABELLED_SCHEMA, []))
    actual = classify_urls(
        spark,
        empty_templates,
        [*expected, None],
        URL_RULES,
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [*expected.values(), expected[None]]
    assert classify_urls(spark, empty_templates, [], URL_RULES) == []


def test_templates_generalise_merge_and_require_min_support(spark):
    names = [a + b for a in "abcdef" for b in "uvwxy"]
    rows = [
        (f"http://a.org/{section}/{n}", n == 0)
        for section in ("news", "blog", "help")
        for n in range(20)
    ]
    rows += [
        (f"http://b.org/{name}/{page}", page == "ads")
        for name in names
        for page in ("ads", "home")
    ]
    rows += [(f"http://c.org/go/{uuid.UUID(int=n)}", True) for n in range(20)]
    rows += [(f"http://c.org/docs/{n}.html", None) for n in range(20)]
    rows += [("http://d.org/once", True), (None, None)]
    templates = PathTemplates.fit(frame(spark, LABELLED_SCHEMA, rows))
    expected = {
        "http://a.org/news/777": ("/*/{n}", "allow"),
        "http://b.org/stranger/ads": ("/*/ads", "block"),
        "http://b.org/stranger/home": ("/*/home", "allow"),
        "http://b.org/stranger/ads/deeper": ("/*/ads/*", "allow"),
        f"http://c.org/go/{uuid.UUID(int=2**127 + 171)}": ("/go/{id}", "block"),
        "http://c.org/docs/5.html": ("/docs/{n}.html", "allow"),
        "http://d.org/once": ("/*", "allow"),
        "http://e.org/stranger/ads": ("/*/*", "allow"),
    }
    actual = classify_urls(
        spark, templates, expected, (), "template", "verdict", "purity"
    )
    assert [row[:2] for row in actual] == list(expected.values())
    assert actual[0][2] == pytest.approx((3 + 2 * 54 / 141) / 62)
