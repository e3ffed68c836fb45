"""Rules on hosts and paths, and the model on addresses that are not in its table."""

from __future__ import annotations

import pytest

from clubops.llm.url_filter import Rule, judge, train

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]

#: Made-up addresses, with host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("no scheme.net/", "", "", None, "allow"),
    ("http://A.Example.NET/en/x?q=/de/", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://b.net", "b.net", "", None, "allow"),
    ("http://planet/x", "planet", "/x", None, "allow"),
    ("https://example.com/de/1#a", "example.com", "/de/1", "example.com/de/", "block"),
    ("https://example.com?u=http://x.net/", "example.com", "", None, "allow"),
    ("x://casino-win.org/fr/://", "casino-win.org", "/fr/://", "org/fr/", "allow"),
    ("https://mega-casino-bets.org/en/", "mega-casino-bets.org", "/en/", None, "block"),
    ("http://www.cheap-pills.org/en/12", "www.cheap-pills.org", "/en/12", None, "block"),
    ("http://blog.therest.org/en/12", "blog.therest.org", "/en/12", None, "allow"),
    ("http://library.org/catalogue", "library.org", "/catalogue", None, "allow"),
    ("http:///path\nmore", "", "/path\nmore", None, "allow"),
    ("http://" + "long" * 20_000 + ".org/", "long" * 20_000 + ".org", "/", None, "allow"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_verdicts(spark, model):
    rows = [(i, case[0]) for i, case in enumerate(CASES)] + [(None, "http://a.net/"), (0, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 AS id", "2 AS path", "3 AS runs")
    found = [tuple(r)[:5] for r in judge(pages, RULES, model).collect()]
    expected = [(i, *case[1:]) for i, case in enumerate(CASES)] + [(None, "a.net", "/", "net/", "block"), (0, "", "", None, "allow")]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_no_rules_and_no_rows(spark, model):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge(pages, [], model).first().rule is None
    assert judge(pages.limit(0), RULES, model).collect() == []
