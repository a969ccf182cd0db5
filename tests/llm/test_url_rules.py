"""URL rules against running every rule on every URL, on made-up URLs."""

import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import url_rules

SITES = [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x/", "allow"), ("org", "", "block"),
         ("a.com", "/x", "allow"), ("Net", "/é(", "block"), (None, "/", "block")]
PATTERNS = ["^spam^", "/log*in^", "x", None]
URLS = [None, "", "no scheme", "http://a.com", "http://a.com/", "https://A.com/xyz?q=/x/", "http://b.a.com/x/1",
        "http://c.b.a.com/x/1#y", "http://aa.com/x", "s://org", "s://org.org:80/", "s://x.org/a", "s://x.net/é(1",
        "s://x.net/e", "s://spam.net/", "s://net/a-spam", "s://net/spammer", "s://net/log/in/", "s://net/log\nin",
        "s://net/x://com/", "s://" + "long/" * 50_000 + "spam"]


def brute_force(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), verdict, h + p) for h, p, verdict in SITES if h is not None
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[2], None, max(fits)[1]
    expressions = {"^spam^": r"[\W_]spam([\W_]|$)", "/log*in^": r"(?s)/log.*in([\W_]|$)", "x": "x"}
    fits = [p for p, e in expressions.items() if re.search(e, f".{host}{path}")]
    return host, path, None, max(fits, default=None), "block" if fits else "allow"


@pytest.fixture
def judge(spark):
    sites = spark.createDataFrame(SITES, "host string, path string, verdict string")
    patterns = spark.createDataFrame([(p, "block") for p in PATTERNS], "pattern string, verdict string")
    return lambda pages: url_rules.judge_urls(pages, sites, patterns)


def test_judges_like_all_rules_run_on_all_urls(spark, judge):
    # repeated rows, a null id, and a column named like one of the result
    rows = [(k, url, "mine") for k, url in enumerate(URLS)] + [(1, "", "mine"), (None, "http://a.com/", "mine")]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    found = [tuple(r) for r in judge(pages).collect()]
    assert sorted(map(str, found)) == sorted(str((k, *brute_force(url))) for k, url, _ in rows)
    assert judge(pages.limit(0)).count() == 0


def test_runs_without_python_workers(spark, judge):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    plan = judge(pages)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_only_rules_filed_under_a_word_of_the_url_are_tried(spark):
    sites = spark.createDataFrame([("rare.common.com", "/", "block")], "host string, path string, verdict string")
    none = spark.createDataFrame([], "pattern string, verdict string")
    words = spark.createDataFrame([("common",), ("common",), ("com",), ("com",), ("rare",)], "word string")
    assert [r.word for r in url_rules._filed(url_rules._rules(sites, none), words).collect()] == ["rare"]
    assert url_rules._rules(sites, none).select(F.size("words")).first()[0] == 3
