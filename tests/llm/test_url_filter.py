"""Url rules against a plain Python version; reputation on small made-up hosts."""

import os

import pandas as pd

from jobsift.llm import url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def expected(url):
    _, found, rest = (url or "").partition("://")
    rest = rest if found else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut], rest[cut:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    best = None
    for rule in RULES:
        rule_host, _, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest):
            best = max(best or "", rule, key=len)
    return host, path, best


def check(df, pages):
    got = df.toPandas()
    assert len(got) == len(pages)
    want = sorted((r.page_id, *expected(r.url)) for r in pages.itertuples())
    assert sorted(got[["page_id", "host", "path", "rule"]].itertuples(index=False, name=None), key=str) == sorted(
        want, key=str
    )
    ruled = got[got.rule.notna()]
    assert (ruled.verdict == ruled.rule.map(RULES)).all()
    assert set(got.verdict) <= {"allow", "block"}


def test_crawled_pages(spark, sf01):
    pages = pd.read_parquet(os.path.join(sf01, "pages.parquet"))
    check(url_filter.run_url_filter(spark, sf01), pages)


def test_odd_urls(spark):
    urls = [
        None, "", "no scheme.org/", "http://ORG", "http://org/", "http://É.ExAmple.org/es/x?y#z", "a://b://c.org/x",
        "http://myexample.org/es/", "http://x.com?fr/", "http://x.com/fr/", "http://x.com/fr/", "http://x.org#/a/b",
        "http://example.org/en/12\n3", "http://org:80/",
    ]
    pages = pd.DataFrame({"page_id": range(len(urls)), "url": urls})
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr(
        "*", "'clash' host", "1 verdict", "2 rule"
    )
    check(url_filter.judge_urls(df), pages)


def test_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_reputation_follows_the_evidence(spark):
    rows = [("bad.a.net", 0)] * 60 + [("good.a.net", 1)] * 60 + [("new.a.net", None), ("one.b.net", 0)] + [(None, None)]
    got = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert len(got) == 5
    assert got["bad.a.net"].reputation_high < 0.5 < got["good.a.net"].reputation
    assert got["bad.a.net"].reputation < got["new.a.net"].reputation < got["good.a.net"].reputation
    # One bad page alone doesn't condemn a host.
    assert got["one.b.net"].reputation_high > 0.5


def test_hosts_without_evidence_stay(spark):
    # Made-up hosts: all of .net is bad, nothing is known about .xyz, and each
    # domain of .org has 47 good pages of 100 on two hosts that agree.
    rows = [(f"h{i % 4}.d{i % 8}.net", 0) for i in range(800)] + [("new.a.xyz", None), ("new.d0.org", None)]
    rows += [(f"h{i % 2}.d{d}.org", int(i < 94 // 2)) for d in range(2) for i in range(100)]
    got = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["new.a.xyz"].reputation < 0.5 and got["new.a.xyz"].reputation_high == 1
    assert got["new.d0.org"].reputation < 0.5 < got["new.d0.org"].reputation_high
    assert got["h0.d0.net"].reputation_high < 0.5


def test_domains_under_a_common_suffix_are_apart(spark):
    # Made-up hosts.
    rows = [(f"h{i % 3}.spam.co.uk", 0) for i in range(300)] + [("news.co.uk", None), ("www.other.co.uk", None)]
    rows += [("10.0.0.1", 0)] * 90 + [("10.9.0.1:80", None), ("x.spam.co.uk", None)]
    got = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert [got[h].reputation_high for h in ("news.co.uk", "www.other.co.uk", "10.9.0.1:80")] == [1, 1, 1]
    assert got["h0.spam.co.uk"].reputation_high < 0.5 and got["x.spam.co.uk"].reputation_high < 0.5
