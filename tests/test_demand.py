"""Standardised postings and skill demand against plain Python versions."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict

from jobsift.plans import demand
from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA
from jobsift.sources.tables import read_postings
from tests.conftest import normalise


def _nfkc(text):
    return None if text is None else unicodedata.normalize("NFKC", text)


def test_skill_demand_brute_force(spark, data_root):
    postings = read_postings(spark, f"{data_root}/odd")
    totals, found = defaultdict(int), defaultdict(list)
    for r in postings.collect():
        totals[r.job_name] += 1
        pieces = re.split(r"[,;:、。\n\r]|\s{2,}", _nfkc(r.demand or "").lower())
        for term in {p.strip() for p in pieces}:
            if term and not term.isdecimal():
                found[r.job_name, term].append(r.job_salary)
    want = []
    for (job, term), salaries in found.items():
        known = [s for s in salaries if s is not None]
        mean = sum(known) / len(known) if known else None
        want.append((job, term, len(salaries), len(salaries) / totals[job], mean))
    got = demand.skill_demand_by_job(postings)
    assert normalise(tuple(r) for r in got.collect()) == normalise(want)


def test_standardised_values(spark):
    cases = [
        ("１-3年", "北京市·海淀区", "20-99人", (20, 99, 1, 3, "北京", "海淀区")),
        ("5年以上", " 上海 · 浦东·A ", "少于15人", (None, 15, 5, None, "上海", "浦东·A")),
        ("1年以下", "市·", "10000人以上", (10000, None, None, 1, None, None)),
        ("不限", None, None, (None, None, None, None, None, None)),
        (None, "Beijing", "1-99999999999999999999", (1, None, None, None, "Beijing", None)),
    ]
    rows = [(str(i), " Ｊava ", w, place, "c", g, math.nan, True, "d") for i, (w, place, g, _) in enumerate(cases)]
    out = demand.standardise_postings(spark.createDataFrame(rows * 2, POSTING_SCHEMA)).orderBy("id").collect()
    assert len(out) == len(cases) and {r.job_key for r in out} == {"java"}
    for r, case in zip(out, cases, strict=True):
        assert (r.size_min, r.size_max, r.years_min, r.years_max, r.city, r.district) == case[3]


def test_standardised_postings_keep_each_distinct_row(spark, data_root):
    folder = f"{data_root}/odd"
    out = demand.run_standardised_postings(spark, folder, "test_demand")
    both = read_postings(spark, folder, "all").unionByName(read_postings(spark, folder, "demo"))
    distinct = both.distinct().collect()
    assert normalise(map(tuple, out.select(*POSTING_COLUMNS).collect())) == normalise(map(tuple, distinct))
