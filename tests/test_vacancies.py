"""Vacancies against a comparison of all pairs, and the market counted by them."""

import math
import random
import re
import unicodedata
from collections import defaultdict
from itertools import combinations
from statistics import fmean, median

import pytest

from jobsift.operators import similar_sets
from jobsift.operators.similar_sets import group_similar_sets
from jobsift.plans import vacancies
from jobsift.plans.demand import with_job_and_city
from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA
from jobsift.sources.tables import read_postings
from tests.conftest import normalise


def groups_of(n, links):
    """For each of ``n`` items the least one that links lead to."""
    least = list(range(n))

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return [root(i) for i in range(n)]


def alike(a, b):
    return 100 * len(a & b) >= 80 * len(a | b)


def terms_of(text):
    pieces = re.split(r"[,;:、。\n\r]|\s{2,}", unicodedata.normalize("NFKC", text or "").lower())
    return {p.strip() for p in pieces if p.strip() and not p.strip().isdecimal()}


def expected_groups(rows):
    links, places, equal = [], defaultdict(list), {}
    for i, r in enumerate(rows):
        whole = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in (r[c] for c in POSTING_COLUMNS))
        links.append((equal.setdefault(whole, i), i))
        if None not in (r.company_name, r.job_key, r.city) and terms_of(r.demand):
            places[r.company_name, r.job_key, r.city].append((i, terms_of(r.demand)))
    for members in places.values():
        links += [(i, j) for (i, a), (j, b) in combinations(members, 2) if alike(a, b)]
    return groups_of(len(rows), links)


@pytest.mark.parametrize("vocabulary", [9, 30, 900])
def test_similar_sets_equal_all_pairs(spark, vocabulary):
    rng = random.Random(vocabulary)
    sets = {frozenset(rng.sample(range(vocabulary), rng.randint(1, 9))) for _ in range(60)}
    for base in [rng.sample(range(vocabulary), min(size, vocabulary)) for size in (8, 14, 25, 60, 150, 400)]:
        for _ in range(25):  # members of a family: some values left out, others added
            kept = rng.sample(base, len(base) - rng.randint(0, len(base) // 6))
            sets.add(frozenset(kept + rng.sample(range(vocabulary), rng.randint(0, len(base) // 8))))
    sets = sorted(sets, key=sorted)
    rows = [(f"{i:04}", f"key{i % 2}", [str(v) for v in s]) for i, s in enumerate(sets)]
    got = {r.node: r.component for r in group_similar_sets(spark.createDataFrame(rows, "node string, key string, members array<string>")).collect()}
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if (i - j) % 2 == 0 and alike(sets[i], sets[j])]
    want = groups_of(len(sets), links)
    assert links and [int(got.get(f"{i:04}", i)) for i in range(len(sets))] == want


def test_only_sets_on_shared_lists_are_moved(spark):
    rows = [(f"{i:04}", "key", [f"{i}-{v}" for v in range(8)]) for i in range(200)]
    rows += [("a", "key", list("klmnopqrst")), *[("b", "key", list("klmnopqrsu"))] * 2]
    sets = spark.createDataFrame(rows, "node string, key string, members array<string>")
    lists, listed = similar_sets._shared_lists(sets)
    # Values that leave the same parts empty can put a few unrelated sets on a list.
    nodes = [r.node for r in listed.collect()]
    assert {"a", "b"} <= set(nodes) == {r.node for r in lists.collect()} and len(nodes) == len(set(nodes)) < 10
    assert [tuple(r) for r in group_similar_sets(sets).collect()] == [("b", "a")]


def test_same_vacancy_postings(spark, data_root):
    folder = f"{data_root}/odd"
    both = read_postings(spark, folder, "all").unionByName(read_postings(spark, folder, "demo"))
    rows = with_job_and_city(both).collect()
    members = defaultdict(list)
    for r, group in zip(rows, expected_groups(rows), strict=True):
        members[group].append(r)
    want = []
    for own in members.values():
        first = min((r.id for r in own if r.id is not None), default=None)
        want += [(r.id, r.job_name, r.company_name, r.company_local, r.job_salary, first, len(own)) for r in own]
    got = vacancies.run_same_vacancy_postings(spark, folder)
    assert got.columns[:2] == ["input", "id"] and len(want) > len(members)
    assert got.select("vacancy_id").distinct().count() == len(members)
    assert normalise(map(tuple, got.drop("input", "vacancy_id").collect())) == normalise(want)


def test_market(spark, data_root):
    rows = with_job_and_city(read_postings(spark, f"{data_root}/sf0.001")).collect()
    members, markets = defaultdict(list), defaultdict(list)
    for r, group in zip(rows, expected_groups(rows), strict=True):
        members[group].append(r)
    for own in members.values():
        markets[own[0].city, own[0].job_key].append(own)
    want = []
    for market, found in markets.items():
        every = [r for own in found for r in own]
        pay = [[r.job_salary for r in own if r.job_salary and 0 < r.job_salary < math.inf] for own in found]
        pay = [fmean(p) for p in pay if p]
        employers = {r.company_name for r in every} - {None}
        want.append((*market, len(every), len(found), len(employers), median(pay) if pay else None))
    postings = read_postings(spark, f"{data_root}/sf0.001")
    assert normalise(map(tuple, vacancies.vacancy_market(postings).collect())) == normalise(want)


def test_report_covers_all_sources(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = vacancies.run_vacancy_market_report(spark, folder, "test_vacancies")
    lines = spark.read.parquet(f"{folder}/posting_lines.parquet").where("line_no > 1 AND line <> ''").count()
    rows = sum(read_postings(spark, folder, name).count() for name in ("all", "demo")) + lines
    total = report.selectExpr("sum(postings)", "min(postings - vacancies)", "count(*)").first()
    assert total[0] == rows and total[1] >= 0 and report.select("city", "job_key").distinct().count() == total[2]


def test_odd_rows(spark):
    none = (None,) * 9
    offer = ("1", " Java", None, "北京市·海淀区", "A", None, 10.0, None, "Spark,SQL,Python,Scala,Linux")
    again = ("2", "java", None, "北京", "A", None, 12.0, None, "Spark,SQL,Python,Scala")
    other = ("3", "java", None, "北京", "A", None, 12.0, None, "Spark,SQL,Python")
    df = spark.createDataFrame([none, none, offer, again, other], POSTING_SCHEMA)
    got = vacancies.same_vacancy_postings({"all": df, "demo": df.limit(0)}).collect()
    assert sorted((str(r.id), str(r.first_id), r.vacancy_postings) for r in got) == [
        ("1", "1", 2),
        ("2", "1", 2),
        ("3", "3", 1),
        *[("None", "None", 2)] * 2,
    ]
    assert vacancies.vacancy_market(df.limit(0)).count() == 0
