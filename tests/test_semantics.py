"""The matching, NULL, NaN, ordering and rounding rules, on small hand-built rows."""

from __future__ import annotations

import math

from jobsift.plans import analytics, reports
from jobsift.schema import POSTING_SCHEMA

NAN = float("nan")


def _postings(spark, rows):
    # Made-up postings for the test: (id, job_name, company_local, job_salary).
    return spark.createDataFrame(
        [(i, job, None, loc, None, None, sal, None, None) for i, job, loc, sal in rows], POSTING_SCHEMA
    )


def test_exact_matching_of_categories(spark):
    df = _postings(
        spark,
        [("1", "Java", "北京", 10.0), ("2", "Ｊａｖａ", "北京", 11.0), ("3", " Java", "北京", 12.0),
         ("4", "JAVA", "北京", 13.0), ("5", "java", "北京", 14.0), ("6", None, "北京", 15.0)],
    )
    assert [r.id for r in reports.category(df, "Java").collect()] == ["1"]
    assert reports.category(df, None).count() == 0


def test_code_point_order_with_null_first(spark):
    names = ["web", "Web", "Z", "a", "北京", "Ａ", " web", None]
    df = _postings(spark, [(str(i), n, None, 1.0) for i, n in enumerate(names)])
    ordered = [r.job_name for r in reports.avg_salary(df).orderBy("id").collect()]
    assert ordered == [None] + sorted(n for n in names if n is not None)


def test_salary_ranking_puts_nan_first_and_null_last(spark):
    df = _postings(
        spark,
        [
            ("1", "b", None, 5.0),
            ("2", "a", None, None),
            ("3", "a", None, NAN),
            ("4", "a", None, 5.0),
            ("5", None, None, 5.0),
        ],
    )
    ranked = [(r.job_name, r.job_salary) for r in reports.job_order_salary(df).orderBy("id").collect()]
    assert ranked[0][0] == "a" and math.isnan(ranked[0][1])
    assert ranked[1:4] == [(None, 5.0), ("a", 5.0), ("b", 5.0)]
    assert ranked[4] == ("a", None)


def test_half_up_rounding_and_nan_groups(spark):
    df = _postings(
        spark,
        [("1", "x", None, 0.125), ("2", "x", None, 0.125), ("3", "y", None, 1.0), ("4", "y", None, NAN),
         ("5", "z", None, None)],
    )
    stats = {r.job_name: r for r in analytics.salary_stats(df, "job_name").collect()}
    assert stats["x"].avg_salary == 0.13
    assert math.isnan(stats["y"].avg_salary) and math.isnan(stats["y"].max_salary) and stats["y"].min_salary == 1.0
    assert stats["z"].avg_salary is None and stats["z"].salaried == 0 and stats["z"].postings == 1


def test_null_location_is_its_own_group(spark):
    df = _postings(spark, [("1", "x", None, 1.0), ("2", "x", None, 2.0), ("3", "x", "北京", 3.0)])
    counts = {(r.company_local, r.job_name): (r.id, r.job_count) for r in reports.job_count(df).collect()}
    assert counts == {(None, "x"): (1, 2), ("北京", "x"): (2, 1)}
