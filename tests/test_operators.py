"""Basic operators and the laws of the aggregate reports on generated data."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobsift.operators import basic
from jobsift.plans import reports
from jobsift.schema import POSTING_SCHEMA


def _postings(spark, rows):
    return spark.createDataFrame(
        [(str(i), job, None, loc, None, None, sal, None, None) for i, (job, loc, sal) in enumerate(rows)],
        POSTING_SCHEMA,
    )


def test_basic_operators(spark):
    df = _postings(spark, [("web", "北京", 1.0), ("Web", None, 2.0), (None, "上海", None), ("web", "上海", 3.0)])
    assert basic.filter_equals(df, "job_name", "web").count() == 2
    assert basic.filter_equals(df, "job_name", None).count() == 0


job_names = st.sampled_from(["web", "Web", "web ", "Java", "大数据", None])
locations = st.sampled_from(["北京", "上海", " 深圳", None])
salaries = st.one_of(st.none(), st.sampled_from([0.0, 0.25, 7.5, 12.0, 1500.0, float("nan")]))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(job_names, locations, salaries), min_size=1, max_size=40))
def test_report_laws(spark, rows):
    df = _postings(spark, rows)
    counts = reports.job_count(df).collect()
    assert sum(r.job_count for r in counts) == len(rows)
    assert sorted(r.id for r in counts) == list(range(1, len(counts) + 1))
    ranges = {(r.company_local, r.job_name): r for r in reports.max_min_salary(df).collect()}
    assert {(r.company_local, r.job_name): r.id for r in counts} == {k: r.id for k, r in ranges.items()}
    for r in ranges.values():
        if r.max_salary is not None and r.max_salary == r.max_salary and r.min_salary == r.min_salary:
            assert r.min_salary <= r.max_salary
    order = reports.job_order_salary(df).orderBy("id").collect()
    assert [r.id for r in order] == list(range(1, len(rows) + 1))
    numbers = [r.job_salary for r in order if r.job_salary is not None and r.job_salary == r.job_salary]
    assert numbers == sorted(numbers, reverse=True)


def test_row_digest_equality_rules(spark):
    from jobsift.functions import row_digest
    from jobsift.schema import POSTING_COLUMNS

    nan = float("nan")
    rows = [
        ("1", "web", None, None, None, None, nan, None, "a,b"),
        ("1", "web", None, None, None, None, nan, None, "a,b"),
        ("1", "web", None, None, None, None, 0.0, None, "a,b"),
        ("1", "web", None, None, None, None, -0.0, None, "a,b"),
        ("1", "web", "", None, None, None, 0.0, None, "a,b"),
        ("1", "web", None, None, None, None, None, None, "a,b"),
    ]
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    digests = [r[0] for r in df.select(row_digest(POSTING_COLUMNS, POSTING_SCHEMA)).collect()]
    assert digests[0] == digests[1]
    assert digests[2] == digests[3]
    assert len({digests[0], digests[2], digests[4], digests[5]}) == 4
