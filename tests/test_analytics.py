"""Analytics reports against reference SQL, and the sketch-based ones against
exact answers within their stated bounds."""

from __future__ import annotations

import math

import pytest

from jobsift.plans import analytics, analytics_sql
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("salary_stats_by_job", analytics.run_salary_stats_by_job, analytics_sql.SALARY_STATS_BY_JOB_SQL),
    ("salary_stats_by_location", analytics.run_salary_stats_by_location, analytics_sql.SALARY_STATS_BY_LOCATION_SQL),
    ("salary_by_experience", analytics.run_salary_by_experience, analytics_sql.SALARY_BY_EXPERIENCE_SQL),
    ("salary_by_company_size", analytics.run_salary_by_company_size, analytics_sql.SALARY_BY_COMPANY_SIZE_SQL),
    ("avg_salary_by_location_job", analytics.run_avg_salary_by_location_job, analytics_sql.AVG_SALARY_BY_LOCATION_JOB_SQL),
    ("job_count_by_location", analytics.run_job_count_by_location, analytics_sql.JOB_COUNT_BY_LOCATION_SQL),
    ("postings_per_company", analytics.run_postings_per_company, analytics_sql.POSTINGS_PER_COMPANY_SQL),
    ("top_companies_by_postings", analytics.run_top_companies_by_postings, analytics_sql.TOP_COMPANIES_BY_POSTINGS_SQL),
    ("location_job_share", analytics.run_location_job_share, analytics_sql.LOCATION_JOB_SHARE_SQL),
    ("distinct_companies_by_job", analytics.run_distinct_companies_by_job, analytics_sql.DISTINCT_COMPANIES_BY_JOB_SQL),
    ("salary_median_by_job", analytics.run_salary_median_by_job, analytics_sql.SALARY_MEDIAN_BY_JOB_SQL),
    ("employer_size_conflicts", analytics.run_employer_size_conflicts, analytics_sql.EMPLOYER_SIZE_CONFLICTS_SQL),
    ("salary_rank_within_job", analytics.run_salary_rank_within_job, analytics_sql.SALARY_RANK_WITHIN_JOB_SQL),
    ("top_paid_per_job", analytics.run_top_paid_per_job, analytics_sql.TOP_PAID_PER_JOB_SQL),
    ("top_paid_per_location", analytics.run_top_paid_per_location, analytics_sql.TOP_PAID_PER_LOCATION_SQL),
    ("salary_gaps_by_job", analytics.run_salary_gaps_by_job, analytics_sql.SALARY_GAPS_BY_JOB_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, name, job, sql):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        assert_same_rows(job(spark, data_dir), data_dir, sql)


def _group_values(data_dir, key):
    _, rows = duck_rows(
        data_dir,
        f"SELECT {key}, list(CAST(job_salary AS DOUBLE) ORDER BY job_salary) FILTER "
        f"(WHERE job_salary IS NOT NULL AND NOT isnan(job_salary)) FROM job_postings GROUP BY {key}",
    )
    return {k: sorted(v or []) for k, v in rows}


def _within_rank_error(values, p, estimate):
    n = len(values)
    if n == 0:
        return estimate is None
    lo = max(1, math.ceil((p - 0.01) * n))
    hi = min(n, math.ceil((p + 0.01) * n))
    return estimate in values and values[lo - 1] <= estimate <= values[hi - 1]


def test_approx_median_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/odd"
    truth = _group_values(data_dir, "job_name")
    rows = analytics.run_salary_median_by_job_approx(spark, data_dir).collect()
    assert len(rows) == len(truth)
    for r in rows:
        assert r.salaried == len(truth[r.job_name])
        assert _within_rank_error(truth[r.job_name], 0.5, r.median_salary)


def test_approx_percentiles_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    truth = _group_values(data_dir, "company_local")
    for r in analytics.run_salary_percentiles_by_location_approx(spark, data_dir).collect():
        values = truth[r.company_local]
        for p, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert _within_rank_error(values, p, est)
        if values:
            assert r.p25 <= r.p50 <= r.p75 <= r.p90


@pytest.mark.parametrize(
    "job,key,value,column",
    [
        (analytics.run_distinct_companies_by_job_approx, "job_name", "company_name", "companies_approx"),
        (analytics.run_distinct_ids_by_location_approx, "company_local", "id", "ids_approx"),
    ],
)
def test_approx_distinct_within_five_percent(spark, data_root, job, key, value, column):
    for folder in ("sf0.1", "odd"):
        data_dir = f"{data_root}/{folder}"
        _, rows = duck_rows(
            data_dir, f"SELECT {key}, COUNT(*), COUNT(DISTINCT {value}) FROM job_postings GROUP BY {key}"
        )
        truth = {k: (n, d) for k, n, d in rows}
        got = job(spark, data_dir).collect()
        assert len(got) == len(truth)
        for r in got:
            postings, exact = truth[r[key]]
            assert r.postings == postings
            assert abs(r[column] - exact) <= math.floor(0.05 * exact), (r, exact)
