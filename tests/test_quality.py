"""Data-quality reports against reference SQL or a brute-force pandas version."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
import pytest

from jobsift.plans import quality, quality_sql
from tests.conftest import assert_same_rows, normalise

CASES = [
    ("dedup_postings", quality.run_dedup_postings, quality_sql.DEDUP_POSTINGS_SQL),
    ("duplicate_id_report", quality.run_duplicate_id_report, quality_sql.DUPLICATE_ID_REPORT_SQL),
    ("null_profile", quality.run_null_profile, quality_sql.NULL_PROFILE_SQL),
    ("demo_all_reconciliation", quality.run_demo_all_reconciliation, quality_sql.DEMO_ALL_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, name, job, sql):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        assert_same_rows(job(spark, data_dir), data_dir, sql)


def _key(text):
    return None if text is None or text is pd.NA else unicodedata.normalize("NFKC", text).strip().lower()


def _frame(data_root, folder, table):
    # Nullable dtypes keep NULL (pd.NA) apart from NaN.
    return pd.read_parquet(f"{data_root}/{folder}/{table}.parquet", dtype_backend="numpy_nullable")


def test_category_near_miss_brute_force(spark, data_root):
    folder = "odd"
    inputs = {"all": _frame(data_root, folder, "job_postings"), "demo": _frame(data_root, folder, "demo_postings")}
    expected = []
    for category, source in quality.CATEGORY_SOURCES:
        names = inputs[source]["job_name"].dropna()
        for name, n in names.value_counts().items():
            if _key(name) == _key(category):
                expected.append((category, name, name == category, int(n)))
    got = quality.run_category_near_miss_report(spark, f"{data_root}/{folder}").collect()
    assert normalise(tuple(r) for r in got) == normalise(expected)
    assert any(not r.exact for r in got)
    assert not any(r.job_name == "大数据开发" for r in got)


def test_avg_salary_normalized_jobs_brute_force(spark, data_root):
    folder = "odd"
    df = _frame(data_root, folder, "job_postings")
    df["key"] = df["job_name"].map(_key)
    expected = []
    for key, g in df.groupby("key", dropna=False):
        key = None if key is pd.NA or (isinstance(key, float) and math.isnan(key)) else key
        sal = [float(v) for v in g["job_salary"] if v is not pd.NA]
        mean = None if not sal else (float("nan") if any(math.isnan(v) for v in sal) else sum(sal) / len(sal))
        expected.append((key, int(g["job_name"].dropna().nunique()), len(g), mean))
    got = {r.job_key: r for r in quality.run_avg_salary_normalized_jobs(spark, f"{data_root}/{folder}").collect()}
    assert len(got) == len(expected)
    for key, variants, postings, mean in expected:
        r = got[key]
        assert (r.variants, r.postings) == (variants, postings)
        if mean is None:
            assert r.average_job_salary is None
        elif math.isnan(mean):
            assert math.isnan(r.average_job_salary)
        else:
            assert abs(r.average_job_salary - mean) <= 0.005 + 1e-9
