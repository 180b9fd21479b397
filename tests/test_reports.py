"""The seven saved reports against their reference SQL, plus saved-table checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsift.plans import reports, reports_sql
from jobsift.schema import REPORT_SCHEMAS
from jobsift.sources.tables import read_postings
from tests.conftest import assert_same_rows

CASES = [
    ("web", reports.run_web_postings, reports_sql.WEB_POSTINGS_SQL),
    ("java", reports.run_java_postings, reports_sql.JAVA_POSTINGS_SQL),
    ("bigdata", reports.run_bigdata_postings, reports_sql.BIGDATA_POSTINGS_SQL),
    ("avg_salary", reports.run_avg_salary, reports_sql.AVG_SALARY_SQL),
    ("max_min_salary", reports.run_max_min_salary, reports_sql.MAX_MIN_SALARY_SQL),
    ("job_count", reports.run_job_count, reports_sql.JOB_COUNT_SQL),
    ("job_order_salary", reports.run_job_order_salary, reports_sql.JOB_ORDER_SALARY_SQL),
]


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf01, table, job, sql):
    result = job(spark, sf01, database="test_reports")
    assert_same_rows(result, sf01, sql)
    assert spark.catalog.tableExists(f"test_reports.{table}")


def test_top_salary_preview(spark, sf01):
    assert_same_rows(reports.run_top_salary_preview(spark, sf01), sf01, reports_sql.TOP_SALARY_PREVIEW_SQL)


def test_job_order_salary_ids_dense_without_coalescing(spark, sf01):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = reports.job_order_salary(read_postings(spark, sf01, "all"))
        ids = [r.id for r in out.select("id").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_refresh_all_reports_counts(spark, sf001):
    counts = {r.table_name: r.row_count for r in reports.refresh_all_reports(spark, sf001, "test_refresh").collect()}
    postings = read_postings(spark, sf001, "all")
    assert counts["job_order_salary"] == postings.count()
    assert counts["web"] == postings.filter(F.col("job_name") == "web").count()
    assert set(counts) == set(reports.REPORT_TABLES)
    # A second run replaces the tables rather than adding to them.
    again = {r.table_name: r.row_count for r in reports.refresh_all_reports(spark, sf001, "test_refresh").collect()}
    assert again == counts


def test_empty_input_keeps_report_schemas(spark, sf001):
    empty = read_postings(spark, sf001, "all").limit(0)
    counts = reports.build_reports(empty, empty, "test_empty").collect()
    assert all(r.row_count == 0 for r in counts)
    for table, ddl in REPORT_SCHEMAS.items():
        saved = spark.table(f"test_empty.{table}").schema
        assert [(f.name, f.dataType) for f in saved] == [
            (f.name, f.dataType) for f in spark.createDataFrame([], ddl).schema
        ], table


def test_saved_report_leaves_no_scratch_folders(spark, sf001):
    import os
    from urllib.parse import urlparse

    from jobsift.session import checkpoint_dir

    root = urlparse(checkpoint_dir(spark)).path
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    reports.run_job_order_salary(spark, sf001, database="test_scratch").count()
    after = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert not [p for p in after - before if p.startswith("row-ids-")]
