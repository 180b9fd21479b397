"""Golden results on a small hand-made CSV, properties of the dense row ids
under any partitioning, and physical-plan checks."""

from __future__ import annotations

import io
import contextlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobsift.operators.row_ids import with_row_id
from jobsift.plans import analytics, reports
from jobsift.sources.csv import read_postings_csv
from jobsift.sources.tables import read_postings
from tests.test_landing import EDGE_CSV

GOLDEN = {
    "avg_salary": [
        (1, None, 5.0), (2, "Java", 16.13), (3, "Web", 30.0), (4, "java", None),
        (5, "web", 16.83), (6, "web ", 8.0), (7, "大数据", 30.0),
    ],
    "max_min_salary": [
        (1, None, "大数据", 20.0, 20.0), (2, "上海", "Java", 20.0, 20.0), (3, "上海", "web ", 8.0, 8.0),
        (4, "北京", None, 5.0, 5.0), (5, "北京", "Web", 30.0, 30.0), (6, "北京", "web", 20.0, 10.5),
        (7, "深圳", "Java", 12.25, 12.25), (8, "深圳", "java", None, None), (9, "深圳", "大数据", 40.0, 40.0),
    ],
    "job_count": [
        (1, None, "大数据", 1), (2, "上海", "Java", 2), (3, "上海", "web ", 1),
        (4, "北京", None, 1), (5, "北京", "Web", 1), (6, "北京", "web", 3),
        (7, "深圳", "Java", 1), (8, "深圳", "java", 1), (9, "深圳", "大数据", 2),
    ],
    "job_order_salary": [
        (1, "大数据", 40.0), (2, "Web", 30.0), (3, "Java", 20.0), (4, "web", 20.0), (5, "web", 20.0),
        (6, "大数据", 20.0), (7, "Java", 12.25), (8, "web", 10.5), (9, "web ", 8.0), (10, None, 5.0),
        (11, "Java", None), (12, "java", None), (13, "大数据", None),
    ],
}


def test_golden_reports_on_edge_csv(spark, tmp_path):
    path = tmp_path / "all.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    postings = read_postings_csv(spark, str(path))
    builders = {
        "avg_salary": reports.avg_salary,
        "max_min_salary": reports.max_min_salary,
        "job_count": reports.job_count,
        "job_order_salary": reports.job_order_salary,
    }
    for name, build in builders.items():
        got = [tuple(r) for r in build(postings).orderBy("id").collect()]
        assert got == GOLDEN[name], name
    names = [("web", "web"), ("java", "Java"), ("bigdata", "大数据")]
    ids = {name: sorted(r.id for r in reports.category(postings, v).collect()) for name, v in names}
    assert ids == {"web": ["1", "2", "2"], "java": ["5", "6", "7"], "bigdata": ["10", "12", "9"]}


@settings(max_examples=12, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=0, max_size=60),
    partitions=st.integers(1, 9),
)
def test_row_ids_are_dense_for_any_partitioning(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(partitions)
    rows = with_row_id(df, [F.col("v").desc_nulls_last()]).collect()
    assert sorted(r.id for r in rows) == list(range(1, len(values) + 1))
    ordered = [r.v for r in sorted(rows, key=lambda r: r.id)]
    assert ordered == sorted(values, key=lambda v: (v is None, -(v or 0)))


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_extract_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.category(read_postings(spark, sf001, "all"), "web"))
    assert "EqualTo(job_name,web)" in plan


def test_aggregate_reads_only_needed_columns(spark, sf001):
    plan = _plan(analytics.salary_stats(read_postings(spark, sf001, "all"), "job_name"))
    assert "ReadSchema: struct<job_name:string,job_salary:float>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.top_paid_per_job(read_postings(spark, sf001, "all")))
    assert plan.count("WindowGroupLimit") >= 2


def test_salary_ranking_spreads_over_partitions(spark, sf01):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = reports.job_order_salary(read_postings(spark, sf01, "all"))
        sizes = out.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1
    assert max(r["count"] for r in sizes) < out.count()


def test_header_only_file_gives_empty_typed_reports(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text("id,job_name,work_demand,company_local,company_name,guimo,job_salary,job_salary_fif,demand\n")
    postings = read_postings_csv(spark, str(path))
    assert postings.count() == 0
    reports.build_reports(postings, postings, "test_header_only", ["avg_salary", "job_order_salary"])
    assert spark.table("test_header_only.avg_salary").columns == ["id", "job_name", "average_job_salary"]
    assert spark.table("test_header_only.job_order_salary").count() == 0


def test_missing_path_fails(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_postings_csv(spark, str(tmp_path / "nowhere.csv")).count()


def test_nan_and_number_in_one_group(spark):
    from jobsift.schema import POSTING_SCHEMA

    rows = [
        ("1", "web", None, "北京", None, None, float("nan"), None, None),
        ("2", "web", None, "北京", None, None, 1.0, None, None),
    ]
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    avg = reports.avg_salary(df).first()
    rng = reports.max_min_salary(df).first()
    assert avg.average_job_salary != avg.average_job_salary
    assert rng.max_salary != rng.max_salary and rng.min_salary == 1.0


def test_merge_reads_the_posting_table_once(spark, sf001):
    from jobsift.plans.events import merge_events
    from jobsift.sources.tables import read_events

    plan = _plan(merge_events(read_postings(spark, sf001, "all"), read_events(spark, sf001)))
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "job_postings.parquet" in line]
    assert len(scans) == 1


def test_duplicate_id_shuffle_carries_no_posting_text(spark, sf001):
    from jobsift.plans.quality import duplicate_id_report

    plan = _plan(duplicate_id_report(read_postings(spark, sf001, "all")))
    # In the formatted plan each operator's details list its input columns;
    # no aggregate key or exchange input may hold the posting text.
    aggregate_keys = [line for line in plan.splitlines() if line.strip().startswith("Keys [")]
    assert aggregate_keys and all("demand" not in line for line in aggregate_keys)
    sections = plan.split("\n\n")
    exchange_inputs = [sec for sec in sections if ") Exchange" in sec]
    assert exchange_inputs and all("demand" not in sec for sec in exchange_inputs)
