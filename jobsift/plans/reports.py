"""The seven saved reports: three category extracts and four salary/count reports.

Report functions take posting DataFrames and return DataFrames; job functions
read the inputs from a data folder, save the report as a catalog table of the
same name and return the saved table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions import salary_desc
from jobsift.operators.aggregates import group_avg, group_count, group_max_min
from jobsift.operators.basic import filter_equals
from jobsift.operators.row_ids import with_row_id
from jobsift.schema import POSTING_COLUMNS
from jobsift.session import DEFAULT_DATABASE, materialize, scratch_scope
from jobsift.sources.catalog import load_table, save_table
from jobsift.sources.csv import read_postings_csv
from jobsift.sources.tables import read_postings

# Categories the extracts keep, matched exactly, and the input each reads.
WEB, JAVA, BIGDATA = "web", "Java", "大数据"
EXTRACTS = {"web": ("all", WEB), "java": ("all", JAVA), "bigdata": ("demo", BIGDATA)}
REPORT_TABLES = ["web", "java", "bigdata", "avg_salary", "max_min_salary", "job_count", "job_order_salary"]

def location_job_order() -> list:
    """Key order of the numbered location reports: ascending code points, NULL first."""
    return [F.col("company_local").asc_nulls_first(), F.col("job_name").asc_nulls_first()]


def salary_order() -> list:
    """Salary from the highest (NaN first, NULL last), ties by job_name."""
    return [salary_desc("job_salary"), F.col("job_name").asc_nulls_first()]


SAVED_COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def category(postings: DataFrame, value: str | None) -> DataFrame:
    """Postings whose job_name equals ``value`` exactly; all nine columns unchanged."""
    return filter_equals(postings.select(*POSTING_COLUMNS), "job_name", value)


def avg_salary(postings: DataFrame) -> DataFrame:
    """Rounded mean salary per job_name, numbered 1..N by job_name."""
    groups = group_avg(postings, ["job_name"], "job_salary", "average_job_salary")
    return with_row_id(groups, [F.col("job_name").asc_nulls_first()])


def max_min_salary(postings: DataFrame) -> DataFrame:
    """Highest and lowest salary per (company_local, job_name), numbered in key order."""
    groups = group_max_min(postings, ["company_local", "job_name"], "job_salary")
    return with_row_id(groups, location_job_order())


def job_count(postings: DataFrame) -> DataFrame:
    """Postings per (company_local, job_name), numbered in key order."""
    groups = group_count(postings, ["company_local", "job_name"])
    return with_row_id(groups, location_job_order())


def job_order_salary(postings: DataFrame) -> DataFrame:
    """Every posting's job_name and salary, numbered 1..N from the highest salary.

    Ties on salary are broken by job_name; rows still tied are identical.
    """
    return with_row_id(postings.select("job_name", "job_salary"), salary_order())


def top_salary_preview(postings: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of job_order_salary: a top-k, never a full sort."""
    top = postings.select("job_name", "job_salary").orderBy(*salary_order()).limit(n)
    numbered = top.withColumn("id", F.row_number().over(Window.orderBy(*salary_order())).cast("bigint"))
    return numbered.select("id", "job_name", "job_salary")


# Builders for the reports read from the main input.
MAIN_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "web": lambda p: category(p, WEB),
    "java": lambda p: category(p, JAVA),
    "avg_salary": avg_salary,
    "max_min_salary": max_min_salary,
    "job_count": job_count,
    "job_order_salary": job_order_salary,
}


def _shared_main_input(postings: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """One read of the main input serving every chosen report.

    The aggregate reports need only job_name, company_local and job_salary;
    full rows are kept only for the extracted categories.  The projection is
    stored once in the checkpoint folder, so each report reads it (only the
    columns it needs) instead of the source.
    """
    wanted = set(wanted)
    names = [EXTRACTS[t][1] for t in ("web", "java") if t in wanted]
    keep = F.col("job_name").isin(names) if names else F.lit(False)
    narrow = {"job_name", "company_local", "job_salary"}
    cols = [F.col(c) if c in narrow else F.when(keep, F.col(c)).alias(c) for c in POSTING_COLUMNS]
    return materialize(postings.select(*cols), "shared-postings")


def build_reports(
    main: DataFrame,
    demo: DataFrame,
    database: str = DEFAULT_DATABASE,
    reports: Iterable[str] | None = None,
    parallel_jobs: int = 4,
    main_is_stored: bool = False,
) -> DataFrame:
    """Build the chosen reports (default all seven), save each as a catalog
    table of its name, and return (table_name, row_count) of the saved tables.
    Up to ``parallel_jobs`` reports are written at the same time.  Pass
    ``main_is_stored`` when ``main`` already reads a stored copy, so it is used
    as is instead of being stored again."""
    chosen = list(REPORT_TABLES if reports is None else reports)
    unknown = set(chosen) - set(REPORT_TABLES)
    if unknown:
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    spark = main.sparkSession
    with scratch_scope(spark):
        counts = _build_and_save_all(main, demo, database, chosen, parallel_jobs, main_is_stored)
    return spark.createDataFrame(counts, SAVED_COUNTS_SCHEMA)


def _build_and_save_all(
    main: DataFrame,
    demo: DataFrame,
    database: str,
    chosen: list[str],
    parallel_jobs: int,
    main_is_stored: bool,
) -> list[tuple[str, int]]:
    spark = main.sparkSession
    shared = main
    if not main_is_stored and any(t in MAIN_REPORTS for t in chosen):
        shared = _shared_main_input(main, chosen)

    def build_and_save(table: str) -> tuple[str, int]:
        with scratch_scope(spark):
            report = category(demo, BIGDATA) if table == "bigdata" else MAIN_REPORTS[table](shared)
            save_table(report, table, database)
        return table, load_table(spark, table, database).count()

    ordered = [t for t in REPORT_TABLES if t in chosen]
    # The reports are independent jobs; submitting them together keeps the
    # cluster busy while each one's last tasks finish.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_jobs, len(ordered)))) as pool:
        return list(pool.map(build_and_save, ordered))


def refresh_all_reports(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_DATABASE,
    reports: Iterable[str] | None = None,
) -> DataFrame:
    """Read each posting input once, build the reports and overwrite their tables."""
    return build_reports(
        read_postings(spark, data_dir, "all"), read_postings(spark, data_dir, "demo"), database, reports
    )


def _save_and_read(
    spark: SparkSession, build: Callable[[], DataFrame], table: str, database: str
) -> DataFrame:
    """Build and save a report, drop the intermediate folders it made, and
    return the saved table."""
    with scratch_scope(spark):
        save_table(build(), table, database)
    return load_table(spark, table, database)


def _run_report(
    spark: SparkSession,
    data_dir: str,
    source: str,
    build: Callable[[DataFrame], DataFrame],
    table: str,
    database: str,
) -> DataFrame:
    """Build a report from one posting input, save it as ``table`` and return the saved rows."""
    return _save_and_read(spark, lambda: build(read_postings(spark, data_dir, source)), table, database)


def run_web_postings(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Extract postings named exactly 'web' from the main input into table web."""
    return _run_report(spark, data_dir, "all", MAIN_REPORTS["web"], "web", database)


def run_java_postings(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Extract postings named exactly 'Java' from the main input into table java."""
    return _run_report(spark, data_dir, "all", MAIN_REPORTS["java"], "java", database)


def run_bigdata_postings(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Extract postings named exactly '大数据' from the second input into table bigdata."""
    return _run_report(spark, data_dir, "demo", lambda p: category(p, BIGDATA), "bigdata", database)


def run_avg_salary(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Mean salary per job category, saved as avg_salary."""
    return _run_report(spark, data_dir, "all", avg_salary, "avg_salary", database)


def run_max_min_salary(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Highest and lowest salary per location and job, saved as max_min_salary."""
    return _run_report(spark, data_dir, "all", max_min_salary, "max_min_salary", database)


def run_job_count(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Postings per location and job, saved as job_count."""
    return _run_report(spark, data_dir, "all", job_count, "job_count", database)


def run_job_order_salary(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every posting numbered from the highest salary, saved as job_order_salary."""
    return _run_report(spark, data_dir, "all", job_order_salary, "job_order_salary", database)


def run_category_postings(
    spark: SparkSession,
    data_dir: str,
    source: str = "all",
    value: str | None = JAVA,
    table: str = "category_extract",
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Extract one job category, matched exactly, from either input
    (``source`` 'all' or 'demo'), save it as catalog table ``table`` and
    return the saved rows."""
    return _run_report(spark, data_dir, source, lambda p: category(p, value), table, database)


def run_top_salary_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` highest-paid postings, numbered as in job_order_salary."""
    return top_salary_preview(read_postings(spark, data_dir, "all"), n)


def build_reports_from_csv(
    spark: SparkSession, main: str, second: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Build and save the seven reports from headered CSV with one row per line.

    ``main`` and ``second`` are files or folders of files; large files are read
    in several parts at once.  Returns ``table_name, input_rows, row_count``.
    """
    with scratch_scope(spark):
        # Parsed once: every report reads the stored copies.
        paths = {"main": main, "second": second}
        inputs = {name: materialize(read_postings_csv(spark, path), f"{name}-csv") for name, path in paths.items()}
        rows = {name: df.count() for name, df in inputs.items()}
        saved = build_reports(inputs["main"], inputs["second"], database, main_is_stored=True).collect()
    counts = [(r.table_name, rows["second" if r.table_name == "bigdata" else "main"], r.row_count) for r in saved]
    return spark.createDataFrame(counts, "table_name string, input_rows bigint, row_count bigint")


def run_refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven reports from the Parquet inputs, saved in the default database."""
    return refresh_all_reports(spark, data_dir)

