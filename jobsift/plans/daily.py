"""The daily run: add landed files and stream changes to the posting tables,
then rebuild the seven reports from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.plans.events import merge_events
from jobsift.plans.reports import BIGDATA, JAVA, WEB, build_reports
from jobsift.schema import POSTING_COLUMNS
from jobsift.session import DEFAULT_DATABASE, materialize, scratch_scope
from jobsift.sources.catalog import load_table, save_table
from jobsift.sources.csv import load_postings, parse_posting_lines, quarantine
from jobsift.sources.tables import read_events, read_lines, read_postings

MAIN_TABLE, SECOND_TABLE, QUARANTINE_TABLE = "postings_main", "postings_second", "postings_quarantine"


def report_sizes(main: DataFrame, second: DataFrame) -> dict[str, int]:
    """Rows that each of the seven reports has on these inputs, without building them."""
    pairs = main.groupBy("company_local", "job_name").agg(F.count(F.lit(1)).alias("n"))
    jobs = pairs.groupBy("job_name").agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("n"))
    rows = lambda name: F.sum(F.when(F.col("job_name") == name, F.col("n")))
    sizes = jobs.agg(
        rows(WEB).alias("web"),
        rows(JAVA).alias("java"),
        F.count(F.lit(1)).alias("avg_salary"),
        F.sum("pairs").alias("max_min_salary"),
        F.sum("pairs").alias("job_count"),
        F.sum("n").alias("job_order_salary"),
    ).first()
    found = {name: n or 0 for name, n in sizes.asDict().items()}
    return found | {"bigdata": second.where(F.col("job_name") == BIGDATA).count()}


def refresh_daily(
    main: DataFrame, second: DataFrame, lines: DataFrame, events: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Save the new posting tables, the quarantined lines and the seven reports.

    Landed rows join the main or second table by their file; ``events`` are then
    merged into the main one.  The inputs stay as they are, so a run can be
    repeated after a stop.  Returns ``table_name, row_count, previous_row_count``.
    """
    spark = main.sparkSession
    with scratch_scope(spark):
        parsed = materialize(parse_posting_lines(lines), "parsed-lines")
        save_table(quarantine(parsed), QUARANTINE_TABLE, database)
        landed = load_postings(parsed)
        added = lambda source: landed.where(F.col("input") == source).select(*POSTING_COLUMNS)
        save_table(merge_events(main.unionByName(added("all")), events), MAIN_TABLE, database)
        save_table(second.unionByName(added("demo")), SECOND_TABLE, database)
        new = [load_table(spark, table, database) for table in (MAIN_TABLE, SECOND_TABLE)]
        saved = build_reports(*new, database, main_is_stored=True).collect()
    before = report_sizes(main, second)
    rows = [(r.table_name, r.row_count, before[r.table_name]) for r in saved]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, previous_row_count bigint")


def run_daily_refresh(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The daily run over the posting tables, landed lines and change messages of a folder."""
    inputs = [read_postings(spark, data_dir, source) for source in ("all", "demo")]
    return refresh_daily(*inputs, read_lines(spark, data_dir), read_events(spark, data_dir), database)
