"""Jobs over landed posting files: load typed postings, quarantine bad lines,
summarise each load, and rebuild the seven reports from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.plans.reports import SAVED_COUNTS_SCHEMA, build_reports
from jobsift.schema import POSTING_COLUMNS
from jobsift.session import DEFAULT_DATABASE, materialize, scratch_scope
from jobsift.sources.catalog import load_table, save_table
from jobsift.sources.csv import load_postings, load_summary, parse_posting_lines, quarantine
from jobsift.sources.landed_files import read_landed_files
from jobsift.sources.tables import read_lines

LOADED_TABLE = "postings_loaded"
QUARANTINE_TABLE = "postings_quarantine"


def load_landed_lines(
    lines: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = LOADED_TABLE,
    quarantine_table: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Parse landed lines once (stored in the checkpoint folder), save the typed postings and the
    quarantined lines as tables, and return the saved postings."""
    with scratch_scope(lines.sparkSession):
        parsed = materialize(parse_posting_lines(lines), "parsed-lines")
        save_table(load_postings(parsed), table, database)
        save_table(quarantine(parsed), quarantine_table, database)
    return load_table(lines.sparkSession, table, database)


def refresh_reports_from_lines(lines: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build and save the seven reports from landed files: files named
    demo.csv are the second input, all others the main input.  Files are
    parsed once; returns (table_name, row_count)."""
    with scratch_scope(lines.sparkSession):
        parsed = materialize(load_postings(parse_posting_lines(lines)), "parsed-postings")
        main = parsed.where(F.col("input") == "all").select(*POSTING_COLUMNS)
        demo = parsed.where(F.col("input") == "demo").select(*POSTING_COLUMNS)
        counts = build_reports(main, demo, database, main_is_stored=True).collect()
    return lines.sparkSession.createDataFrame(counts, SAVED_COUNTS_SCHEMA)


def run_load_postings_csv(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Typed posting rows from the landed lines, saved with their quarantine side table."""
    return load_landed_lines(read_lines(spark, data_dir), database)


def run_quarantine_posting_lines(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, table: str = QUARANTINE_TABLE
) -> DataFrame:
    """Landed data lines that do not fit the posting schema, with the reason,
    saved as the quarantine side table."""
    save_table(quarantine(parse_posting_lines(read_lines(spark, data_dir))), table, database)
    return load_table(spark, table, database)


def run_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank lines, data lines and quarantined lines."""
    return load_summary(parse_posting_lines(read_lines(spark, data_dir)))


def run_refresh_reports_from_csv(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The seven reports rebuilt from the landed posting files."""
    return refresh_reports_from_lines(read_lines(spark, data_dir), database)


def run_refresh_reports_from_files(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The seven reports rebuilt from landed CSV files under ``folder``."""
    return refresh_reports_from_lines(read_landed_files(spark, folder), database)
