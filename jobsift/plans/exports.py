"""Publish saved report tables to a relational database.

Each export copies one catalog table unchanged to the database table of the
same name (overwrite by default, append on request) and returns the rows read
back.  ``publish_all_reports`` copies all seven; rerunning it after a stop
overwrites every target again, so it ends in the same state as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobsift.plans.reports import REPORT_TABLES
from jobsift.session import DEFAULT_DATABASE
from jobsift.sources.catalog import load_table
from jobsift.sources.jdbc import JdbcTarget, read_jdbc, write_jdbc

PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def export_table(
    spark: SparkSession,
    table: str,
    target: JdbcTarget,
    target_table: str | None = None,
    mode: str = "overwrite",
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Copy catalog table ``table`` to the database and return the rows read back.

    Fails with a clear error when the catalog table was never saved.
    """
    write_jdbc(load_table(spark, table, database), target, target_table or table, mode)
    return read_jdbc(spark, target, target_table or table)


def export_append(
    spark: SparkSession,
    table: str,
    target: JdbcTarget,
    target_table: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Append catalog table ``table`` to the database table (created when
    missing; nothing is updated or removed) and return the rows read back."""
    if table not in REPORT_TABLES:
        raise ValueError(f"{table!r} is not one of the report tables {REPORT_TABLES}")
    return export_table(spark, table, target, target_table, mode="append", database=database)


def publish_all_reports(
    spark: SparkSession, target: JdbcTarget, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Overwrite the seven report tables in the database; (table_name, row_count) read back.

    A table missing from the catalog raises for that table after the others
    are published, and is not reported.
    """
    published, missing = [], []
    for table in REPORT_TABLES:
        try:
            back = export_table(spark, table, target, database=database)
        except LookupError:
            missing.append(table)
            continue
        published.append((table, back.count()))
    if missing:
        raise LookupError(f"catalog tables not found, not published: {missing}")
    return spark.createDataFrame(published, PUBLISHED_SCHEMA)
