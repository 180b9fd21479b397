"""End-to-end refresh: build and save the reports, then publish them.

This is the whole daily flow in one call: each input is read once, the seven
report tables are overwritten in the catalog, and, when a database target is
given, every table is copied to the database under the same name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from jobsift.plans.exports import publish_all_reports
from jobsift.plans.reports import refresh_all_reports
from jobsift.session import DEFAULT_DATABASE
from jobsift.sources.jdbc import JdbcTarget


def refresh_and_publish(
    spark: SparkSession,
    data_dir: str,
    target: JdbcTarget | None = None,
    database: str = DEFAULT_DATABASE,
    reports: Iterable[str] | None = None,
) -> DataFrame:
    """Refresh the reports; publish all seven when ``target`` is given.

    Returns (table_name, row_count) of the saved tables, or of the published
    tables as read back from the database.
    """
    saved = refresh_all_reports(spark, data_dir, database, reports)
    if target is None:
        return saved
    return publish_all_reports(spark, target, database)
