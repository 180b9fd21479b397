"""Catalog tables: create-or-replace writes and whole-table reads."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from jobsift.session import DEFAULT_DATABASE, ensure_database


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"`{database}`.`{name}`"


def save_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> str:
    """Create or wholly replace a managed catalog table; creates the database if missing.

    The table keeps the DataFrame's column order and types, also when it has no rows.
    Returns the qualified table name.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    target = qualified(name, database)
    writer = df.write.mode("overwrite").format("parquet")
    own = _own_folder(spark, name, database)
    if own:
        writer.option("path", own).saveAsTable(target)
        return target
    try:
        writer.saveAsTable(target)
    except SparkRuntimeException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        # A save that was stopped has left files without a catalog entry.  They
        # may not be ours to remove, so the table gets a folder of its own.
        home = spark.sql(f"DESCRIBE DATABASE `{database}`").filter("info_name = 'Location'").first()
        writer.option("path", f"{home.info_value.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}").saveAsTable(target)
    return target


def _own_folder(spark: SparkSession, name: str, database: str) -> str | None:
    """The folder that an earlier save gave the table because its usual one was taken."""
    if not table_exists(spark, name, database):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(name, database)}").filter("col_name = 'Location'").collect()
    location = rows[-1].data_type if rows else ""
    return location if re.search(rf"/{re.escape(name)}-[0-9a-f]{{12}}/?$", location) else None


def table_exists(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> bool:
    return spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{name}")


def load_table(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Read a whole catalog table; fails clearly when it was never saved."""
    if not table_exists(spark, name, database):
        raise LookupError(f"catalog table {database}.{name} does not exist; run the job that builds it first")
    return spark.table(qualified(name, database))
