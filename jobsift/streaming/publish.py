"""Keep a relational database copy of the current posting table up to date.

Each micro-batch carries the latest state of every posting it touched (see
``latest_per_posting``).  The batch is written to a staging table with Spark's
parallel JDBC writer, then one transaction on the database deletes those
postings from the target and inserts the live ones back.  The statements are
set-based and run by the database; no rows pass through the Spark driver.
Rerunning a batch rewrites the same staging rows and repeats the same
delete-and-insert, so a restart from the checkpoint leaves no duplicate or
stale rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.schema import PAYLOAD_COLUMNS
from jobsift.session import scratch_path
from jobsift.sources.jdbc import JdbcTarget, read_jdbc, write_jdbc
from jobsift.streaming.events import event_stream, latest_per_posting
from jobsift.streaming.runner import run_available

CURRENT_COLUMNS = ["posting_id", *PAYLOAD_COLUMNS, "last_event_time"]


def execute_statements(spark: SparkSession, target: JdbcTarget, statements: list[str]) -> None:
    """Run SQL statements on the database in one transaction (from the driver JVM)."""
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(target.driver)
    props = jvm.java.util.Properties()
    if target.user is not None:
        props.setProperty("user", target.user)
    if target.password is not None:
        props.setProperty("password", target.password)
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_batch(batch: DataFrame, target: JdbcTarget, table: str) -> None:
    """Apply one batch of latest posting states to the database table."""
    staging = f"{table}_staging"
    cols = ", ".join(CURRENT_COLUMNS)
    current = batch.select(*CURRENT_COLUMNS)
    write_jdbc(current.limit(0), target, table, mode="append")
    staged = batch.select(*CURRENT_COLUMNS, (F.col("op") == "upsert").cast("int").alias("is_live"))
    write_jdbc(staged, target, staging, mode="overwrite")
    execute_statements(
        batch.sparkSession,
        target,
        [
            f"DELETE FROM {table} WHERE posting_id IN (SELECT posting_id FROM {staging})",
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} WHERE is_live = 1",
        ],
    )


def stream_publish_current_postings(
    spark: SparkSession,
    topic: str,
    target: JdbcTarget,
    table: str = "current_postings",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the change topic into the database table and return it read back."""
    checkpoint = checkpoint or f"{scratch_path(spark, 'publish-current')}/checkpoint"
    latest = latest_per_posting(event_stream(spark, topic, max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, target, table)

    run_available(latest.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return read_jdbc(spark, target, table)
