"""Load landed posting files as they arrive.

Landed files are delivered as a Parquet table of physical lines (file_path,
line_no, line), one file or a folder of files; a landed file's lines
arrive together.  The file source records which files each micro-batch took
in the checkpoint, and each batch's output replaces its own ``batch_id``
partition, so after any stop and restart every file is loaded exactly once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from jobsift.schema import LINE_SCHEMA, PARSED_LINE_SCHEMA
from jobsift.session import scratch_path
from jobsift.sources.csv import load_postings, parse_posting_lines, quarantine
from jobsift.sources.landed_files import stream_landed_files
from jobsift.sources.tables import table_path
from jobsift.streaming.runner import run_available, stream_table
from jobsift.streaming.sinks import read_batches, write_batch_partition

QUARANTINE_SCHEMA = "file_path string, line_no bigint, line string, reason string"


def line_stream(spark: SparkSession, lines_table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines of the table at ``lines_table`` as a stream."""
    return stream_table(spark, lines_table, LINE_SCHEMA, max_files_per_trigger)


def _load_stream(
    spark: SparkSession,
    lines: DataFrame,
    target: str | None,
    quarantine_target: str | None,
    checkpoint: str | None,
) -> DataFrame:
    base = scratch_path(spark, "landed-postings")
    target = target or f"{base}/postings"
    quarantine_target = quarantine_target or f"{base}/quarantine"
    checkpoint = checkpoint or f"{base}/checkpoint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_posting_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(load_postings(parsed), batch_id, target)
            write_batch_partition(quarantine(parsed), batch_id, quarantine_target)
        finally:
            parsed.unpersist()

    run_available(lines.writeStream.foreachBatch(apply), checkpoint)
    return read_batches(spark, target, PARSED_LINE_SCHEMA)


def stream_load_landed_files(
    spark: SparkSession,
    lines_table: str,
    target: str | None = None,
    quarantine_target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse newly landed lines into the typed posting table at ``target``
    (quarantined lines also go to ``quarantine_target``) and return all
    loaded rows."""
    lines = line_stream(spark, lines_table, max_files_per_trigger)
    return _load_stream(spark, lines, target, quarantine_target, checkpoint)


def stream_load_csv_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    quarantine_target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int = 100,
) -> DataFrame:
    """The same load for the landed CSV files themselves, as they arrive in ``folder``."""
    lines = stream_landed_files(spark, folder, max_files_per_trigger=max_files_per_trigger)
    return _load_stream(spark, lines, target, quarantine_target, checkpoint)


def run_stream_load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines in the data folder loaded as a stream."""
    return stream_load_landed_files(spark, table_path(data_dir, "posting_lines"))
