"""Fold the stored batches of the streaming tables together, so that reading them
doesn't get slower with every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from jobsift.streaming import events
from jobsift.streaming.sinks import count_stored, fold_batches, folded_until

READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "stream_current_postings": events.read_current_postings,
    "stream_job_count": events.read_job_count,
    "stream_salary_stats": events.read_salary_stats,
    "stream_daily_job_counts": events.read_daily_job_counts,
    "stream_job_count_changes": events.read_job_count_changes,
}
KEYS = {
    "stream_current_postings": ["posting_id"],
    "stream_job_count": ["company_local", "job_name"],
    "stream_salary_stats": ["posting_id"],
    "stream_daily_job_counts": ["window_start", "job_name"],
    "stream_job_count_changes": ["batch_date", "posting_id"],
}


def compact_stream_tables(spark: SparkSession, targets: Mapping[str, str]) -> DataFrame:
    """Fold the tables that the jobs named in ``targets`` keep in the given folders.

    Returns per table its rows and the number of stored pieces a reader goes through
    before and after.  Run it between runs of the streams, which then go on from
    their checkpoints.  Folders of this process that are no longer needed are
    removed; ``sinks.superseded_folders`` lists what earlier ones left.
    """

    def compact(name: str) -> tuple[str, int, int, int]:
        target = targets[name]
        path = f"{target}/counts" if name == "stream_job_count" else target
        before = count_stored(spark, path)
        fold_batches(spark, path, KEYS[name])
        if name == "stream_job_count":
            # A repeated batch needs the postings before it until its counts are folded.
            fold_batches(spark, f"{target}/postings", ["posting_id"], folded_until(spark, path))
        return name, READERS[name](spark, target).count(), before, count_stored(spark, path)

    # The tables are independent; together they keep the cluster busy.
    with ThreadPoolExecutor(max(1, len(targets))) as pool:
        report = list(pool.map(compact, targets))
    return spark.createDataFrame(
        report, "table_name string, row_count bigint, batches_before bigint, batches_after bigint"
    )
