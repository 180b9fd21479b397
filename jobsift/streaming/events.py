"""Streaming jobs over the posting change topic.

The topic is a Parquet table of change messages, one file or a folder of files,
read as they arrive.  Messages may be delivered twice and arrive late:

* current state is the streaming maximum of (event_time, event_id, ...) per
  posting, which copies cannot change and late messages only change when they
  are the latest; no watermark, so nothing is dropped for lateness;
* append-only logs and counts drop repeated deliveries by event_id.  Nothing
  promises that delivery order follows arrival_time, so no watermark may cut
  this state: it holds one key per distinct message (use the RocksDB state
  store for large topics);
* statistics over the current state are taken from a table of each posting's newest
  values, so a changed or deleted posting stops counting under its old ones;
* posting counts are stored, and every micro-batch adds its changes to them.

``jobsift.streaming.compaction`` folds the stored batches of these tables together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.operators.aggregates import salary_summary_columns
from jobsift.operators.joins import join_on_keys
from jobsift.plans.events import delay_seconds, utc_date
from jobsift.schema import EVENT_SCHEMA, PAYLOAD_COLUMNS
from jobsift.session import DEFAULT_DATABASE
from jobsift.sources.catalog import load_table, save_table
from jobsift.sources.tables import table_path
from jobsift.streaming.runner import job_paths, run_available, stream_table
from jobsift.streaming.sinks import folded_until, read_batch, read_batches, read_latest, write_batch_partition

DEFAULT_CATEGORIES = ("web", "Java")


def event_stream(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change messages as a stream, in file arrival order."""
    return stream_table(spark, topic, EVENT_SCHEMA, max_files_per_trigger)


# --- current postings ---------------------------------------------------------

def latest_per_posting(events: DataFrame, values: Sequence[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """Streaming maximum of (event_time, event_id, ...) per posting_id, with the
    payload columns ``values``."""
    latest = F.max(F.struct("event_time", "event_id", "op", *values)).alias("latest")
    return events.groupBy("posting_id").agg(latest).select(
        "posting_id",
        F.col("latest.op").alias("op"),
        *[F.col(f"latest.{c}").alias(c) for c in values],
        F.col("latest.event_time").alias("last_event_time"),
    )


def _keep_latest(
    spark: SparkSession,
    topic: str,
    values: Sequence[str],
    name: str,
    target: str | None,
    checkpoint: str | None,
    max_files_per_trigger: int | None,
) -> str:
    """Append, batch by batch, the new state of the postings that the topic's
    messages touched; returns the folder of that table."""
    target, checkpoint = job_paths(spark, name, target, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.withColumn("live", F.col("op") == "upsert"), batch_id, target)

    latest = latest_per_posting(event_stream(spark, topic, max_files_per_trigger), values)
    run_available(latest.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return target


def _read_current(
    spark: SparkSession, target: str, values: Sequence[str], before: int | None = None
) -> DataFrame:
    """Live postings of a table of newest states, as of the batch before ``before``."""
    payload = ", ".join(f"{c} {EVENT_SCHEMA[c].dataType.simpleString()}" for c in values)
    schema = f"posting_id string, {payload}, last_event_time timestamp, live boolean"
    return read_latest(spark, target, ["posting_id"], schema, before).select("posting_id", *values, "last_event_time")


def stream_current_postings(
    spark: SparkSession,
    topic: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the current posting table at ``target`` from the change topic
    and return its live rows.  Each micro-batch appends the new state of
    the postings it touched; readers take the newest and skip deleted ones."""
    target = _keep_latest(
        spark, topic, PAYLOAD_COLUMNS, "current-postings", target, checkpoint, max_files_per_trigger
    )
    return read_current_postings(spark, target)


def read_current_postings(spark: SparkSession, target: str) -> DataFrame:
    return _read_current(spark, target, PAYLOAD_COLUMNS)


# --- append-only logs ---------------------------------------------------------


def _once_per_event(events: DataFrame) -> DataFrame:
    """Drop repeated deliveries (exact copies of a message) across all batches."""
    return events.dropDuplicates(["event_id"])


def _append_to_parquet(df: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Run the stream into the Parquet table at ``target`` and read it back."""
    run_available(df.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return read_batches(df.sparkSession, target, df.schema)


def stream_category_extract(
    spark: SparkSession,
    topic: str,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each upsert message of the chosen categories (exact names) once."""
    target, checkpoint = job_paths(spark, "category-extract", target, checkpoint)
    events = event_stream(spark, topic, max_files_per_trigger)
    chosen = events.where((F.col("op") == "upsert") & F.col("job_name").isin(list(categories)))
    out = _once_per_event(chosen).select(
        "event_id", "posting_id", "job_name", "event_time", "job_salary", "company_local"
    )
    return _append_to_parquet(out, target, checkpoint)


def stream_late_event_log(
    spark: SparkSession,
    topic: str,
    threshold_seconds: float = 3600,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Side log of every message delivered more than ``threshold_seconds`` after its change time."""
    target, checkpoint = job_paths(spark, "late-events", target, checkpoint)
    events = event_stream(spark, topic, max_files_per_trigger)
    late = events.where(delay_seconds() > F.lit(float(threshold_seconds)))
    out = _once_per_event(late).select(
        "event_id", "posting_id", "op", "event_time", "arrival_time", delay_seconds().alias("delay_seconds")
    )
    return _append_to_parquet(out, target, checkpoint)


# --- event-time windows -------------------------------------------------------


def _daily_upserts(events: DataFrame, delay: str | None) -> DataFrame:
    """Distinct upsert messages per (UTC day of event_time, job_name).  With a
    ``delay`` a watermark on event_time bounds the state and drops messages
    older than it; without one every message counts."""
    if delay is None:
        deduped = _once_per_event(events)
    else:
        deduped = events.withWatermark("event_time", delay).dropDuplicates(["event_id", "event_time"])
    return (
        deduped.where(F.col("op") == "upsert")
        .groupBy(F.window("event_time", "1 day").alias("w"), "job_name")
        .agg(F.count(F.lit(1)).alias("upserts"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "job_name", "upserts"
        )
    )


def stream_daily_job_counts(
    spark: SparkSession,
    topic: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upserts per UTC day of change time and job_name, late messages included:
    each micro-batch appends the windows it updated and readers take the newest.  The state
    is one count per (day, job_name), so no watermark is needed to bound it."""
    target, checkpoint = job_paths(spark, "daily-job-counts", target, checkpoint)
    counts = _daily_upserts(event_stream(spark, topic, max_files_per_trigger), None)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.withColumn("live", F.lit(True)), batch_id, target)

    run_available(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return read_daily_job_counts(spark, target)


def read_daily_job_counts(spark: SparkSession, target: str) -> DataFrame:
    schema = "window_start timestamp, window_end timestamp, job_name string, upserts bigint, live boolean"
    return read_latest(spark, target, ["window_start", "job_name"], schema)


def stream_windowed_counts_watermark(
    spark: SparkSession,
    topic: str,
    delay: str = "2 days",
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily upsert counts per job_name with a watermark of ``delay``:
    messages later than the watermark are dropped and each window is appended
    once, when the watermark passes its end."""
    target, checkpoint = job_paths(spark, "windowed-counts", target, checkpoint)
    counts = _daily_upserts(event_stream(spark, topic, max_files_per_trigger), delay)
    return _append_to_parquet(counts, target, checkpoint)


# --- counts over the current state ----------------------------------------------


_PAIR = ["company_local", "job_name"]
_COUNT_SCHEMA = "company_local string, job_name string, job_count bigint, live boolean"


def stream_job_count(
    spark: SparkSession,
    topic: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current postings per (company_local, job_name).

    ``target`` holds two tables: each posting's newest pair (``postings``) and the
    counts (``counts``).  A micro-batch takes the postings it touched out of the
    pair they were in and adds them to their new one, so reading doesn't count.
    """
    target, checkpoint = job_paths(spark, "job-count", target, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.withColumn("live", F.col("op") == "upsert"), batch_id, f"{target}/postings")
        _add_to_counts(spark, target, batch_id)

    latest = latest_per_posting(event_stream(spark, topic, max_files_per_trigger), _PAIR)
    run_available(latest.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return read_job_count(spark, target)


def _add_to_counts(spark: SparkSession, target: str, batch_id: int) -> None:
    """Store the new counts of the pairs that batch ``batch_id`` of the postings
    changed.  Only earlier batches are read besides it, so a repeat gives the same."""
    postings, counts = f"{target}/postings", f"{target}/counts"
    if batch_id <= folded_until(spark, counts):
        return
    touched = read_batch(spark, postings, batch_id)
    if touched is None:
        return
    before = _read_current(spark, postings, _PAIR, batch_id)
    left = join_on_keys(before, touched.select("posting_id"), ["posting_id"], "left_semi")
    moves = touched.where("live").select(*_PAIR, F.lit(1).alias("change")).unionByName(
        left.select(*_PAIR, F.lit(-1).alias("change"))
    )
    changes = moves.groupBy(*_PAIR).agg(F.sum("change").alias("change")).where("change <> 0")
    old = read_latest(spark, counts, _PAIR, _COUNT_SCHEMA, batch_id)
    new = join_on_keys(changes, old, _PAIR, "left").select(
        *_PAIR, (F.coalesce("job_count", F.lit(0)) + F.col("change")).alias("job_count")
    )
    write_batch_partition(new.withColumn("live", F.col("job_count") > 0), batch_id, counts)


def read_job_count(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, f"{target}/counts", _PAIR, _COUNT_SCHEMA)


def stream_salary_stats(
    spark: SparkSession,
    topic: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Salary statistics per job_name over current postings.  Each micro-batch
    appends the new job and salary of the postings it touched, so changed and
    deleted postings stop counting under their old values."""
    target = _keep_latest(
        spark, topic, ["job_name", "job_salary"], "posting-salaries", target, checkpoint, max_files_per_trigger
    )
    return read_salary_stats(spark, target)


def read_salary_stats(spark: SparkSession, target: str) -> DataFrame:
    summary = _read_current(spark, target, ["job_name", "job_salary"]).groupBy("job_name").agg(*salary_summary_columns())
    return summary.drop("salaried")


def stream_job_count_changes(
    spark: SparkSession,
    topic: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Signed changes behind the posting counts, per UTC day of arrival: -1 for the
    (company_local, job_name) pair a posting leaves and +1 for the one it enters.

    The stream keeps the latest message of each posting and day; a posting's
    state at the end of a day is the latest of those up to then.
    """
    target, checkpoint = job_paths(spark, "job-count-changes", target, checkpoint)
    events = event_stream(spark, topic, max_files_per_trigger)
    state = F.struct("event_time", "event_id", "op", "company_local", "job_name")
    daily = events.groupBy(utc_date("arrival_time").alias("batch_date"), "posting_id").agg(F.max(state).alias("state"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.withColumn("live", F.lit(True)), batch_id, target)

    run_available(daily.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return read_job_count_changes(spark, target)


def read_job_count_changes(spark: SparkSession, target: str) -> DataFrame:
    state = "struct<event_time: timestamp, event_id: bigint, op: string, company_local: string, job_name: string>"
    schema = f"batch_date date, posting_id string, state {state}, live boolean"
    daily = read_latest(spark, target, ["batch_date", "posting_id"], schema)
    # A posting has one row a day here, however many messages it got.
    by_day = Window.partitionBy("posting_id").orderBy("batch_date")
    now = F.max("state").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = daily.select("batch_date", "posting_id", now.alias("now"))
    states = states.withColumn("before", F.lag("now").over(by_day))
    pair = lambda side: F.when(F.col(f"{side}.op") == "upsert", F.struct(f"{side}.company_local", f"{side}.job_name"))
    change = lambda side, sign: F.struct(pair(side).alias("pair"), F.lit(sign).alias("change"))
    changed = states.where(~pair("before").eqNullSafe(pair("now")))
    rows = changed.select("batch_date", "posting_id", F.inline(F.array(change("before", -1), change("now", 1))))
    return rows.where(F.col("pair").isNotNull()).select("batch_date", "posting_id", "pair.*", "change")


def run_stream_current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings maintained from the change topic in the data folder."""
    return stream_current_postings(spark, table_path(data_dir, "posting_events"))


def run_stream_category_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages of 'web' and 'Java', each once."""
    return stream_category_extract(spark, table_path(data_dir, "posting_events"))


def run_stream_late_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than an hour late."""
    return stream_late_event_log(spark, table_path(data_dir, "posting_events"))


def run_stream_daily_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily upsert counts per job, late messages included."""
    return stream_daily_job_counts(spark, table_path(data_dir, "posting_events"))


def run_stream_windowed_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily upsert counts per job with a two-day watermark."""
    return stream_windowed_counts_watermark(spark, table_path(data_dir, "posting_events"))


def run_stream_job_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings per location and job from the stream."""
    return stream_job_count(spark, table_path(data_dir, "posting_events"))


def run_stream_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per job over current postings from the stream."""
    return stream_salary_stats(spark, table_path(data_dir, "posting_events"))


def run_stream_job_count_changes(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, table: str = "job_count_changes"
) -> DataFrame:
    """Daily signed changes of the posting counts from the stream, saved as a table."""
    save_table(stream_job_count_changes(spark, table_path(data_dir, "posting_events")), table, database)
    return load_table(spark, table, database)
