"""Batch jobs over the posting change stream (one message per row).

A message may be delivered twice as an exact copy; every job counts each
event_id once.  A posting's latest event is the one with the greatest
(event_time, event_id): the maximum of that struct is a plain aggregate with a
map-side partial step, so a posting with a very long message history never
lands whole in one task.  History and change logs number events in one global
distributed order instead of a window per posting, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions import round_half_up
from jobsift.operators.joins import join_on_keys
from jobsift.operators.quantiles import exact_median, usable
from jobsift.operators.row_ids import with_running_totals
from jobsift.plans.reports import job_count
from jobsift.schema import PAYLOAD_COLUMNS, POSTING_COLUMNS
from jobsift.session import DEFAULT_DATABASE, scratch_scope
from jobsift.sources.catalog import load_table, save_table
from jobsift.sources.tables import read_events, read_postings

EVENT_COLUMNS = ["event_id", "posting_id", "op", "event_time", "arrival_time", *PAYLOAD_COLUMNS]
DEFAULT_LATE_THRESHOLD_SECONDS = 3600


def utc_date(column: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / F.lit(86_400_000_000)).cast("int"))


def delay_seconds(arrival: str = "arrival_time", event: str = "event_time") -> Column:
    """arrival minus event time in seconds, as a double."""
    return ((F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))) / F.lit(1_000_000.0)).cast("double")


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event_id once (repeated deliveries are exact copies)."""
    return events.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])


def latest_events(events: DataFrame) -> DataFrame:
    """Per posting_id the event with the greatest (event_time, event_id):
    posting_id, op, the payload columns and last_event_time.  Copies of a
    message do not change a maximum, so no de-duplication is needed first."""
    latest = F.max(F.struct("event_time", "event_id", "op", *PAYLOAD_COLUMNS)).alias("__latest")
    return events.groupBy("posting_id").agg(latest).select(
        "posting_id",
        "__latest.op",
        *[F.col(f"__latest.{c}").alias(c) for c in PAYLOAD_COLUMNS],
        F.col("__latest.event_time").alias("last_event_time"),
    )


def current_postings(events: DataFrame) -> DataFrame:
    """Current state of each posting whose latest event is an upsert."""
    latest = latest_events(events)
    return latest.where(F.col("op") == "upsert").drop("op")


def merge_events(postings: DataFrame, events: DataFrame) -> DataFrame:
    """The posting table after applying the change stream.

    Rows whose id has any event are replaced as a whole by that posting's
    latest upsert (or removed if it is a delete); rows with a NULL id or no
    event stay, repeated rows included.  The table is read once: NULL ids get
    distinct salted join keys that can never match a posting id, so they keep
    their rows and spread over all join partitions instead of piling into one.
    """
    latest = latest_events(events)
    touched = latest.select(F.col("posting_id").alias("__key"))
    salted = F.concat(F.lit("\u0000null:"), F.monotonically_increasing_id().cast("string"))
    base = postings.select(*POSTING_COLUMNS).withColumn("__key", F.coalesce(F.col("id"), salted))
    untouched = base.join(touched, "__key", "left_anti").drop("__key")
    upserts = latest.where(F.col("op") == "upsert").select(
        F.col("posting_id").alias("id"), *PAYLOAD_COLUMNS
    )
    return untouched.unionByName(upserts)


def _numbered_events(distinct: DataFrame) -> DataFrame:
    """Distinct events' keys with ``__n``, their number within the posting by
    (event_time, event_id), and ``version``, the posting's upserts so far.  Only
    the narrow key columns are sorted and stored."""
    order = [F.col("posting_id").asc(), F.col("event_time").asc(), F.col("event_id").asc()]
    is_upsert = (F.col("op") == "upsert").cast("long")
    keys = distinct.select("event_id", "posting_id", "event_time", "op")
    return with_running_totals(keys, order, {"__n": F.lit(1).cast("long"), "version": is_upsert}, "posting_id")


def posting_history(events: DataFrame) -> DataFrame:
    """One row per distinct upsert: version 1..k within its posting, the time
    range it was valid (closed by the posting's next event of any kind) and
    its payload.

    An event finds its next one by posting and number, a key of one row each, so a
    long history is no hot key.  The payload joins back on event_id at the end;
    the de-duplicated events are already partitioned by it, so the wide columns
    move only once.
    """
    distinct = distinct_events(events)
    numbered = _numbered_events(distinct)
    following = numbered.select("posting_id", (F.col("__n") - 1).alias("__n"), F.col("event_time").alias("valid_to"))
    upserts = numbered.where(F.col("op") == "upsert")
    versions = join_on_keys(upserts, following, ["posting_id", "__n"], "left").select(
        "event_id",
        "posting_id",
        "version",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    payload = distinct.where(F.col("op") == "upsert").select("event_id", *PAYLOAD_COLUMNS)
    return versions.join(payload, "event_id").select(
        "posting_id", "version", "valid_from", "valid_to", "is_current", *PAYLOAD_COLUMNS
    )


def salary_change_log(events: DataFrame) -> DataFrame:
    """Consecutive upsert versions of a posting whose salary differs (NULL vs a
    value differs; NULL vs NULL and NaN vs NaN do not).  Pairs are joined on
    posting and version, a unique key, so a long history is no hot key."""
    history = posting_history(events)
    previous = history.select("posting_id", (F.col("version") + 1).alias("version"), F.col("job_salary").alias("old_salary"))
    pairs = join_on_keys(history, previous, ["posting_id", "version"])
    return pairs.where(~F.col("old_salary").eqNullSafe(F.col("job_salary"))).select(
        "posting_id",
        "version",
        F.col("valid_from").alias("changed_at"),
        "old_salary",
        F.col("job_salary").alias("new_salary"),
    )


def late_event_report(events: DataFrame, threshold_seconds: float = DEFAULT_LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Per UTC date of event_time: distinct events, those later than the
    threshold, and the longest delay in seconds."""
    delay = delay_seconds()
    return (
        distinct_events(events)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(delay > F.lit(float(threshold_seconds))).alias("late_events"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def first_seen_postings_by_day(events: DataFrame) -> DataFrame:
    """Postings per (UTC date, job_name) of their first upsert."""
    first = (
        events.where(F.col("op") == "upsert")
        .groupBy("posting_id")
        .agg(F.min(F.struct("event_time", "event_id", "job_name")).alias("__first"))
    )
    return first.groupBy(
        utc_date("__first.event_time").alias("event_date"), F.col("__first.job_name").alias("job_name")
    ).agg(F.count(F.lit(1)).alias("new_postings"))


def daily_open_postings(events: DataFrame) -> DataFrame:
    """Postings opened, closed and open at the end of each UTC day, per job_name.

    A posting belongs to the job of its latest event so far, unless that is a
    delete; moving to another job closes it in the old one.  Days and jobs with
    only zeros are left out.
    """
    day = utc_date("event_time").alias("day")
    ends = events.groupBy("posting_id", day).agg(F.max(F.struct("event_time", "event_id", "op", "job_name")).alias("last"))
    # One row per posting and day from here on, however many events it had.
    job = F.when(F.col("last.op") == "upsert", F.struct("last.job_name")).alias("job")
    states = ends.select("posting_id", "day", job)
    states = states.withColumn("before", F.lag("job").over(Window.partitionBy("posting_id").orderBy("day")))
    change = lambda side, opened, closed: F.struct(
        F.col(side).alias("job"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed")
    )
    changes = (
        states.where(~F.col("job").eqNullSafe(F.col("before")))
        .select("day", F.inline(F.array(change("job", 1, 0), change("before", 0, 1))))
        .where(F.col("job").isNotNull())
        .groupBy("day", F.col("job.job_name").alias("job_name"))
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # Days without changes carry the stock on, up to the last day of the events.
    by_job = Window.partitionBy("job_name").orderBy("day")
    last_day = events.agg(F.max(utc_date("event_time"))).first()[0]
    until = F.coalesce(F.date_sub(F.lead("day").over(by_job), 1), F.lit(last_day).cast("date"))
    stock = changes.withColumns({"open_at_end": F.sum(F.col("opened") - F.col("closed")).over(by_job), "until": until})
    days = stock.select(
        F.explode(F.sequence("day", "until")).alias("on"), "day", "job_name", "opened", "closed", "open_at_end"
    )
    first = lambda name: F.when(F.col("on") == F.col("day"), F.col(name)).otherwise(0).alias(name)
    counts = days.select(F.col("on").alias("day"), "job_name", first("opened"), first("closed"), "open_at_end")
    return counts.where("opened > 0 OR closed > 0 OR open_at_end > 0")


def week_start(date_column: Column) -> Column:
    """Monday of the ISO week holding a date (pure date arithmetic, no time zone)."""
    return F.date_sub(date_column, (F.dayofweek(date_column) + F.lit(5)) % F.lit(7))


def salary_trend_by_week(events: DataFrame) -> DataFrame:
    """Per ISO week (UTC, starting Monday) of change time and job_name: the
    distinct upsert messages, how many carry a numeric salary (neither NULL
    nor NaN), and those salaries' rounded mean and exact median."""
    ups = distinct_events(events).where(F.col("op") == "upsert").withColumn(
        "week_start", week_start(utc_date("event_time"))
    )
    keys = ["week_start", "job_name"]
    counts = ups.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("upserts"),
        round_half_up(F.avg(usable("job_salary")), 2).alias("avg_salary"),
    )
    medians = exact_median(ups, keys, "job_salary", "median_salary")
    return join_on_keys(counts, medians, keys).select(
        *keys, "upserts", "salaried", "avg_salary", "median_salary"
    )


def run_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change message once."""
    return distinct_events(read_events(spark, data_dir))


def run_current_postings_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posting state from all change messages."""
    return current_postings(read_events(spark, data_dir))


def run_merge_events_into_postings(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, table: str = "postings_merged"
) -> DataFrame:
    """Merge the change stream into the main posting table and save the result."""
    with scratch_scope(spark):
        save_table(merge_events(read_postings(spark, data_dir, "all"), read_events(spark, data_dir)), table, database)
    return load_table(spark, table, database)


def run_posting_history(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, table: str = "posting_history"
) -> DataFrame:
    """Versioned posting history, saved as a table."""
    with scratch_scope(spark):
        save_table(posting_history(read_events(spark, data_dir)), table, database)
    return load_table(spark, table, database)


def run_salary_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary changes between consecutive posting versions."""
    return salary_change_log(read_events(spark, data_dir))


def run_late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival counts and longest delay per day."""
    return late_event_report(read_events(spark, data_dir))


def run_first_seen_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New postings per day and job category."""
    return first_seen_postings_by_day(read_events(spark, data_dir))


def run_daily_open_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies opened, closed and open per day and job."""
    return daily_open_postings(read_events(spark, data_dir))


def run_salary_trend_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly upserts and salary mean and median per job category."""
    return salary_trend_by_week(read_events(spark, data_dir))


def run_job_count_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job_count report over the merged, current posting table."""
    return job_count(merge_events(read_postings(spark, data_dir, "all"), read_events(spark, data_dir)))
