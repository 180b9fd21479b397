"""Streaming jobs against their batch counterparts, over a topic split into
several files (one micro-batch each) and with a restart half-way."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobsift.plans import analytics, events
from jobsift.sources.tables import read_events
from jobsift.streaming import events as streams
from tests.conftest import normalise

PARTS = 4


def _same(a, b):
    assert a.columns == b.columns
    assert normalise(tuple(r) for r in a.collect()) == normalise(tuple(r) for r in b.collect())


@pytest.fixture(scope="module")
def topic(data_root, tmp_path_factory):
    """The odd change messages split, in delivery order, into files of a topic folder."""
    folder = tmp_path_factory.mktemp("topic")
    table = pq.read_table(f"{data_root}/odd/posting_events.parquet")
    step = -(-table.num_rows // PARTS)
    for i in range(PARTS):
        pq.write_table(table.slice(i * step, step), folder / f"posting_events-{i:04d}.parquet")
        os.utime(folder / f"posting_events-{i:04d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


@pytest.fixture(scope="module")
def batch_events(spark, data_root):
    return read_events(spark, f"{data_root}/odd")


def _restartable(tmp_path, topic, run):
    """Run a stream over the first half of the topic files, then restart it
    from its checkpoint after the rest have landed."""
    staged = tmp_path / "landing"
    staged.mkdir()
    files = sorted(os.listdir(topic))
    target, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for i, name in enumerate(files):
        os.link(os.path.join(topic, name), staged / name)
        if i == len(files) // 2 - 1:
            run(str(staged), target, checkpoint)
    return run(str(staged), target, checkpoint)


def test_current_postings_with_restart(spark, topic, batch_events, tmp_path):
    out = _restartable(tmp_path, topic, lambda d, t, c: streams.stream_current_postings(spark, d, t, c, 1))
    _same(out, events.current_postings(batch_events))


def test_job_count_with_restart(spark, topic, batch_events, tmp_path):
    out = _restartable(tmp_path, topic, lambda d, t, c: streams.stream_job_count(spark, d, t, c))
    want = events.current_postings(batch_events).groupBy("company_local", "job_name").agg(
        F.count(F.lit(1)).alias("job_count")
    )
    _same(out, want)


def test_count_changes_with_restart_add_up_to_the_counts(spark, topic, batch_events, tmp_path):
    out = _restartable(tmp_path, topic, lambda d, t, c: streams.stream_job_count_changes(spark, d, t, c))
    _same(out, streams.stream_job_count_changes(spark, topic))
    sums = out.groupBy("company_local", "job_name").agg(F.sum("change").alias("job_count")).where("job_count <> 0")
    _same(sums, streams.stream_job_count(spark, topic))


def test_one_posting_with_a_third_of_the_messages(spark, batch_events, tmp_path):
    hot = F.when(F.col("event_id") % 3 == 0, F.lit("hot")).otherwise(F.col("posting_id"))
    skewed = batch_events.withColumn("posting_id", hot)
    skewed.repartition(3).write.parquet(str(tmp_path / "topic"))
    out = streams.stream_job_count(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
    want = events.current_postings(skewed).groupBy("company_local", "job_name").agg(
        F.count(F.lit(1)).alias("job_count")
    )
    _same(out, want)


def test_salary_stats_follow_current_state(spark, topic, batch_events):
    out = streams.stream_salary_stats(spark, topic)
    want = analytics.salary_stats(events.current_postings(batch_events), "job_name").drop("salaried")
    _same(out, want)


def test_category_extract_each_event_once(spark, topic, batch_events, tmp_path):
    out = _restartable(tmp_path, topic, lambda d, t, c: streams.stream_category_extract(spark, d, target=t, checkpoint=c))
    want = (
        events.distinct_events(batch_events)
        .where((F.col("op") == "upsert") & F.col("job_name").isin("web", "Java"))
        .select(*out.columns)
    )
    _same(out, want)


def test_late_event_log(spark, topic, batch_events):
    out = streams.stream_late_event_log(spark, topic)
    want = (
        events.distinct_events(batch_events)
        .withColumn("delay_seconds", events.delay_seconds())
        .where(F.col("delay_seconds") > 3600)
        .select(*out.columns)
    )
    _same(out, want)


def test_daily_job_counts_include_late_messages(spark, topic, batch_events):
    out = streams.stream_daily_job_counts(spark, topic)
    day = events.utc_date("event_time")
    start = F.to_timestamp(day)
    want = (
        events.distinct_events(batch_events)
        .where(F.col("op") == "upsert")
        .groupBy(start.alias("window_start"), "job_name")
        .agg(F.count(F.lit(1)).alias("upserts"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"), "job_name", "upserts")
    )
    _same(out, want)
    assert out.agg(F.sum("upserts")).first()[0] == events.distinct_events(batch_events).where("op = 'upsert'").count()


def test_windowed_counts_never_exceed_full_counts(spark, topic):
    full = {(r.window_start, r.job_name): r.upserts for r in streams.stream_daily_job_counts(spark, topic).collect()}
    for r in streams.stream_windowed_counts_watermark(spark, topic).collect():
        assert 0 < r.upserts <= full[(r.window_start, r.job_name)]


def test_landed_files_load_once_across_restart(spark, data_root, tmp_path):
    from jobsift.plans.landing import run_quarantine_posting_lines
    from jobsift.sources.csv import load_postings, parse_posting_lines
    from jobsift.sources.tables import read_lines
    from jobsift.streaming.landing import stream_load_landed_files

    lines = pq.read_table(f"{data_root}/odd/posting_lines.parquet")
    source = tmp_path / "landing"
    source.mkdir()
    paths = sorted(set(lines.column("file_path").to_pylist()))
    target, quarantine_target, checkpoint = (str(tmp_path / n) for n in ("postings", "quarantine", "checkpoint"))
    for i, path in enumerate(paths):
        one = lines.filter(pd.Series(lines.column("file_path").to_pylist()).eq(path).to_numpy())
        pq.write_table(one, source / f"posting_lines-{i:04d}.parquet")
        out = stream_load_landed_files(spark, str(source), target, quarantine_target, checkpoint)
    # A run with nothing new loads nothing twice.
    out = stream_load_landed_files(spark, str(source), target, quarantine_target, checkpoint)
    want = load_postings(parse_posting_lines(read_lines(spark, f"{data_root}/odd")))
    _same(out, want)
    _same(
        spark.read.parquet(quarantine_target).drop("batch_id"),
        run_quarantine_posting_lines(spark, f"{data_root}/odd"),
    )


@pytest.mark.parametrize(
    "job,sql_name",
    [
        (streams.run_stream_current_postings, "STREAM_CURRENT_POSTINGS_SQL"),
        (streams.run_stream_job_count, "STREAM_JOB_COUNT_SQL"),
        (streams.run_stream_salary_stats, "STREAM_SALARY_STATS_SQL"),
        (streams.run_stream_job_count_changes, "STREAM_JOB_COUNT_CHANGES_SQL"),
        (streams.run_stream_category_extract, "STREAM_CATEGORY_EXTRACT_SQL"),
        (streams.run_stream_late_event_log, "STREAM_LATE_EVENT_LOG_SQL"),
        (streams.run_stream_daily_job_counts, "STREAM_DAILY_JOB_COUNTS_SQL"),
    ],
)
def test_streams_match_reference_sql(spark, sf01, job, sql_name):
    from jobsift.plans import events_sql
    from tests.conftest import assert_same_rows

    assert_same_rows(job(spark, sf01), sf01, getattr(events_sql, sql_name))


def test_windowed_counts_single_batch_brute_force(spark, sf01):
    """With the whole topic in one micro-batch nothing is late; afterwards the
    watermark (latest change time minus two days) finalises every window that
    ends at or before it, and those windows are emitted with full counts."""
    ev = pq.read_table(f"{sf01}/posting_events.parquet").to_pandas()
    ev = ev.drop_duplicates("event_id")
    watermark = ev["event_time"].max() - pd.Timedelta(days=2)
    ups = ev[ev["op"] == "upsert"].copy()
    ups["window_start"] = ups["event_time"].dt.floor("D")
    counts = ups.groupby(["window_start", "job_name"], dropna=False).size()
    want = {
        (start.tz_localize(None).to_pydatetime(), job if isinstance(job, str) else None): n
        for (start, job), n in counts.items()
        if start + pd.Timedelta(days=1) <= watermark
    }
    got = {(r.window_start, r.job_name): r.upserts for r in streams.run_stream_windowed_counts_watermark(spark, sf01).collect()}
    assert got == want


def test_salary_stats_with_restart(spark, topic, batch_events, tmp_path):
    out = _restartable(tmp_path, topic, lambda d, t, c: streams.stream_salary_stats(spark, d, t, c))
    want = analytics.salary_stats(events.current_postings(batch_events), "job_name").drop("salaried")
    _same(out, want)


def test_daily_job_counts_with_restart(spark, topic, batch_events, tmp_path):
    out = _restartable(tmp_path, topic, lambda d, t, c: streams.stream_daily_job_counts(spark, d, t, c))
    full = streams.stream_daily_job_counts(spark, topic)
    _same(out, full)


STREAMS = {
    "current": streams.run_stream_current_postings,
    "extract": streams.run_stream_category_extract,
    "count": streams.run_stream_job_count,
    "daily": streams.run_stream_daily_job_counts,
    "changes": lambda spark, folder: streams.stream_job_count_changes(spark, f"{folder}/posting_events.parquet"),
    "stats": streams.run_stream_salary_stats,
    "late": streams.run_stream_late_event_log,
    "windows": streams.run_stream_windowed_counts_watermark,
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_file_folder_and_empty_tables_alike(spark, data_root, tmp_path, name):
    table = pq.read_table(f"{data_root}/sf0.001/posting_events.parquet")
    for kind, size in (("folder", table.num_rows // 3), ("empty", 0)):
        (tmp_path / kind / "posting_events.parquet").mkdir(parents=True)
        for i in range(4 if size else 0):
            pq.write_table(table.slice(i * size, size), tmp_path / kind / "posting_events.parquet" / f"part-{i}.parquet")
    whole = STREAMS[name](spark, f"{data_root}/sf0.001")
    _same(STREAMS[name](spark, str(tmp_path / "folder")), whole)
    empty = STREAMS[name](spark, str(tmp_path / "empty"))
    assert empty.columns == whole.columns and empty.count() == 0
