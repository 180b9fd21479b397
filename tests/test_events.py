"""Change-stream batch jobs against reference SQL."""

from __future__ import annotations

import pytest

from jobsift.plans import events, events_sql
from tests.conftest import assert_same_rows

CASES = [
    ("dedup_events", events.run_dedup_events, events_sql.DEDUP_EVENTS_SQL),
    (
        "current_postings_from_events",
        events.run_current_postings_from_events,
        events_sql.CURRENT_POSTINGS_FROM_EVENTS_SQL,
    ),
    ("merge_events_into_postings", events.run_merge_events_into_postings, events_sql.MERGE_EVENTS_INTO_POSTINGS_SQL),
    ("posting_history", events.run_posting_history, events_sql.POSTING_HISTORY_SQL),
    ("salary_change_log", events.run_salary_change_log, events_sql.SALARY_CHANGE_LOG_SQL),
    ("late_event_report", events.run_late_event_report, events_sql.LATE_EVENT_REPORT_SQL),
    ("first_seen_postings_by_day", events.run_first_seen_postings_by_day, events_sql.FIRST_SEEN_POSTINGS_BY_DAY_SQL),
    ("job_count_current", events.run_job_count_current, events_sql.JOB_COUNT_CURRENT_SQL),
    ("daily_open_postings", events.run_daily_open_postings, events_sql.DAILY_OPEN_POSTINGS_SQL),
    ("salary_trend_by_week", events.run_salary_trend_by_week, events_sql.SALARY_TREND_BY_WEEK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, name, job, sql):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_merge_is_idempotent(spark, data_root):
    from jobsift.sources.tables import read_events, read_postings

    data_dir = f"{data_root}/odd"
    ev = read_events(spark, data_dir)
    once = events.merge_events(read_postings(spark, data_dir, "all"), ev)
    twice = events.merge_events(once, ev.unionByName(ev))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_latest_event_rules_on_hand_built_messages(spark):
    from datetime import datetime

    from jobsift.schema import EVENT_SCHEMA

    def msg(event_id, posting, op, minute, salary=None, arrival=None):
        t = datetime(2026, 1, 1, 0, minute)
        payload = ("job", None, "北京", None, None, salary, None, None) if op == "upsert" else (None,) * 8
        return (event_id, posting, op, t, arrival or t, *payload)

    # Made-up change messages for the test.
    rows = [
        msg(1, "P", "upsert", 1, 10.0),
        msg(2, "P", "upsert", 2, 20.0),
        msg(3, "P", "upsert", 0, 5.0, arrival=datetime(2026, 1, 3)),  # late and older: never the latest
        msg(1, "P", "upsert", 1, 10.0),  # a redelivery
        msg(4, "Q", "upsert", 1, 7.0),
        msg(5, "Q", "delete", 1),  # same change time, greater id: wins
    ]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    current = [(r.posting_id, r.job_salary) for r in events.current_postings(ev).collect()]
    assert current == [("P", 20.0)]
    history = {(r.posting_id, r.version): r for r in events.posting_history(ev).collect()}
    assert [history[("P", v)].job_salary for v in (1, 2, 3)] == [5.0, 10.0, 20.0]
    assert history[("P", 3)].is_current and not history[("P", 2)].is_current
    assert history[("Q", 1)].valid_to == history[("Q", 1)].valid_from and not history[("Q", 1)].is_current
    log = events.salary_change_log(ev).orderBy("version").collect()
    changes = [(r.version, r.old_salary, r.new_salary) for r in log]
    assert changes == [(2, 5.0, 10.0), (3, 10.0, 20.0)]
    assert events.distinct_events(ev).count() == 5
