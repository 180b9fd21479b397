"""Vacancy lifetimes against a plain Python version of the estimate."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from jobsift.plans.lifetimes import vacancy_lifetimes
from jobsift.schema import EVENT_SCHEMA
from jobsift.sources.tables import read_events
from tests.conftest import normalise

DAY = timedelta(days=1)


def expected(events):
    events = sorted({e.event_id: e for e in events}.values(), key=lambda e: (e.event_time, e.event_id))
    last, opened, spans = events[-1].event_time, {}, defaultdict(list)
    for e in events:
        if e.op == "upsert":
            opened.setdefault(e.posting_id, e)
        elif e.posting_id in opened:
            start = opened.pop(e.posting_id)
            spans[start.job_name].append((e.event_time - start.event_time, True))
    for start in opened.values():
        spans[start.job_name].append((last - start.event_time, False))
    for job, own in spans.items():
        share, after, half = 1.0, {30: 1.0, 90: 1.0}, None
        for length in sorted({length for length, closed in own if closed}):
            at_risk = sum(other >= length for other, _ in own)
            share *= 1 - sum(other == (length, True) for other in own) / at_risk
            after = {days: share if length <= days * DAY else s for days, s in after.items()}
            if half is None and share <= 0.5 + 1e-9:
                half = length / DAY
        yield job, len(own), sum(closed for _, closed in own), after[30], after[90], half


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lifetimes(spark, data_root, folder):
    events = read_events(spark, f"{data_root}/{folder}")
    got = vacancy_lifetimes(events).collect()
    assert got and normalise(map(tuple, got)) == normalise(expected(events.collect()))


def test_small_histories(spark):
    start = datetime(2026, 1, 1)
    # posting, operation, day, category
    steps = [("a", "delete", 0, None), ("a", "upsert", 1, "x"), ("a", "upsert", 2, "y"), ("a", "delete", 11, None)]
    steps += [("a", "delete", 12, None), ("a", "upsert", 20, None), ("b", "upsert", 0, "x"), ("b", "delete", 40, None)]
    rows = [
        (i, posting, op, start + day * DAY, start, job, *[None] * 7) for i, (posting, op, day, job) in enumerate(steps)
    ]
    events = spark.createDataFrame([*rows, rows[1]], EVENT_SCHEMA)
    got = {r.job_name: tuple(r)[1:] for r in vacancy_lifetimes(events).collect()}
    assert got == {"x": (2, 2, pytest.approx(0.5), 0.0, 10.0), None: (1, 0, 1.0, 1.0, None)}
    assert vacancy_lifetimes(events.limit(0)).count() == 0
