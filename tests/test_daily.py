"""The daily run adds up, and changes nothing when nothing has arrived."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsift.plans import daily, landing, reports
from jobsift.sources.tables import read_events, read_lines, read_postings


def test_daily_refresh(spark, data_root):
    folder = f"{data_root}/odd"
    main, second = (read_postings(spark, folder, s) for s in ("all", "demo"))
    lines, events = read_lines(spark, folder), read_events(spark, folder)
    previous = {r.table_name: r.row_count for r in reports.refresh_all_reports(spark, folder, "test_daily").collect()}

    idle = daily.refresh_daily(main, second, lines.limit(0), events.limit(0), "test_daily").collect()
    assert {r.table_name: r.row_count for r in idle} == previous
    assert {r.table_name: r.previous_row_count for r in idle} == previous

    got = {r.table_name: r for r in daily.run_daily_refresh(spark, folder, "test_daily").collect()}
    assert {t: r.previous_row_count for t, r in got.items()} == previous
    loaded = landing.run_load_postings_csv(spark, folder, "test_daily_lines").toPandas()
    touched, newest = set(), {}
    for e in events.select("event_time", "event_id", "op", "posting_id", "job_name").collect():
        touched.add(e.posting_id)
        newest[e.posting_id] = max(newest.get(e.posting_id, e), e, key=lambda x: (x.event_time, x.event_id))
    ids = [r.id for r in main.select("id").collect()] + [
        i for i, s in zip(loaded["id"], loaded["input"], strict=True) if s == "all"
    ]
    kept = sum(i not in touched for i in ids)
    assert got["job_order_salary"].row_count == kept + sum(e.op == "upsert" for e in newest.values())
    bigdata = second.where(F.col("job_name") == "大数据").count()
    bigdata += ((loaded["input"] == "demo") & (loaded["job_name"] == "大数据")).sum()
    assert got["bigdata"].row_count == bigdata
