"""How long vacancies stay open, estimated from the posting change stream.

A vacancy that is still open has lasted at least until now.  Leaving it out would
make vacancies look shorter than they are, so the share that is open for longer than
a given time is the Kaplan-Meier estimate, which counts it for as long as it was seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.joins import join_on_keys
from jobsift.operators.row_ids import with_running_totals
from jobsift.sources.tables import read_events

_DAY = 86_400_000_000  # microseconds
# exp() of it is 0: nothing stays open once all that were left have closed.
_NOTHING_LEFT = -1000.0
_ROUNDING = 1e-9


def vacancies(events: DataFrame) -> DataFrame:
    """``job_name, opened_at, closed_at`` of every vacancy in the change stream.

    An upsert of a posting that isn't open opens one, the posting's next delete
    closes it.  All events between two deletes of a posting share the number of
    deletes before them, so one vacancy is one group, however long the history.
    """
    distinct = events.select("event_id", "posting_id", "event_time", "op", "job_name").dropDuplicates(["event_id"])
    order = [F.col("posting_id").asc(), F.col("event_time").asc(), F.col("event_id").asc()]
    deleted = F.col("op") == "delete"
    counted = with_running_totals(distinct, order, {"deletes": deleted.cast("long")}, "posting_id")
    opening = F.when(F.col("op") == "upsert", F.struct("event_time", "event_id", "job_name"))
    spans = counted.groupBy("posting_id", (F.col("deletes") - deleted.cast("long")).alias("before")).agg(
        F.min(opening).alias("opening"), F.max(F.when(deleted, F.col("event_time"))).alias("closed_at")
    )
    opened = spans.where(F.col("opening").isNotNull())
    return opened.select("opening.job_name", F.col("opening.event_time").alias("opened_at"), "closed_at")


def vacancy_lifetimes(events: DataFrame) -> DataFrame:
    """Per job_name: vacancies, those closed, the estimated shares open for longer
    than 30 and 90 days, and the median length in days (NULL if over half stay open)."""
    last = events.agg(F.max(F.unix_micros("event_time"))).first()[0]
    closed = F.col("closed_at").isNotNull()
    until = F.coalesce(F.unix_micros("closed_at"), F.lit(last).cast("bigint"))
    lengths = (
        vacancies(events)
        .groupBy("job_name", (until - F.unix_micros("opened_at")).alias("length"))
        .agg(F.count(F.lit(1)).alias("seen"), F.count_if(closed).alias("closed"))
    )
    order = [F.col("job_name").asc_nulls_first(), F.col("length").asc()]
    ended = with_running_totals(lengths, order, {"ended": "seen"}, "job_name")
    totals = ended.groupBy("job_name").agg(F.sum("seen").alias("vacancies"), F.sum("closed").alias("all_closed"))
    at_risk = F.col("vacancies") - F.col("ended") + F.col("seen")
    stays = F.when(F.col("closed") < at_risk, F.log1p(-F.col("closed") / at_risk)).otherwise(_NOTHING_LEFT)
    steps = join_on_keys(ended, totals, ["job_name"]).withColumn("stays", stays)
    curve = with_running_totals(steps, order, {"open": "stays"}, "job_name")

    def open_after(days: int):
        return F.exp(F.sum(F.when(F.col("length") <= days * _DAY, F.col("stays")).otherwise(0.0)))

    half = F.exp("open") <= 0.5 + _ROUNDING
    return curve.groupBy("job_name").agg(
        F.max("vacancies").alias("vacancies"),
        F.max("all_closed").alias("closed"),
        open_after(30).alias("open_after_30_days"),
        open_after(90).alias("open_after_90_days"),
        (F.min(F.when(half, F.col("length"))) / _DAY).alias("median_days"),
    )


def run_vacancy_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the vacancies of each job category stay open."""
    return vacancy_lifetimes(read_events(spark, data_dir))
