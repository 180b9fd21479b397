"""Stored intermediate results leave no shuffle files, and no folders past their scope."""

import os

from jobsift.session import SHUFFLE_CLEANUP, materialize, scratch_scope


def test_stored_results_leave_no_shuffle_files(spark):
    shuffles = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    before, setting = shuffles.size(), spark.conf.get(SHUFFLE_CLEANUP)
    stored = materialize(spark.range(1000).selectExpr("id % 7 k").groupBy("k").count(), "counts")
    assert shuffles.size() <= before and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert stored.count() == 7


def test_kept_results_outlive_their_scope(spark):
    with scratch_scope(spark) as outer:
        with scratch_scope(spark) as scratch:
            inner = materialize(spark.range(5), "inner")
            kept = scratch.keep(inner.filter("id > 1"), "kept")
        assert not os.path.exists(scratch.paths[0].removeprefix("file:"))
        assert kept.count() == 3
    assert len(outer.paths) == len(scratch.paths) == 1
