"""Salary imputation: one prediction per posting without salary, finite and
non-negative, and held-out error no worse than the per-job mean baseline."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from jobsift.plans import imputation
from jobsift.session import materialize
from jobsift.sources.tables import read_postings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_cover_every_unlabelled_row(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    out = imputation.run_salary_imputation(spark, data_dir, database="test_imputation")
    postings = read_postings(spark, data_dir, "all")
    missing = postings.where(F.col("job_salary").isNull() | F.isnan("job_salary")).count()
    rows = out.collect()
    assert len(rows) == missing
    assert out.columns == ["id", "job_name", "company_local", "guimo", "work_demand", "predicted_salary"]
    assert all(math.isfinite(r.predicted_salary) and r.predicted_salary >= 0 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_holdout_error_beats_job_mean_baseline(spark, data_root, folder):
    report = imputation.run_salary_imputation_report(spark, f"{data_root}/{folder}").first()
    assert report.holdout_rows > 0
    assert report.model_mae <= report.baseline_mae, report


def test_holdout_is_about_a_tenth(spark, sf01):
    rows = materialize(imputation.labelled(read_postings(spark, sf01, "all")), "test-labels")
    train, held = imputation.split_holdout(rows)
    share = held.count() / rows.count()
    assert 0.07 < share < 0.13
    assert train.count() + held.count() == rows.count()


def test_equal_rows_fall_on_both_sides_and_infinity_counts(spark):
    cells = ["'web' job_name", "'1' work_demand", "'x' company_local", "'y' guimo"]
    postings = spark.range(1000).selectExpr(*cells, "float(if(id < 900, 5, double('Infinity'))) job_salary", "string(id) id")
    rows = materialize(imputation.labelled(postings), "test-labels")
    train, held = imputation.split_holdout(rows)
    assert train.where("label = 5").count() > 700 and held.where("label = 5").count() > 50
    assert rows.where("label > 1e300").count() == 100
    missing = postings.limit(3).withColumn("job_salary", F.lit(None).cast("float"))
    predicted = imputation.predict(imputation.fit(rows.where("label > 1e300")), missing).collect()
    assert all(math.isfinite(r.predicted_salary) for r in predicted)
