"""Pay effects: what they leave unexplained averages out for every value."""

import os

import numpy as np
import pandas as pd
import pytest

from jobsift.plans import pay

NONE = "(none)"


def check(rows, postings):
    """The normal equations of the least-squares fit hold within 0.001."""
    salary = postings.job_salary.astype(float)
    own = postings[np.isfinite(salary) & (salary > 0)]
    logs = np.log(own.job_salary.astype(float))
    left, values = logs - logs.mean(), 0
    for name in pay.FEATURES:
        value = own[name].fillna(NONE)
        of = rows[rows.feature == name].assign(value=lambda r: r.value.fillna(NONE)).set_index("value")
        assert of.index.is_unique and of.postings.to_dict() == value.value_counts().to_dict()
        effect = np.log(value.map(of.pay_factor))
        assert abs(effect.mean()) < 1e-6
        left, values = left - effect, values + len(of)
    assert values == len(rows)
    for name in pay.FEATURES:
        assert left.groupby(own[name].fillna(NONE)).mean().abs().max() < 1e-3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_postings(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    postings = pd.read_parquet(os.path.join(path, "job_postings.parquet"), columns=[*pay.FEATURES, "job_salary"])
    check(pay.run_adjusted_pay_differences(spark, path).toPandas(), postings)


def test_no_paid_postings(spark, sf001):
    postings = spark.read.parquet(os.path.join(sf001, "job_postings.parquet")).filter("job_salary = 0")
    assert pay.adjusted_pay_differences(postings).count() == 0
