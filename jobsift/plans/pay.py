"""What a job category, location, company size or experience band pays by itself.

Plain means mix these up: a city can pay more only because its jobs are others.
:func:`adjusted_pay_differences` fits the logarithm of pay as a sum of one
effect for each value of the four features, by least squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.session import materialize
from jobsift.sources.tables import read_postings

FEATURES = ["job_name", "company_local", "guimo", "work_demand"]
# Largest mean residual of a value, in logarithms of pay, at which the fit ends.
TOLERANCE = 2e-4
MAX_SWEEPS = 200


def adjusted_pay_differences(postings: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``feature, value, postings, pay_factor`` for every value of each feature.

    A factor of 1.1 means 10% more pay, all other features equal.  Only postings
    with a finite salary above 0 count; NULL is a value like any other.

    Postings with equal features are one row of counts.  A sweep gives each
    feature in turn what the others leave unexplained on average, until nothing
    is left; this converges to the least-squares solution.
    """
    salary = F.col("job_salary").cast("double")
    paid = postings.filter((salary > 0) & ~F.isnan(salary) & (salary < float("inf")))
    cells = paid.groupBy(*features).agg(F.count(F.lit(1)).alias("n"), F.sum(F.log(salary)).alias("left"))
    cells = materialize(cells, "pay-cells")
    total = cells.agg(F.sum("left") / F.sum("n")).first()[0]
    cells = cells.withColumn("left", F.col("left") - F.col("n") * F.lit(total or 0.0))
    values = None
    for _ in range(MAX_SWEEPS):
        steps = []
        for name in features:
            mean = cells.groupBy(name).agg(F.sum("n").alias("postings"), (F.sum("left") / F.sum("n")).alias("step"))
            mean = mean.withColumnRenamed(name, "value")
            steps.append(mean.select(F.lit(name).alias("feature"), F.col("value").cast("string").alias("value"), "postings", "step"))
            joined = cells.join(mean.select("value", "step"), F.col(name).eqNullSafe(F.col("value")))
            cells = joined.withColumn("left", F.col("left") - F.col("n") * F.col("step")).select(*features, "n", "left")
        cells = materialize(cells, "pay-cells")
        found = steps[0]
        for step in steps[1:]:
            found = found.unionByName(step)
        if values is not None:
            found = found.unionByName(values)
        values = found.groupBy("feature", "value").agg(F.max("postings").alias("postings"), F.sum("step").alias("step"))
        values = materialize(values, "pay-effects")
        if _largest_mean(cells, features) <= TOLERANCE:
            break
    return values.select("feature", "value", "postings", F.exp("step").alias("pay_factor"))


def _largest_mean(cells: DataFrame, features: list[str]) -> float:
    """The largest mean residual of any value of a feature."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    means = cells.select("n", "left", F.explode(pairs).alias("of")).groupBy("of").agg(F.abs(F.sum("left") / F.sum("n")).alias("mean"))
    return means.agg(F.max("mean")).first()[0] or 0.0


def run_adjusted_pay_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay factors of the main posting extract."""
    return adjusted_pay_differences(read_postings(spark, data_dir))
