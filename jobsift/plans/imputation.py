"""Salary imputation for postings without a usable salary.

The model is a chain of group medians, from all labelled rows over the
posting's job_name to (job_name, guimo), (job_name, company_local) and
(job_name, work_demand).  Each level's median is weighed against the estimate
so far by its number of rows, so a small group moves it a little and a large one
decides.  Medians minimise absolute error and ignore the extreme salaries a
mean is pulled by.  Each level is one grouped sketch aggregate
(``percentile_approx``, merged map-side) and prediction is a chain of joins
against those per-group tables, so no group is gathered into one task.

Evaluation holds out a random tenth of the labelled rows and compares the
held-out mean absolute error with the baseline of predicting the training mean
salary of the row's job_name (the overall mean for unseen names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.operators.joins import join_on_keys
from jobsift.schema import POSTING_COLUMNS
from jobsift.session import DEFAULT_DATABASE, materialize, scratch_scope
from jobsift.sources.catalog import load_table, save_table
from jobsift.sources.tables import read_postings

FEATURES = ["job_name", "company_local", "guimo", "work_demand"]
# Levels from the most general, the median of all rows, to the most specific.
LEVELS: list[list[str]] = [
    [],
    ["job_name"],
    ["job_name", "guimo"],
    ["job_name", "company_local"],
    ["job_name", "work_demand"],
]
# Rows that the estimate so far counts for against a group's own median.
PRIOR_ROWS = 20
HOLDOUT_SHARE = 0.1
# Salaries are 32-bit floats; predictions stay finite where labels are not.
_LARGEST = 3.4e38
DEFAULT_SEED = 17

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("holdout_rows", T.LongType()),
        T.StructField("model_mae", T.DoubleType()),
        T.StructField("baseline_mae", T.DoubleType()),
    ]
)


def _label() -> Column:
    s = F.col("job_salary").cast("double")
    return F.when(s.isNotNull() & ~F.isnan(s), s)


def labelled(postings: DataFrame) -> DataFrame:
    """Rows with a salary, infinite ones included, as (features..., label, draw).

    ``draw`` is a random number per row; store the rows before splitting on it.
    """
    rows = postings.select(*FEATURES, _label().alias("label")).where(F.col("label").isNotNull())
    return rows.withColumn("draw", F.rand(DEFAULT_SEED))


def unlabelled(postings: DataFrame) -> DataFrame:
    """Rows whose salary is NULL or NaN."""
    s = F.col("job_salary")
    return postings.where(s.isNull() | F.isnan(s))


def split_holdout(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, held-out): a random tenth of stored :func:`labelled` rows, equal
    rows independently of each other."""
    return rows.where(F.col("draw") >= HOLDOUT_SHARE), rows.where(F.col("draw") < HOLDOUT_SHARE)


def _attach_single_row(rows: DataFrame, single: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (broadcast join on a constant key)."""
    keyed = single.withColumn("__one", F.lit(1))
    return rows.withColumn("__one", F.lit(1)).join(F.broadcast(keyed), "__one", "left").drop("__one")


def fit(training: DataFrame) -> list[DataFrame]:
    """Per back-off level, the group median and row count of the labels."""
    tables = []
    for i, keys in enumerate(LEVELS):
        grouped = training.groupBy(*keys).agg(
            F.percentile_approx("label", 0.5, 10_000).alias(f"__med{i}"),
            F.count(F.lit(1)).alias(f"__n{i}"),
        )
        tables.append(grouped)
    return tables


def predict(model: list[DataFrame], rows: DataFrame, name: str = "predicted_salary") -> DataFrame:
    """Add ``name``: the levels' medians, each weighed by its number of rows."""
    out, value = rows, F.lit(0.0)
    for i, (keys, table) in enumerate(zip(LEVELS, model)):
        out = join_on_keys(out, table, keys, "left") if keys else _attach_single_row(out, table)
        n = F.coalesce(F.col(f"__n{i}"), F.lit(0))
        prior = PRIOR_ROWS if keys else 0
        median = F.least(F.greatest(F.col(f"__med{i}"), F.lit(0.0)), F.lit(_LARGEST))
        out = out.withColumn(f"__value{i}", F.when(n > 0, (median * n + value * prior) / (n + prior)).otherwise(value))
        value = F.col(f"__value{i}")
    helper = [c for c in out.columns if c.startswith(("__med", "__n", "__value"))]
    return out.withColumn(name, value.cast("double")).drop(*helper)


def baseline_predict(training: DataFrame, rows: DataFrame, name: str = "baseline") -> DataFrame:
    """Training mean of the row's job_name, or the overall mean for unseen names."""
    per_job = training.groupBy("job_name").agg(F.avg("label").alias("__job_mean"))
    overall = training.agg(F.avg("label").alias("__all_mean"))
    joined = _attach_single_row(join_on_keys(rows, per_job, ["job_name"], "left"), overall)
    return joined.withColumn(name, F.coalesce("__job_mean", "__all_mean")).drop("__job_mean", "__all_mean")


def evaluate(rows: DataFrame) -> DataFrame:
    """Held-out mean absolute error of the model and of the per-job mean
    baseline, from stored :func:`labelled` rows."""
    training, holdout = split_holdout(rows)
    scored = baseline_predict(training, predict(fit(training), holdout))
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(F.abs(F.col("predicted_salary") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("label"))).alias("baseline_mae"),
    )


def impute_salaries(postings: DataFrame) -> DataFrame:
    """One row per posting with a NULL or NaN salary, repeated rows included,
    with its features and a predicted salary fitted on all labelled rows."""
    model = fit(labelled(postings))
    targets = unlabelled(postings).select("id", "job_name", "company_local", "guimo", "work_demand")
    return predict(model, targets)


def run_salary_imputation(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, table: str = "salary_imputed"
) -> DataFrame:
    """Predict salaries for postings without one; the held-out evaluation is
    saved as table ``<table>_evaluation`` and the predictions as ``table``."""
    postings = read_postings(spark, data_dir, "all").select(*POSTING_COLUMNS)
    with scratch_scope(spark):
        # The labelled rows feed the evaluation and the final fit: store them once.
        rows = materialize(labelled(postings), "labelled-salaries")
        save_table(evaluate(rows), f"{table}_evaluation", database)
        targets = unlabelled(postings).select("id", "job_name", "company_local", "guimo", "work_demand")
        save_table(predict(fit(rows), targets), table, database)
    return load_table(spark, table, database)


def run_salary_imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out mean absolute error of the imputation model and of the baseline."""
    return evaluate(materialize(labelled(read_postings(spark, data_dir, "all")), "labelled-salaries"))
