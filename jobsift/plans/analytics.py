"""Salary and count reports beyond the seven saved ones: statistics per job,
location, employer, experience band and company size; shares, distinct
counts, medians and percentiles (exact and sketch-based); rankings and top-k.

Each report takes the posting DataFrame; each ``*_job`` reads the main input
from a data folder and returns the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.operators.aggregates import rounded_mean, salary_gap_columns, salary_summary_columns
from jobsift.operators.distinct import approx_distinct
from jobsift.operators.quantiles import approx_percentiles, exact_median
from jobsift.operators.ranking import position_within_groups, top_k_per_group
from jobsift.operators.row_ids import with_row_id
from jobsift.plans.reports import location_job_order
from jobsift.sources.tables import read_postings


def _main(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_postings(spark, data_dir, "all")


def salary_stats(postings: DataFrame, key: str) -> DataFrame:
    """postings, salaried, avg_salary, max_salary, min_salary per ``key`` value."""
    return postings.groupBy(key).agg(*salary_summary_columns())


def salary_by(postings: DataFrame, key: str) -> DataFrame:
    """postings, salaried and avg_salary per ``key`` value."""
    return postings.groupBy(key).agg(*salary_summary_columns(with_range=False))


def avg_salary_by_location_job(postings: DataFrame) -> DataFrame:
    """Rounded mean salary per (company_local, job_name), numbered in key order."""
    groups = postings.groupBy("company_local", "job_name").agg(rounded_mean().alias("average_job_salary"))
    return with_row_id(groups, location_job_order())


def job_count_by_location(postings: DataFrame) -> DataFrame:
    """Postings per company_local, numbered 1..N by location."""
    groups = postings.groupBy("company_local").agg(F.count(F.lit(1)).alias("job_count"))
    return with_row_id(groups, [F.col("company_local").asc_nulls_first()])


def postings_per_company(postings: DataFrame) -> DataFrame:
    """Per employer: postings, distinct non-NULL ids, salaried and rounded mean salary."""
    return postings.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("job_salary").alias("salaried"),
        rounded_mean().alias("avg_salary"),
    )


def top_companies_by_postings(postings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` employers (NULL left out) with the most postings, ranked 1..k."""
    order = [F.col("postings").desc(), F.col("company_name").asc()]
    counts = (
        postings.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "company_name", "postings")


def location_job_share(postings: DataFrame) -> DataFrame:
    """Each (company_local, job_name) pair's share of its location's postings."""
    pairs = postings.groupBy("company_local", "job_name").agg(F.count(F.lit(1)).alias("job_count"))
    per_location = Window.partitionBy("company_local")
    return pairs.select(
        "company_local",
        "job_name",
        "job_count",
        F.sum("job_count").over(per_location).alias("location_count"),
    ).withColumn("share", F.col("job_count") / F.col("location_count"))


def distinct_companies_by_job(postings: DataFrame) -> DataFrame:
    """Exact distinct non-NULL employers and all postings per job_name."""
    return postings.groupBy("job_name").agg(
        F.count_distinct("company_name").alias("companies"), F.count(F.lit(1)).alias("postings")
    )


def distinct_companies_by_job_approx(postings: DataFrame) -> DataFrame:
    """Sketch estimate of distinct employers per job_name, with the exact row count."""
    return approx_distinct(postings, ["job_name"], "company_name", "companies_approx")


def distinct_ids_by_location_approx(postings: DataFrame) -> DataFrame:
    """Sketch estimate of distinct posting ids per company_local, with the exact row count."""
    return approx_distinct(postings, ["company_local"], "id", "ids_approx")


def salary_median_by_job(postings: DataFrame) -> DataFrame:
    """Exact median salary per job_name over values that are neither NULL nor NaN."""
    return exact_median(postings, ["job_name"], "job_salary", "median_salary")


def salary_median_by_job_approx(postings: DataFrame) -> DataFrame:
    """Sketch median salary per job_name (rank error far below 1%)."""
    return approx_percentiles(postings, ["job_name"], "job_salary", [0.5], ["median_salary"])


def salary_percentiles_by_location_approx(postings: DataFrame) -> DataFrame:
    """Sketch 25th/50th/75th/90th percentile salary per company_local."""
    return approx_percentiles(
        postings, ["company_local"], "job_salary", [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]
    )


def employer_size_conflicts(postings: DataFrame) -> DataFrame:
    """Employers whose rows carry two or more distinct company size bands."""
    per_employer = (
        postings.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.count_distinct("guimo").alias("size_bands"),
            F.count(F.lit(1)).alias("postings"),
            F.count_if(F.col("guimo").isNull()).alias("null_size"),
        )
    )
    return per_employer.where(F.col("size_bands") >= 2)


def _rank_order(*tail: str) -> list:
    return [F.col("job_salary").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tail]]


def salary_rank_within_job(postings: DataFrame) -> DataFrame:
    """Every posting's position by salary within its job_name (all rows, no limit)."""
    cols = ["job_name", "id", "job_salary", "company_name", "company_local"]
    ranked = position_within_groups(
        postings.select(*cols), "job_name", _rank_order("id", "company_name", "company_local")
    )
    return ranked.select("job_name", "position", "id", "job_salary", "company_name", "company_local")


def top_paid_per_job(postings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-paid postings of each job_name."""
    cols = ["job_name", "id", "job_salary", "company_name", "company_local"]
    top = top_k_per_group(postings.select(*cols), "job_name", _rank_order("id", "company_name", "company_local"), k)
    return top.select("job_name", "position", "id", "job_salary", "company_name", "company_local")


def top_paid_per_location(postings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-paid postings of each company_local."""
    cols = ["company_local", "id", "job_name", "job_salary", "company_name"]
    top = top_k_per_group(
        postings.select(*cols), "company_local", _rank_order("id", "job_name", "company_name"), k
    )
    return top.select("company_local", "position", "id", "job_name", "job_salary", "company_name")


def salary_gaps_by_job(postings: DataFrame) -> DataFrame:
    """Per job_name: postings and rows with NULL, NaN or zero salary."""
    return postings.groupBy("job_name").agg(*salary_gap_columns())


def run_salary_stats_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, salaried, mean, highest and lowest salary per job category."""
    return salary_stats(_main(spark, data_dir), "job_name")


def run_salary_stats_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, salaried, mean, highest and lowest salary per work location."""
    return salary_stats(_main(spark, data_dir), "company_local")


def run_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and mean salary per required experience band."""
    return salary_by(_main(spark, data_dir), "work_demand")


def run_salary_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and mean salary per company size band."""
    return salary_by(_main(spark, data_dir), "guimo")


def run_avg_salary_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per location and job category, numbered in key order."""
    return avg_salary_by_location_job(_main(spark, data_dir))


def run_job_count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per work location, numbered by location."""
    return job_count_by_location(_main(spark, data_dir))


def run_postings_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, distinct ids, salaried postings and mean salary per employer."""
    return postings_per_company(_main(spark, data_dir))


def run_top_companies_by_postings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The employers with the most postings."""
    return top_companies_by_postings(_main(spark, data_dir), k)


def run_location_job_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job category's share of its location's postings."""
    return location_job_share(_main(spark, data_dir))


def run_distinct_companies_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct employers per job category."""
    return distinct_companies_by_job(_main(spark, data_dir))


def run_distinct_companies_by_job_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct employers per job category."""
    return distinct_companies_by_job_approx(_main(spark, data_dir))


def run_distinct_ids_by_location_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct posting ids per work location."""
    return distinct_ids_by_location_approx(_main(spark, data_dir))


def run_salary_median_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median salary per job category."""
    return salary_median_by_job(_main(spark, data_dir))


def run_salary_median_by_job_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median salary per job category."""
    return salary_median_by_job_approx(_main(spark, data_dir))


def run_salary_percentiles_by_location_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate salary percentiles per work location."""
    return salary_percentiles_by_location_approx(_main(spark, data_dir))


def run_employer_size_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers whose postings disagree on company size."""
    return employer_size_conflicts(_main(spark, data_dir))


def run_salary_rank_within_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting's salary position within its job category."""
    return salary_rank_within_job(_main(spark, data_dir))


def run_top_paid_per_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The highest-paid postings of each job category."""
    return top_paid_per_job(_main(spark, data_dir), k)


def run_top_paid_per_location(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The highest-paid postings of each work location."""
    return top_paid_per_location(_main(spark, data_dir), k)


def run_salary_gaps_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings lacking a usable salary per job category."""
    return salary_gaps_by_job(_main(spark, data_dir))
