"""Grouped aggregates.  All plan as a partial (map-side) and a final hash
aggregate, so a hot group is combined before it is shuffled; a NULL key forms
its own group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import is_nan_safe, round_half_up


def rounded_mean(measure: str = "job_salary", scale: int = 2) -> Column:
    """Mean of the non-NULL values as doubles, rounded half away from zero.

    NULL when the group has no value; NaN when any value is NaN.
    """
    return round_half_up(F.avg(F.col(measure).cast("double")), scale)


def group_avg(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Rounded mean of ``measure`` per group."""
    return df.groupBy(*keys).agg(rounded_mean(measure).alias(alias))


def group_max_min(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Largest and smallest non-NULL value per group, in the input type.

    NaN counts as larger than every number, so it is the maximum of any group
    holding it and the minimum only of an all-NaN group.
    """
    return df.groupBy(*keys).agg(
        F.max(measure).alias("max_salary"), F.min(measure).alias("min_salary")
    )


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "job_count") -> DataFrame:
    """Rows per group, repeated rows and rows with missing measures included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def salary_summary_columns(measure: str = "job_salary", with_range: bool = True) -> list[Column]:
    """postings, salaried (non-NULL, NaN included), avg_salary and optionally max/min."""
    cols = [
        F.count(F.lit(1)).alias("postings"),
        F.count(F.col(measure)).alias("salaried"),
        rounded_mean(measure).alias("avg_salary"),
    ]
    if with_range:
        cols += [F.max(measure).alias("max_salary"), F.min(measure).alias("min_salary")]
    return cols


def salary_gap_columns(measure: str = "job_salary") -> list[Column]:
    """Counts of rows whose salary is NULL, NaN or exactly zero."""
    value = F.col(measure)
    return [
        F.count(F.lit(1)).alias("postings"),
        F.count_if(value.isNull()).alias("null_salary"),
        F.count_if(is_nan_safe(measure)).alias("nan_salary"),
        F.count_if(value == F.lit(0.0)).alias("zero_salary"),
    ]
