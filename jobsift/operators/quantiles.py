"""Exact and approximate order statistics per group.

The exact median pre-aggregates (group, value) counts, so repeated salaries
shrink to one row, and finds the middle positions from distributed running
totals: no group's values are ever gathered into one task.  The approximate
forms use Spark's mergeable quantile sketch (``percentile_approx``), whose
partial aggregates combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.operators.joins import join_on_keys
from jobsift.operators.row_ids import with_running_total

# percentile_approx accuracy: relative rank error 1/ACCURACY, far inside 1%.
ACCURACY = 10_000


def usable(value: str) -> Column:
    """The value when it is a number: NULL for NULL and NaN."""
    v = F.col(value)
    return F.when(v.isNotNull() & ~F.isnan(v), v.cast("double"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group of ``keys``: ``salaried`` (count of numeric values) and the exact
    median of the values that are neither NULL nor NaN (mean of the two middle
    values when the count is even; NULL when there are none).  Every group of
    the input appears."""
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count(usable(value)).alias("salaried"))
    values = (
        df.select(*keys, usable(value).alias("__v"))
        .where(F.col("__v").isNotNull())
        .groupBy(*keys, "__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("__v").asc()]
    running = with_running_total(values, order, "__c", "__cum")
    bounds = running.groupBy(*keys).agg(
        F.min(F.col("__cum") - F.col("__c")).alias("__start"), F.sum("__c").alias("__n")
    )
    placed = join_on_keys(running, bounds, keys).select(
        *keys,
        "__v",
        (F.col("__cum") - F.col("__start") - F.col("__c") + 1).alias("__first"),
        (F.col("__cum") - F.col("__start")).alias("__last"),
        # 1-based positions of the middle values: equal when the count is odd.
        F.floor((F.col("__n") + 1) / 2).alias("__lo"),
        (F.floor(F.col("__n") / 2) + 1).alias("__hi"),
    )

    def covers(position: str) -> Column:
        return (F.col("__first") <= F.col(position)) & (F.col(position) <= F.col("__last"))

    middle = placed.groupBy(*keys).agg(
        F.max(F.when(covers("__lo"), F.col("__v"))).alias("__a"),
        F.max(F.when(covers("__hi"), F.col("__v"))).alias("__b"),
    )
    medians = middle.select(*keys, ((F.col("__a") + F.col("__b")) / 2).alias(name))
    return join_on_keys(counted, medians, keys, "left").select(*keys, "salaried", name)


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: exact ``salaried`` count and sketch estimates of the given
    fractions over values that are neither NULL nor NaN (each estimate is one of
    the group's values, rank error about 1/ACCURACY)."""
    est = F.percentile_approx(usable(value), list(fractions), ACCURACY)
    grouped = df.groupBy(*keys).agg(F.count(usable(value)).alias("salaried"), est.alias("__p"))
    return grouped.select(*keys, "salaried", *[F.col("__p")[i].alias(n) for i, n in enumerate(names)])
