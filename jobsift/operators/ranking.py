"""Positions within groups and top-k per group, safe for a hot group.

A full ranking sorts the whole table once, globally, on (group, order) with
range partitioning, so a group holding a third of the rows is spread over many
tasks; rows are counted within each partition, and a group that goes on in the
next one takes its count along.  Top-k per group uses ``row_number`` with a ``<= k`` filter, which
Spark plans as a partial WindowGroupLimit before the shuffle: each map task
forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.row_ids import with_running_totals


def position_within_groups(
    df: DataFrame, group: str, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Number each group's rows 1..n in ``order`` (NULL group included)."""
    keys = [F.col(group).asc_nulls_first(), *order]
    return with_running_totals(df, keys, {name: F.lit(1).cast("bigint")}, group)


def top_k_per_group(
    df: DataFrame, group: str, order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= k)
