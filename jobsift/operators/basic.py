"""Projections, predicates, renames and ordering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly.

    Case, width and surrounding spaces all count, and NULL never matches (a
    NULL ``value`` gives no rows).  The equality reaches the Parquet scan as a
    pushed filter.
    """
    if value is None:
        return df.filter(F.lit(False))
    return df.filter(F.col(column) == F.lit(value))
