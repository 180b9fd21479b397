"""Exact and approximate distinct counts per group.

The approximate count uses the HyperLogLog sketch aggregate
(``hll_sketch_agg``), which keeps exact coupon lists for small groups and a
fixed-size sketch for large ones; partial sketches merge map-side, so a hot
group costs one sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's bucket count: 2^14 buckets give about 0.8% relative
# standard error, so a 5% tolerance is more than six standard errors.
LG_CONFIG_K = 14


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Per group: ``postings`` (exact row count) and an estimate of distinct non-NULL ``value``."""
    sketch = F.hll_sketch_agg(F.col(value), LG_CONFIG_K)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("postings"), sketch.alias("__sketch"))
    return grouped.select(
        *keys,
        "postings",
        F.coalesce(F.hll_sketch_estimate("__sketch"), F.lit(0)).cast("bigint").alias(name),
    )
