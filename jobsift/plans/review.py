"""Review a refresh before publishing it: how each report changes between two
builds.

Keyed reports are compared on their natural keys (ids shift when groups come
and go): a key only in the new build is added, only in the old one removed,
in both with different values changed.  Reports without a key (the extracts
and the salary ranking, whose ids follow the ranking) are compared as
multisets of rows without the id: added and removed count the rows one build
has beyond the other.  Values compare with NULL equal to NULL and NaN equal
to NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.functions import row_digest
from jobsift.operators.joins import join_on_keys
from jobsift.plans.events import merge_events
from jobsift.plans.reports import BIGDATA, MAIN_REPORTS, REPORT_TABLES, category
from jobsift.session import materialize
from jobsift.sources.tables import read_events, read_postings

# Natural keys of the keyed reports.
REPORT_KEYS = {
    "avg_salary": ["job_name"],
    "max_min_salary": ["company_local", "job_name"],
    "job_count": ["company_local", "job_name"],
}

DIFF_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("added", T.LongType()),
        T.StructField("removed", T.LongType()),
        T.StructField("changed", T.LongType()),
    ]
)


def _keyed_diff(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in before.columns if c not in keys and c != "id"]
    old = before.select(*keys, F.struct(*values).alias("__old"), F.lit(True).alias("__in_old"))
    new = after.select(*keys, F.struct(*values).alias("__new"), F.lit(True).alias("__in_new"))
    both = join_on_keys(old, new, keys, "full_outer")
    return both.agg(
        F.count_if(F.col("__in_old").isNull()).alias("added"),
        F.count_if(F.col("__in_new").isNull()).alias("removed"),
        F.count_if(F.col("__in_old") & F.col("__in_new") & ~F.col("__old").eqNullSafe(F.col("__new"))).alias(
            "changed"
        ),
    )


def _multiset_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows are grouped by a digest of their values, so only digests are shuffled."""
    cols = [c for c in before.columns if c != "id"]
    old = before.select(row_digest(cols, before.schema).alias("__digest"), F.lit(1).alias("__old"))
    new = after.select(row_digest(cols, after.schema).alias("__digest"), F.lit(0).alias("__old"))
    tagged = old.withColumn("__new", 1 - F.col("__old")).unionByName(new.withColumn("__new", 1 - F.col("__old")))
    per_row = tagged.groupBy("__digest").agg(F.sum("__old").alias("__o"), F.sum("__new").alias("__n"))
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("__n") - F.col("__o"), F.lit(0))), F.lit(0)).alias("added"),
        F.coalesce(F.sum(F.greatest(F.col("__o") - F.col("__n"), F.lit(0))), F.lit(0)).alias("removed"),
        F.lit(0).alias("changed"),
    )


def diff_reports(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """One row per report present in both builds: table_name, added, removed, changed."""
    parts = []
    for table in REPORT_TABLES:
        if table not in before or table not in after:
            continue
        keys = REPORT_KEYS.get(table)
        diff = _keyed_diff(before[table], after[table], keys) if keys else _multiset_diff(before[table], after[table])
        parts.append(
            diff.select(
                F.lit(table).alias("table_name"),
                *[F.col(c).cast("bigint").alias(c) for c in ("added", "removed", "changed")],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reports_from(main: DataFrame, demo: DataFrame) -> dict[str, DataFrame]:
    built = {table: build(main) for table, build in MAIN_REPORTS.items()}
    built["bigdata"] = category(demo, BIGDATA)
    return built


def report_changes_after_merge(postings: DataFrame, demo: DataFrame, events: DataFrame) -> DataFrame:
    """How each report would change if the change stream were merged into the
    main posting table before the refresh (the second input is not merged)."""
    merged = materialize(merge_events(postings, events), "merged-postings")
    return diff_reports(_reports_from(postings, demo), _reports_from(merged, demo))


def run_report_changes_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-by-report changes the change stream would bring to a refresh."""
    return report_changes_after_merge(
        read_postings(spark, data_dir, "all"), read_postings(spark, data_dir, "demo"), read_events(spark, data_dir)
    )
