"""Data-quality reports over the two posting inputs: repeated rows and ids,
NULL profile, category names that match only after normalising, merged job
names, and how the second input relates to the main one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.columns import is_nan_safe, normalise_text, round_half_up, row_digest, text_key
from jobsift.plans.reports import BIGDATA, JAVA, WEB
from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA
from jobsift.session import DEFAULT_DATABASE
from jobsift.sources.catalog import load_table, save_table
from jobsift.sources.tables import POSTING_SOURCES, read_postings

# The extracted categories and the input each is taken from.
CATEGORY_SOURCES = [(WEB, "all"), (JAVA, "all"), (BIGDATA, "demo")]


def dedup_postings(postings: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL, NaN equals NaN)."""
    return postings.select(*POSTING_COLUMNS).distinct()


def duplicate_id_report(postings: DataFrame) -> DataFrame:
    """Non-NULL ids on two or more rows, with row and distinct-version counts.

    Rows are first reduced to distinct versions, compared by a digest of the
    whole row so only (id, digest) pairs are shuffled (a partial aggregate
    combines exact copies map-side), then versions are counted per id.
    """
    digest = row_digest(POSTING_COLUMNS, POSTING_SCHEMA)
    versions = (
        postings.where(F.col("id").isNotNull())
        .groupBy("id", digest.alias("__digest"))
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    per_id = versions.groupBy("id").agg(
        F.sum("__copies").alias("rows_count"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows_count") >= 2).select(
        "id", "rows_count", "versions", (F.col("versions") == 1).alias("exact_copies_only")
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL (and NaN salary) counts per column of each posting table, one pass per table."""
    profiles = []
    for table_name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(is_nan_safe("job_salary")).alias("__nan"),
            *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in POSTING_COLUMNS],
        )
        long = counts.unpivot(
            ["row_count", "__nan"], [f"__null_{c}" for c in POSTING_COLUMNS], "__col", "null_count"
        )
        profiles.append(
            long.select(
                F.lit(table_name).alias("table_name"),
                F.regexp_replace("__col", "^__null_", "").alias("column_name"),
                "row_count",
                "null_count",
                F.when(F.col("__col") == "__null_job_salary", F.col("__nan")).otherwise(F.lit(0)).alias("nan_count"),
            )
        )
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def category_near_miss_report(main: DataFrame, demo: DataFrame) -> DataFrame:
    """For each extracted category, the raw job names in its input whose
    normalised key equals the category's, with their row counts.

    Names are counted first, so the normalising UDF sees distinct names only.
    """
    inputs = {"all": main, "demo": demo}
    names = {
        source: df.where(F.col("job_name").isNotNull()).groupBy("job_name").agg(F.count(F.lit(1)).alias("postings"))
        for source, df in inputs.items()
    }
    parts = []
    for category, source in CATEGORY_SOURCES:
        matched = names[source].where(text_key("job_name") == F.lit(normalise_text(category)))
        parts.append(
            matched.select(
                F.lit(category).alias("category"),
                "job_name",
                (F.col("job_name") == F.lit(category)).alias("exact"),
                "postings",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def avg_salary_normalized_jobs(postings: DataFrame) -> DataFrame:
    """Mean salary per normalised job name (NFKC, trimmed, lower case).

    Sums and counts are taken per raw name first, then the distinct names are
    normalised and merged, so the UDF never runs per row.
    """
    salary = F.col("job_salary").cast("double")
    per_name = postings.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count(salary).alias("__n"),
        F.sum(salary).alias("__sum"),
    )
    keyed = per_name.withColumn("job_key", text_key("job_name"))
    merged = keyed.groupBy("job_key").agg(
        F.count("job_name").alias("variants"),
        F.sum("__rows").alias("postings"),
        F.sum("__n").alias("__n"),
        F.sum("__sum").alias("__sum"),
    )
    mean = F.when(F.col("__n") > 0, F.col("__sum") / F.col("__n"))
    return merged.select("job_key", "variants", "postings", round_half_up(mean, 2).alias("average_job_salary"))


def demo_all_reconciliation(main: DataFrame, demo: DataFrame) -> DataFrame:
    """Count second-input rows that are 'same' (an identical main row exists),
    'changed' (a main row has the same non-NULL id) or 'only_demo'.

    Rows are compared by (id, digest of the whole row), NULL equal to NULL and
    NaN equal to NaN: one grouping of both inputs' pairs gives each distinct
    row's presence in the main input and its count in the second, and only the
    narrow pairs are shuffled.  The main input's distinct ids come from a scan
    of its id column alone.
    """
    digest = row_digest(POSTING_COLUMNS, POSTING_SCHEMA).alias("__digest")
    tagged = main.select("id", digest, F.lit(1).alias("__main"), F.lit(0).alias("__demo")).unionByName(
        demo.select("id", digest, F.lit(0).alias("__main"), F.lit(1).alias("__demo"))
    )
    grouped = tagged.groupBy("id", "__digest").agg(
        F.max("__main").alias("__in_main"), F.sum("__demo").alias("__demo_rows")
    )
    main_ids = main.where(F.col("id").isNotNull()).select("id").distinct().withColumn("__id_in_main", F.lit(True))
    classified = grouped.where(F.col("__demo_rows") > 0).join(main_ids, "id", "left").select(
        F.when(F.col("__in_main") == 1, "same")
        .when(F.col("__id_in_main"), "changed")
        .otherwise("only_demo")
        .alias("status"),
        "__demo_rows",
    )
    return classified.groupBy("status").agg(F.sum("__demo_rows").cast("bigint").alias("demo_rows"))


def run_dedup_postings(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Distinct posting rows of the main input, saved as table postings_dedup."""
    save_table(dedup_postings(read_postings(spark, data_dir, "all")), "postings_dedup", database)
    return load_table(spark, "postings_dedup", database)


def run_duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting ids on more than one row of the main input."""
    return duplicate_id_report(read_postings(spark, data_dir, "all"))


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column of both posting inputs."""
    return null_profile({t: read_postings(spark, data_dir, s) for s, t in POSTING_SOURCES.items()})


def run_category_near_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-miss job names of the three extracted categories."""
    return category_near_miss_report(read_postings(spark, data_dir, "all"), read_postings(spark, data_dir, "demo"))


def run_avg_salary_normalized_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary per normalised job name."""
    return avg_salary_normalized_jobs(read_postings(spark, data_dir, "all"))


def run_demo_all_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status counts of second-input rows against the main input."""
    return demo_all_reconciliation(read_postings(spark, data_dir, "all"), read_postings(spark, data_dir, "demo"))
