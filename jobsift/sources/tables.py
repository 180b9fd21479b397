"""Input tables stored as Parquet, one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.schema import EVENT_SCHEMA, LINE_SCHEMA, POSTING_SCHEMA

# Which table holds each posting input: the main extract and the second file.
POSTING_SOURCES = {"all": "job_postings", "demo": "demo_postings"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_postings(spark: SparkSession, data_dir: str, source: str = "all") -> DataFrame:
    """The main posting input (``source='all'``) or the second one (``'demo'``)."""
    if source not in POSTING_SOURCES:
        raise ValueError(f"unknown posting source {source!r}; expected one of {sorted(POSTING_SOURCES)}")
    return _conform(read_table(spark, data_dir, POSTING_SOURCES[source]), POSTING_SCHEMA)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting change messages as a batch table."""
    return _conform(read_table(spark, data_dir, "posting_events"), EVENT_SCHEMA)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of landed posting files."""
    return _conform(read_table(spark, data_dir, "posting_lines"), LINE_SCHEMA)
