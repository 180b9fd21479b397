"""What postings ask for: an analysis-ready posting table with comparable job,
place, company size and experience, and the skills each job category demands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.columns import nfkc, strip_space, text_key
from jobsift.operators.joins import join_on_keys
from jobsift.plans.quality import dedup_postings
from jobsift.schema import POSTING_COLUMNS
from jobsift.session import DEFAULT_DATABASE, materialize, scratch_scope
from jobsift.sources.catalog import load_table, save_table
from jobsift.sources.tables import read_postings

# Requirements are separated by these marks, a line break or a wide gap.
_SEPARATOR = r"(?U)[,;:、。]|\R|\s{2,}"
_UNIT = "[人年]?"
# Texts that give a lower limit and those that give an upper one; both groups of
# a pattern never match together.
_LOWER = rf"^(?:([0-9]+)-[0-9]+{_UNIT}|([0-9]+){_UNIT}以上)$"
_UPPER = rf"^(?:[0-9]+-([0-9]+){_UNIT}|少于([0-9]+){_UNIT}|([0-9]+){_UNIT}以下)$"


def _limit(text: Column, pattern: str, groups: int) -> Column:
    found = F.concat(*[F.regexp_extract(text, pattern, i + 1) for i in range(groups)])
    return found.try_cast("bigint")


def _or_null(text: Column) -> Column:
    return F.when(text != "", text)


def _city(place: Column) -> Column:
    """The city of a place in NFKC form, such as '北京' of '北京市·海淀区'."""
    return _or_null(F.regexp_replace(strip_space(F.substring_index(place, "·", 1)), "市$", ""))


def with_job_and_city(postings: DataFrame) -> DataFrame:
    """Every row of ``postings`` with its comparable ``job_key`` and ``city``."""
    named = ["job_name", "company_local"]
    values = postings.select(*named).distinct()
    values = values.select(*named, text_key("job_name").alias("job_key"), _city(strip_space(nfkc("company_local"))).alias("city"))
    return join_on_keys(postings, materialize(values, "jobs-and-cities"), named)


def requirement_terms(demand: str = "demand") -> Column:
    """The different skills and requirements that a posting's text lists."""
    pieces = F.transform(F.split(F.lower(nfkc(demand)), _SEPARATOR), strip_space)
    return F.array_distinct(F.filter(pieces, lambda t: ~t.rlike(r"(?U)^\d*$")))


def standardise_postings(postings: DataFrame) -> DataFrame:
    """Each distinct row of ``postings`` with comparable values beside its own:
    ``job_key``, ``city`` and ``district``, and the limits of company size and
    years of experience.  Texts of another form give NULL limits."""
    texts = {"__place": "company_local", "__size": "guimo", "__years": "work_demand"}
    named = ["job_name", *texts.values()]
    # Only distinct combinations of the four texts go through Python.
    clean = postings.select(*named).distinct()
    clean = clean.withColumns({"job_key": text_key("job_name")} | {k: nfkc(c) for k, c in texts.items()})
    clean = clean.withColumns({k: strip_space(F.col(k)) for k in texts})
    place, size, years = map(F.col, texts)
    district = F.when(F.contains(place, F.lit("·")), strip_space(F.regexp_replace(place, "(?s)^[^·]*·", "")))
    values = clean.select(
        *named,
        "job_key",
        _city(place).alias("city"),
        _or_null(district).alias("district"),
        _limit(size, _LOWER, 2).alias("size_min"),
        _limit(size, _UPPER, 3).alias("size_max"),
        _limit(years, _LOWER, 2).alias("years_min"),
        _limit(years, _UPPER, 3).alias("years_max"),
    )
    added = [c for c in values.columns if c not in named]
    # Stored first: its size then tells Spark whether it can be broadcast.
    joined = join_on_keys(dedup_postings(postings), materialize(values, "standard-values"), named)
    return joined.select(*POSTING_COLUMNS, *added)


def skill_demand_by_job(postings: DataFrame) -> DataFrame:
    """Per job_name and term of its postings' requirements: the postings that hold
    the term, their share of the job's postings, and their mean salary."""
    counts = (
        postings.select("job_name", "job_salary", F.explode(requirement_terms()).alias("term"))
        .groupBy("job_name", "term")
        .agg(F.count(F.lit(1)).alias("postings"), F.avg(F.col("job_salary").cast("double")).alias("avg_salary"))
    )
    totals = postings.groupBy("job_name").agg(F.count(F.lit(1)).alias("total"))
    share = (F.col("postings") / F.col("total")).alias("share")
    return join_on_keys(counts, totals, ["job_name"]).select("job_name", "term", "postings", share, "avg_salary")


def run_standardised_postings(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, table: str = "standardised_postings"
) -> DataFrame:
    """Distinct postings of both inputs with comparable values, saved as a table."""
    both = read_postings(spark, data_dir, "all").unionByName(read_postings(spark, data_dir, "demo"))
    with scratch_scope(spark):
        save_table(standardise_postings(both), table, database)
    return load_table(spark, table, database)


def run_skill_demand_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that each job category asks for, and what they pay."""
    return skill_demand_by_job(read_postings(spark, data_dir, "all"))
