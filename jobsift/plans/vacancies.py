"""Vacancies that are advertised more than once, and the market counted by vacancy.

Employers post a vacancy again under another id or with small changes, so postings
overstate the demand.  Rows are one vacancy if they are equal in every column, or if
employer, job and city agree and at least four fifths of the requirements do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.columns import row_digest
from jobsift.operators.joins import join_on_keys
from jobsift.operators.quantiles import exact_median
from jobsift.operators.similar_sets import group_similar_sets
from jobsift.plans.demand import requirement_terms, with_job_and_city
from jobsift.plans.salaries import read_pay_texts, stated_pay
from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA
from jobsift.session import DEFAULT_DATABASE, materialize, scratch_scope
from jobsift.sources.catalog import load_table, save_table
from jobsift.sources.csv import load_postings, parse_posting_lines
from jobsift.sources.tables import read_lines, read_postings


def with_vacancies(postings: DataFrame) -> DataFrame:
    """Every row of ``postings`` with ``job_key``, ``city`` and its vacancy:
    ``vacancy_id``, ``first_id`` (its least posting id) and ``vacancy_postings``.

    Rows that can't differ are one node first: those with the same employer, job,
    city and requirements, or, where one of these is missing, equal rows.
    """
    place = ["company_name", "job_key", "city"]
    terms = F.array_sort(F.coalesce(requirement_terms(), F.array()))
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in place]) & (F.size("terms") > 0)
    offer = F.sha2(F.to_json(F.struct(*place, "terms")), 256)
    rows = with_job_and_city(postings).withColumn("terms", terms)
    # Bytes take half the room of the digest's text.
    rows = rows.withColumn("node", F.unhex(F.when(known, offer).otherwise(row_digest(POSTING_COLUMNS, POSTING_SCHEMA))))
    rows = rows.withColumn("key", F.when(known, F.xxhash64(*place))).withColumn("terms", F.when(known, F.col("terms")))
    rows = materialize(rows.drop(*set(POSTING_COLUMNS) - {"id", "job_name", "company_name", "company_local", "job_salary"}), "offers")

    groups = group_similar_sets(rows.where("key IS NOT NULL").select("node", "key", F.col("terms").alias("members")))
    least = groups.select(F.col("component").alias("node"), "component").distinct()
    nodes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
    nodes = nodes.join(groups.unionByName(least), "node", "left")
    # Most postings are vacancies of their own and need no looking up.
    nodes = materialize(nodes.where("n > 1 OR component IS NOT NULL"), "offers-of-vacancies")
    nodes = nodes.withColumn("vacancy", F.coalesce("component", "node")).drop("component")
    totals = nodes.groupBy("vacancy").agg(F.min("least").alias("first_id"), F.sum("n").alias("vacancy_postings"))
    found = materialize(nodes.select("node", "vacancy").join(totals, "vacancy"), "vacancies")
    placed = rows.drop("terms", "key").join(found, "node", "left")
    return placed.withColumns(
        {
            "vacancy_id": F.lower(F.hex(F.coalesce("vacancy", "node"))),
            "first_id": F.when(F.col("vacancy").isNull(), F.col("id")).otherwise(F.col("first_id")),
            "vacancy_postings": F.coalesce("vacancy_postings", F.lit(1).cast("bigint")),
        }
    ).drop("node", "vacancy")


def same_vacancy_postings(inputs: dict[str, DataFrame]) -> DataFrame:
    """Every row of the named posting tables with the vacancy it advertises."""
    rows = reduce(DataFrame.unionByName, [df.withColumn("input", F.lit(name)) for name, df in inputs.items()])
    columns = ["input", "id", "job_name", "company_name", "company_local", "job_salary"]
    return with_vacancies(rows).select(*columns, "vacancy_id", "first_id", "vacancy_postings")


def with_stated_salaries(parsed: DataFrame) -> DataFrame:
    """Typed postings of parsed lines; pay given as text becomes the middle of its range."""
    texts = read_pay_texts(parsed)
    middle = ((F.col("pay_min") + F.col("pay_max")) / 2).cast("float")
    return load_postings(parsed.where("salary_text IS NULL")).unionByName(load_postings(texts.withColumn("job_salary", middle)))


def vacancy_market(postings: DataFrame) -> DataFrame:
    """Per city and job_key: postings, vacancies, employers, and the median of what
    the vacancies pay (a vacancy's mean pay, where any of its postings states one)."""
    market = ["city", "job_key"]
    # All rows of a vacancy have the same employer, city and job.
    vacancies = (
        with_vacancies(postings)
        .groupBy(*market, "company_name", "vacancy_id")
        .agg(F.count(F.lit(1)).alias("postings"), F.avg(stated_pay()).alias("pay"))
    )
    vacancies = materialize(vacancies, "vacancies-and-pay")
    employers = vacancies.groupBy(*market, "company_name").agg(F.sum("postings").alias("postings"), F.count(F.lit(1)).alias("vacancies"))
    counts = employers.groupBy(*market).agg(
        F.sum("postings").alias("postings"), F.sum("vacancies").alias("vacancies"), F.count("company_name").alias("employers")
    )
    medians = exact_median(vacancies, market, "pay", "median_salary").drop("salaried")
    return join_on_keys(counts, medians, market)


def run_same_vacancy_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of both inputs with the vacancy that they advertise."""
    return same_vacancy_postings({name: read_postings(spark, data_dir, name) for name in ("all", "demo")})


def run_vacancy_market_report(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, table: str = "vacancy_market_report"
) -> DataFrame:
    """Vacancies and their pay per city and job over all posting sources, saved as a table."""
    with scratch_scope(spark):
        parsed = materialize(parse_posting_lines(read_lines(spark, data_dir)), "parsed-lines")
        sources = [read_postings(spark, data_dir, "all"), read_postings(spark, data_dir, "demo"), with_stated_salaries(parsed)]
        postings = reduce(DataFrame.unionByName, [df.select(*POSTING_COLUMNS) for df in sources])
        save_table(vacancy_market(postings), table, database)
    return load_table(spark, table, database)
