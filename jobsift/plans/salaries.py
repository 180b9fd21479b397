"""Salaries that can't be right for their job category, and pay that landed
postings state as text, such as '15-25K', which the typed load leaves empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.columns import nfkc
from jobsift.operators.joins import join_on_keys
from jobsift.operators.quantiles import exact_median
from jobsift.plans.demand import with_job_and_city
from jobsift.session import materialize
from jobsift.sources.csv import parse_posting_lines
from jobsift.sources.tables import read_lines, read_postings

# A salary this many times above or below the typical one is implausible.
MOST_TIMES = 10

_INFINITY = float("inf")
_NUMBER = r"([0-9]+(?:\.[0-9]+)?)([k千万]?)"
# A number or a range, each with its unit, then how many salaries a year are paid.
_PAY = rf"^{_NUMBER}(?:-{_NUMBER})?(?:·([0-9]+)薪)?$"


def stated_pay(salary: str = "job_salary") -> Column:
    """The salary as a double where it is finite and above 0, else NULL."""
    value = F.col(salary).cast("double")
    return F.when((value > 0) & (value < _INFINITY), value)


def implausible_salaries(postings: DataFrame) -> DataFrame:
    """Postings whose salary is negative, infinite, or more than ten times above or
    below the median of their job category.

    ``likely_salary`` is a thousandth of the salary where that would be plausible:
    pay given in single units instead of thousands.  Missing, NaN and zero salaries
    aren't listed.  Categories without any pay have no ``typical_salary``.
    """
    keyed = with_job_and_city(postings)
    typical = exact_median(keyed.select("job_key", stated_pay().alias("pay")), ["job_key"], "pay", "typical_salary")
    # Stored first: its size then tells Spark whether it can be broadcast.
    typical = materialize(typical.select("job_key", "typical_salary"), "typical-salaries")
    salary, usual = F.col("job_salary").cast("double"), F.col("typical_salary")

    def plausible(value: Column) -> Column:
        return (value > 0) & (value <= usual * MOST_TIMES) & (value * MOST_TIMES >= usual)

    never = (salary < 0) | (salary == _INFINITY)
    wrong = never | ((salary != 0) & ~F.isnan(salary) & ~plausible(salary))
    likely = F.when(plausible(salary / 1000), salary / 1000)
    columns = ["id", "job_name", "company_name", "company_local", "job_salary", "typical_salary"]
    return join_on_keys(keyed, typical, ["job_key"]).where(wrong).select(*columns, likely.alias("likely_salary"))


def read_pay_texts(parsed: DataFrame) -> DataFrame:
    """The parsed data lines whose salary cell is no number, with ``pay_min`` and
    ``pay_max`` in thousands a month and ``months``, the salaries paid a year.

    Understood are '15k', '1.5万', '15-25K' and '10-15k·13薪'.  In a range, a number
    without a unit takes the other's; without any, thousands are meant.  Other texts,
    such as '面议' ("negotiable"), give NULL in all three.
    """
    unread = parsed.where((F.col("kind") == "data") & F.col("salary_text").isNotNull())
    texts = unread.select("salary_text").distinct()
    texts = texts.withColumn("plain", F.regexp_replace(F.lower(nfkc("salary_text")), r"(?U)\s", ""))
    low, low_unit, high, high_unit, months = (F.nullif(F.regexp_extract("plain", _PAY, i), F.lit("")) for i in range(1, 6))

    def thousands(number: Column, unit: Column, other: Column) -> Column:
        return number.try_cast("double") * F.when(F.coalesce(unit, other) == "万", 10).otherwise(1)

    first, second = thousands(low, low_unit, high_unit), thousands(high, high_unit, low_unit)
    values = texts.select(
        "salary_text",
        F.least(first, second).alias("pay_min"),
        F.greatest(first, second).alias("pay_max"),
        months.try_cast("bigint").alias("months"),
    )
    return unread.join(materialize(values, "pay-texts"), "salary_text")


def landed_pay_texts(parsed: DataFrame) -> DataFrame:
    """Per parsed data line whose salary cell is no number: the text and its pay."""
    pay = ["pay_min", "pay_max", "months"]
    return read_pay_texts(parsed).select("file_path", "line_no", F.col("salary_text").alias("pay_text"), *pay)


def run_implausible_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of the main input whose pay can't be right for their job category."""
    return implausible_salaries(read_postings(spark, data_dir))


def run_landed_pay_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay that landed postings state as text."""
    return landed_pay_texts(parse_posting_lines(read_lines(spark, data_dir)))
