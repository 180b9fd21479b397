"""Posting CSV: files read with the declared schema, and landed lines parsed
with the same rules inside Spark.

Files: ``read_postings_csv`` is Spark's CSV reader with the nine-column schema,
a header line skipped and columns bound by position; unparsable cells become
NULL (PERMISSIVE), short rows are padded and long rows cut.

Lines: ``parse_posting_lines`` applies the landing rules to a table of
physical lines (file_path, line_no, line) with Spark's own CSV parser:
line 1 of each file is a header, empty lines are skipped, cells split on commas
with ``"`` quoting and ``\\"`` as an escaped quote, and an empty cell or ``""``
is NULL.  A salary is kept only when it is a decimal number, ``NaN`` or an
infinity; a flag only when it is true/false in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA

# Cells of a line as text; a line with other than nine cells also fills the last column.
_CELLS = ", ".join([*(f"`{c}` string" for c in POSTING_COLUMNS), "__malformed string"])
_CSV_OPTIONS = {"quote": '"', "escape": "\\", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__malformed"}
# A number or special value as the typed reader accepts it: outer spaces, a
# sign, an exponent and a final d or f are allowed.
_SALARY = (
    r"^[\x00-\x20]*([+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)|-?Inf)[\x00-\x20]*$"
)
SECOND_INPUT_FILE = "demo.csv"


def read_postings_csv(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read headered posting CSV files with the declared schema (never inferred).

    Header names are ignored and cells bind by position; other ``options`` pass
    through to Spark's reader.  Without ``multiLine`` files are splittable.
    """
    reader = spark.read.schema(POSTING_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def is_valid_salary(text: Column) -> Column:
    """A decimal number, NaN or an infinity (NULL text counts as valid: it is empty)."""
    return text.isNull() | text.rlike(_SALARY)


def is_valid_flag(text: Column) -> Column:
    """true or false in any case (NULL text counts as valid: it is empty)."""
    return text.isNull() | F.lower(text).isin("true", "false")


def parse_posting_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its parse: file_path, line_no, line, ``kind``
    ('header', 'blank' or 'data'), ``input`` ('demo' for files named demo.csv,
    else 'all'), the nine typed posting columns, ``salary_text``, a salary cell that
    gives no number, and ``reason``, the first check a data line fails
    ('cell_count', 'salary', 'flag') or NULL.

    Lines are independent, so this is a narrow, per-partition plan: no shuffle.
    """
    kind = (
        F.when(F.col("line_no") == 1, "header").when(F.col("line") == "", "blank").otherwise("data")
    )
    file_name = F.element_at(F.split(F.col("file_path"), "/"), -1)
    source = F.when(file_name == SECOND_INPUT_FILE, "demo").otherwise("all")
    staged = lines.select(
        "file_path", "line_no", "line", kind.alias("kind"), source.alias("input"),
        F.from_csv("line", _CELLS, _CSV_OPTIONS).alias("__cells"),
    )
    cells = [F.nullif(F.col("__cells")[c], F.lit("")) for c in POSTING_COLUMNS]
    salary_text, flag_text = cells[6], cells[7]
    typed = {}
    for name, cell in zip(POSTING_COLUMNS, cells):
        if name == "job_salary":
            typed[name] = F.when(is_valid_salary(cell), F.trim(cell).try_cast("float"))
        elif name == "job_salary_fif":
            typed[name] = F.when(F.lower(cell) == "true", True).when(F.lower(cell) == "false", False)
        else:
            typed[name] = cell
    reason = (
        F.when(F.col("kind") != "data", F.lit(None))
        .when(F.col("__cells.__malformed").isNotNull(), "cell_count")
        .when(~is_valid_salary(salary_text), "salary")
        .when(~is_valid_flag(flag_text), "flag")
    )
    return staged.select(
        "file_path", "line_no", "line", "kind", "input",
        *[typed[c].cast(POSTING_SCHEMA[c].dataType).alias(c) for c in POSTING_COLUMNS],
        F.when(typed["job_salary"].isNull(), salary_text).alias("salary_text"),
        reason.alias("reason"),
    )


def load_postings(parsed: DataFrame) -> DataFrame:
    """Typed posting rows of the data lines, keyed by (file_path, line_no)."""
    return parsed.where(F.col("kind") == "data").select("file_path", "line_no", "input", *POSTING_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Data lines that fail a check, with the first failing check."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def load_summary(parsed: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, data lines and quarantined lines (one pass)."""
    # input is a function of file_path, so grouping by both keeps one row per file.
    return parsed.groupBy("file_path", "input").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"),
    )
