"""Column expressions: rounding, salary ordering, NaN tests and text keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_up(column: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals with halves away from zero (not banker's)."""
    return F.round(F.col(column) if isinstance(column, str) else column, scale)


def salary_desc(column: str = "job_salary") -> Column:
    """Salary from the highest down: NaN counts as the largest value, NULL last."""
    return F.col(column).desc_nulls_last()


def is_nan_safe(column: str = "job_salary") -> Column:
    """True for NaN, False for numbers and NULL."""
    return F.coalesce(F.isnan(F.col(column)), F.lit(False))


def row_digest(columns: list[str], schema) -> Column:
    """SHA-256 of a canonical text of the given columns: equal exactly when
    the rows are equal with NULL equal to NULL and NaN equal to NaN (and -0.0
    equal to 0.0, as Spark's equality has it).  Grouping or joining on the
    digest moves 64 characters per row through a shuffle instead of the whole
    row; a SHA-256 collision is not a practical concern.
    """
    parts = []
    for name in columns:
        col = F.col(name)
        if isinstance(schema[name].dataType, (T.FloatType, T.DoubleType)):
            col = F.when(col == F.lit(0.0), F.lit(0.0).cast(schema[name].dataType)).otherwise(col)
        parts.append(col.alias(name))
    return F.sha2(F.to_json(F.struct(*parts)), 256)


@F.pandas_udf(T.StringType())
def _nfkc_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda text: unicodedata.normalize("NFKC", text), na_action="ignore")


def nfkc(column: Column | str) -> Column:
    """Unicode NFKC form of a text, which Spark has no function for (Arrow-batched)."""
    return _nfkc_udf(F.col(column) if isinstance(column, str) else column)


def strip_space(column: Column) -> Column:
    """A text without outer white space of any kind."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")


def normalise_text(value: str | None) -> str | None:
    """Matching key of one text, as :func:`text_key` computes it; None stays None."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().lower()


@F.pandas_udf(T.StringType())
def _text_key_udf(values: pd.Series) -> pd.Series:
    return values.map(normalise_text, na_action="ignore")


def text_key(column: Column | str) -> Column:
    """Matching key of a text: NFKC form, outer white space removed, lower case.

    Spark has no NFKC normaliser, so this is an Arrow-batched pandas UDF.
    Callers apply it to distinct values (after an aggregation), never per row
    of a large table.
    """
    return _text_key_udf(F.col(column) if isinstance(column, str) else column)
