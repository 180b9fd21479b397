"""Where a pattern matches in a text, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, value: string>"


def pattern_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of ``start, end, value`` of the leftmost non-overlapping matches.

    Offsets count code points, ``end`` is exclusive, ``value`` is the match's
    ``group``.  The texts between matches (``split``) give the offsets.  Empty
    for texts without a match; the pattern must not match the empty string.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + match["size"]
        span = F.struct(begin.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(found, lambda m: m["size"].isNotNull()), start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))
