"""Landed posting files read straight from a folder.

Each landed file is read whole (``wholetext``) and split into numbered
physical lines, giving the (file_path, line_no, line) rows that
``jobsift.sources.csv.parse_posting_lines`` parses.  A file is one row in one
task, which is fine because landed files are bounded in size (their number,
not their length, grows with the data); a line break is ``\\n`` or ``\\r\\n``
and a final line break does not start an extra line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_PATTERN = "*.csv"


def lines_of_files(files: DataFrame) -> DataFrame:
    """(file_path, line_no, line) of a DataFrame with one row per whole file
    (columns ``value`` and ``file_path``)."""
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    exploded = files.select("file_path", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
    return exploded.select("file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _with_path(df: DataFrame) -> DataFrame:
    return df.select("value", F.col("_metadata.file_path").alias("file_path"))


def read_landed_files(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Physical lines of the landed files under ``folder`` (searched recursively)."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    files = reader.text(folder, wholetext=True)
    return lines_of_files(_with_path(files))


def stream_landed_files(
    spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN, max_files_per_trigger: int = 100
) -> DataFrame:
    """Physical lines of files as they land in ``folder``, as a stream; each
    micro-batch holds whole files."""
    files = (
        spark.readStream.option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .text(folder, wholetext=True)
    )
    return lines_of_files(_with_path(files))
