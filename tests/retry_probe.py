"""Run the dense numbering while some tasks fail on their first attempt.

Started in its own process by test_retries.py, because it needs a Spark
master that retries failed tasks (local[N, maxFailures]).
"""

from __future__ import annotations

import sys
import tempfile

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from jobsift.operators.row_ids import with_row_id


def flaky(batches):
    ctx = TaskContext.get()
    if ctx.attemptNumber() == 0 and ctx.partitionId() % 3 == 1:
        raise RuntimeError("injected failure on a first attempt")
    yield from batches


def main() -> None:
    scratch = tempfile.mkdtemp(prefix="retry-probe-")
    spark = (
        SparkSession.builder.master("local[4,3]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "6")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    rows = 20_000
    df = spark.range(rows).repartition(6).mapInPandas(flaky, "id long").select(
        (F.col("id") % 50).cast("double").alias("value")
    )
    ids = sorted(r.id for r in with_row_id(df, [F.col("value").desc()]).collect())
    spark.stop()
    sys.exit(0 if ids == list(range(1, rows + 1)) else 1)


if __name__ == "__main__":
    main()
