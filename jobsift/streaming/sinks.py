"""Idempotent micro-batch sinks for Parquet folders.

``write_batch_partition`` appends one micro-batch's rows under ``batch_id=N``; a
retried batch replaces its own partition, so nothing is written twice and
earlier files are never touched.  A keyed table is kept in the same way: every
batch appends the new rows of the keys it changed, and ``read_latest`` takes
the newest row of each key, leaving out deleted ones.

``fold_batches`` writes the newest rows of all batches so far as one state under
``_folded``.  An empty file named after that state makes it valid, and is created
last: until then readers use the batches, from then on the state and later batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.session import delete_folder

_DONE = ".done"
# Folders that this process created; only these are removed once a state replaces them.
_created: set[str] = set()


def _file_system(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def _names(spark: SparkSession, path: str) -> list[str]:
    files, location = _file_system(spark, path)
    return [s.getPath().getName() for s in files.listStatus(location)] if files.exists(location) else []


def _folded_state(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch in the newest valid state, and its folder; -1 and None without one."""
    states = [n.removesuffix(_DONE) for n in _names(spark, f"{path}/_folded") if n.endswith(_DONE)]
    newest = max(states, key=lambda n: int(n.partition("-")[0]), default=None)
    return (-1, None) if newest is None else (int(newest.partition("-")[0]), f"{path}/_folded/{newest}")


def folded_until(spark: SparkSession, path: str) -> int:
    """The last batch that the table's folded state includes, -1 if there is none."""
    return _folded_state(spark, path)[0]


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    return [int(n.partition("=")[2]) for n in _names(spark, path) if n.startswith("batch_id=")]


def count_stored(spark: SparkSession, path: str) -> int:
    """How many stored pieces a reader goes through: the folded state and later batches."""
    until = folded_until(spark, path)
    return (until >= 0) + sum(n > until for n in _batch_ids(spark, path))


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` that no reader needs any more.  Those of earlier
    processes stay until the owner of the table removes them."""
    until, state = _folded_state(spark, path)
    states = {f"{path}/_folded/{n.removesuffix(_DONE)}" for n in _names(spark, f"{path}/_folded")}
    return [f"{path}/batch_id={n}" for n in sorted(_batch_ids(spark, path)) if n <= until] + sorted(states - {state})


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The folded state and the batches after it, up to the one before ``before``."""
    until, state = _folded_state(spark, path)
    batches = _read_or_none(spark, path)
    if batches is not None:
        batches = batches.where(F.col("batch_id") > until)
        batches = batches if before is None else batches.where(F.col("batch_id") < before)
    if state is None:
        return batches
    folded = spark.read.parquet(state)
    return folded if batches is None else folded.unionByName(batches)


def _newest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in {*keys, "batch_id"}]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__row")).where("__row.live")
    rows = newest.select(*keys, *[F.col("__row")[c].alias(c) for c in values])
    return rows.select([c for c in log.columns if c != "batch_id"])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema, before: int | None = None) -> DataFrame:
    """The newest row of each key among all batches (or those before batch
    ``before``), without rows whose ``live`` is false; ``schema`` (with ``live``)
    types the table while no batch exists."""
    log = _read_log(spark, path, before)
    if log is None:
        return spark.createDataFrame([], schema).drop("live")
    return _newest_rows(log, keys).drop("live")


def fold_batches(spark: SparkSession, path: str, keys: Sequence[str], until: int | None = None) -> None:
    """Fold the batches of a keyed table (up to batch ``until``) into one state.

    Run it while neither the table's stream nor a reader is at work.  A stop at any
    point leaves the table as it was or folded.  A folded batch that its stream
    repeats after a stop is not written again.
    """
    folded, previous = _folded_state(spark, path)
    pending = [n for n in _batch_ids(spark, path) if n > folded and (until is None or n <= until)]
    if not pending:
        return
    last = max(pending)
    state = f"{path}/_folded/{last}-{uuid.uuid4().hex}"
    rows = _newest_rows(_read_log(spark, path, last + 1), keys)
    rows.withColumn("batch_id", F.lit(last).cast("long")).write.parquet(state)
    _created.add(state)
    files, marker = _file_system(spark, state + _DONE)
    files.createNewFile(marker)
    for folder in superseded_folders(spark, path):
        if folder in _created:
            # The marker goes first, so that no valid state is ever incomplete.
            if folder == previous:
                delete_folder(spark, folder + _DONE)
            delete_folder(spark, folder)
            _created.discard(folder)


def write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` (replaced on retry)."""
    spark = batch.sparkSession
    if batch_id <= folded_until(spark, path):
        return
    new = batch_id not in _batch_ids(spark, path)
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
    if new:
        _created.add(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by :func:`write_batch_partition` (empty when none yet)."""
    df = _read_or_none(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows of one stored batch; None when it had none."""
    return _read_or_none(spark, f"{path}/batch_id={batch_id}")
