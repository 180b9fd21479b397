"""Running a streaming query over everything available, and its folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jobsift.session import scratch_path


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query, process all data available now in micro-batches, and
    wait for it.  Progress is kept in ``checkpoint``; a later run with the same
    folder continues after the last committed batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def job_paths(spark: SparkSession, name: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    """``target`` and ``checkpoint`` as given, or fresh folders under the
    checkpoint directory for a one-off run."""
    base = scratch_path(spark, name) if target is None or checkpoint is None else None
    return target or f"{base}/table", checkpoint or f"{base}/checkpoint"


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table at ``path`` as a stream, whether it is a folder of part
    files or a single file.  A micro-batch takes all files available, or at
    most ``max_files_per_trigger``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    # Only folders can be streamed: take the parent's one file of this name.
    name = "".join(f"[{c}]" if c in "*?{}[" else c for c in location.getName())
    return reader.option("pathGlobFilter", name).parquet(location.getParent().toString())
