"""Session settings sized to the input.

Shuffle partitions and scan splits should fit comfortably in executor memory
at any input size.  ``tune_for_input`` measures the input folder through the
Hadoop file system and sets:

* ``spark.sql.files.maxPartitionBytes`` and the adaptive advisory partition
  size to ``TARGET_PARTITION_BYTES``;
* the adaptive initial shuffle partition count to the input size (times an
  expansion factor for decoded rows) divided by that target, at least 200;
  adaptive execution then coalesces small partitions;
* adaptive skew handling for joins, and the RocksDB state store for streams,
  whose state (one key per posting or message) can outgrow memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Decoded rows are larger than compressed Parquet on disk.
EXPANSION = 3
MIN_PARTITIONS = 200
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def shuffle_partitions_for(size_bytes: int) -> int:
    """Initial shuffle partitions for an input of ``size_bytes``."""
    wanted = math.ceil(size_bytes * EXPANSION / TARGET_PARTITION_BYTES)
    return max(MIN_PARTITIONS, wanted)


def settings_for(size_bytes: int) -> dict[str, str]:
    """The session settings ``tune_for_input`` applies for an input size."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle_partitions_for(size_bytes)),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }


def tune_for_input(spark: SparkSession, path: str) -> dict[str, str]:
    """Apply :func:`settings_for` for the size of ``path`` and return the settings.

    The state store provider is left alone while a stream is running; a
    stream restarted from a checkpoint keeps the provider recorded there.
    """
    settings = settings_for(input_bytes(spark, path))
    for key, value in settings.items():
        if key == "spark.sql.streaming.stateStore.providerClass" and spark.streams.active:
            continue
        spark.conf.set(key, value)
    return settings
