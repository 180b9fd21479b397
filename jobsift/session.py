"""Session-level helpers: the shared checkpoint folder and catalog databases."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_DATABASE = "job_market"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Only where neither is set does it fall back to a
    ``_checkpoints`` folder under the catalog warehouse, which on a cluster
    lives on shared storage like the tables themselves.  Jobs here only
    write Parquet into this folder, so a session without a SparkContext
    (Spark Connect) works from the configuration alone.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
        local = spark.conf.get("spark.master", "").split("[")[0] == "local"
        if not local and warehouse.partition(":")[0] in ("file", warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if sc is None:
        return configured
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint directory for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Create the catalog database if it is missing and return its name.

    A database created here gets a location of its own under the warehouse
    folder, so a fresh catalog never collides with table folders an earlier,
    forgotten catalog left behind.
    """
    if not spark.catalog.databaseExists(database):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        location = f"{warehouse}/{database}-{uuid.uuid4().hex[:12]}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


# Open scratch scopes of the current thread, innermost last.
_local = threading.local()


def _scopes() -> list[list[str]]:
    if not hasattr(_local, "scopes"):
        _local.scopes = []
    return _local.scopes


class scratch_scope:
    """Delete, on exit, the folders ``materialize`` creates inside the block.

    Use it around work whose results are saved elsewhere before the block
    ends; DataFrames that still read a deleted folder must not be used after.
    Only folders made by this run are removed, never caller paths.  Scopes
    belong to the thread that opens them, so concurrent jobs keep theirs.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> scratch_scope:
        _scopes().append(self.paths)
        return self

    def __exit__(self, *exc) -> None:
        _scopes().remove(self.paths)
        for path in self.paths:
            delete_folder(self.spark, path)

    def keep(self, df, purpose: str):
        """Store a result that is needed after the block, as :func:`materialize` does."""
        scopes = _scopes()
        place = next(i for i, paths in enumerate(scopes) if paths is self.paths)
        inner = scopes[place:]
        del scopes[place:]
        try:
            return materialize(df, purpose)
        finally:
            scopes.extend(inner)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder through the Hadoop file system of its URI (local, HDFS,
    object stores).  Without a local JVM (Spark Connect) the folder is left to
    the checkpoint folder's retention."""
    try:
        jvm = spark.sparkContext._jvm
    except Exception:
        return
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


_storing = threading.Lock()
# Results being stored at the moment, and the session's own setting.
_under_way: list[str] = []


@contextmanager
def _shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have queries remove their shuffle files when they end.  Otherwise the files of
    all steps of a job stay until the driver happens to collect its garbage."""
    with _storing:
        _under_way.append(_under_way[0] if _under_way else spark.conf.get(SHUFFLE_CLEANUP, "false"))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _storing:
            before = _under_way.pop()
            if not _under_way:
                spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df, purpose: str):
    """Write ``df`` as a Parquet table in a fresh folder under the checkpoint
    directory and return it read back.

    This cuts the lineage like ``checkpoint()`` and survives lost executors,
    but the copy is columnar and compressed, and later reads prune columns and
    push filters into it.  Inside a :class:`scratch_scope` the folder is
    removed when the scope ends; otherwise it stays for the lifetime of the
    returned DataFrame and the checkpoint folder's retention removes it.
    The shuffle files behind the copy are removed at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    if _scopes():
        _scopes()[-1].append(path)
    with _shuffle_files_removed(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
