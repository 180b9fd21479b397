"""Micro-batch sinks give the same table when a batch is applied again."""

from __future__ import annotations

from jobsift.streaming.sinks import read_batches, read_latest, write_batch_partition
from tests.conftest import normalise


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_latest_rows_win_and_earlier_files_stay(spark, tmp_path):
    path, schema = str(tmp_path / "current"), "k string, live boolean, v double"
    first = spark.createDataFrame([("a", True, 1.0), ("b", True, 2.0), (None, True, 3.0)], schema)
    write_batch_partition(first, 0, path)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "current").rglob("*.parquet")}
    second = spark.createDataFrame([("a", False, None), ("b", True, 5.0), (None, True, 4.0)], schema)
    for _ in range(2):  # a batch repeated after a stop
        write_batch_partition(second, 1, path)
        assert _rows(read_latest(spark, path, ["k"], schema)) == normalise([("b", 5.0), (None, 4.0)])
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    assert read_latest(spark, str(tmp_path / "none"), ["k"], schema).columns == ["k", "v"]


def test_batch_partition_replaced_on_retry(spark, tmp_path):
    path = str(tmp_path / "log")
    batch = spark.createDataFrame([("x", 1), ("y", -1)], "g string, delta long")
    write_batch_partition(batch, 0, path)
    write_batch_partition(batch, 1, path)
    write_batch_partition(batch, 1, path)
    got = read_batches(spark, path, "g string, delta long")
    assert got.count() == 4
    assert read_batches(spark, str(tmp_path / "missing"), "g string, delta long").count() == 0
