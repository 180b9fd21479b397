"""Folding stored batches keeps every table's rows, whenever it stops."""

from __future__ import annotations

import os
import threading

import pyarrow.parquet as pq
import pytest

from jobsift.streaming import events as streams
from jobsift.streaming import compaction, sinks
from jobsift.streaming.compaction import READERS, compact_stream_tables
from tests.conftest import normalise


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def _land(data_root, folder, part):
    """Every third of the odd change messages is one file of the topic."""
    table = pq.read_table(f"{data_root}/odd/posting_events.parquet")
    folder.mkdir(exist_ok=True)
    step = -(-table.num_rows // 3)
    pq.write_table(table.slice(part * step, step), folder / f"{part}.parquet")


def test_tables_keep_their_rows_and_streams_go_on(spark, data_root, tmp_path):
    topic = tmp_path / "topic"
    targets = {name: str(tmp_path / name) for name in READERS}

    def run():
        for name, target in targets.items():
            getattr(streams, name)(spark, str(topic), target, f"{target}-checkpoint", 1)

    for parts in ([0], [1, 2]):
        for part in parts:
            _land(data_root, topic, part)
        run()
        before = {name: _rows(read(spark, targets[name])) for name, read in READERS.items()}
        report = compact_stream_tables(spark, targets).collect()
        assert {name: _rows(read(spark, targets[name])) for name, read in READERS.items()} == before
        assert [r.batches_after for r in report] == [1] * len(READERS)
        assert [r.row_count for r in report] == [len(before[r.table_name]) for r in report]
    assert max(r.batches_before for r in report) == 3
    for name, target in targets.items():
        assert before[name] == _rows(getattr(streams, name)(spark, str(topic))), name
        path = f"{target}/counts" if name == "stream_job_count" else target
        assert sinks.superseded_folders(spark, path) == []
    again = compact_stream_tables(spark, targets).collect()
    assert [(r.row_count, r.batches_before) for r in again] == [(r.row_count, 1) for r in report]


def test_stops_and_repeated_batches(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "k string, live boolean, v double"
    batches = [[("a", True, 1.0), (None, True, 2.0)], [("a", False, None), ("b", True, 3.0)]]
    for i, rows in enumerate(batches):
        sinks.write_batch_partition(spark.createDataFrame(rows, schema), i, path)
    want = normalise([(None, 2.0), ("b", 3.0)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # after the state is written, before it counts
        m.setattr(sinks, "_file_system", lambda s, p, real=sinks._file_system: stop() if ".done" in p else real(s, p))
        with pytest.raises(RuntimeError):
            sinks.fold_batches(spark, path, ["k"])
    assert sinks.folded_until(spark, path) == -1
    assert _rows(sinks.read_latest(spark, path, ["k"], schema)) == want
    with monkeypatch.context() as m:  # after it counts, before the old batches are removed
        m.setattr(sinks, "delete_folder", stop)
        with pytest.raises(RuntimeError):
            sinks.fold_batches(spark, path, ["k"])
    assert sinks.count_stored(spark, path) == 1
    assert _rows(sinks.read_latest(spark, path, ["k"], schema)) == want
    sinks.write_batch_partition(spark.createDataFrame(batches[1], schema), 1, path)
    sinks.write_batch_partition(spark.createDataFrame([("a", True, 9.0)], schema), 2, path)
    sinks.fold_batches(spark, path, ["k"])
    assert _rows(sinks.read_latest(spark, path, ["k"], schema)) == normalise([*want, ("a", 9.0)])


def test_folders_of_other_processes_stay(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "k string, live boolean, v double"
    for i in range(2):
        sinks.write_batch_partition(spark.createDataFrame([("a", True, float(i))], schema), i, path)
    monkeypatch.setattr(sinks, "_created", set())
    sinks.fold_batches(spark, path, ["k"])
    assert sinks.superseded_folders(spark, path) == [f"{path}/batch_id=0", f"{path}/batch_id=1"]
    assert all(os.path.isdir(p) for p in sinks.superseded_folders(spark, path))
    assert _rows(sinks.read_latest(spark, path, ["k"], schema)) == [("a", 1.0)]


def test_tables_are_folded_together(spark, tmp_path, monkeypatch):
    # Each table waits for all others before it is folded and after.
    meeting = threading.Barrier(len(READERS), timeout=60)

    def met(*args, real=compaction.count_stored):
        meeting.wait()
        return real(*args)

    monkeypatch.setattr(compaction, "count_stored", met)
    report = compact_stream_tables(spark, {name: str(tmp_path / name) for name in READERS}).collect()
    assert [tuple(r) for r in report] == [(name, 0, 0, 0) for name in READERS]
