"""Landed files read from a folder give back exactly the landed lines."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pandas as pd

from jobsift.sources.csv import load_postings, parse_posting_lines
from jobsift.sources.landed_files import read_landed_files, stream_landed_files
from jobsift.sources.tables import read_lines
from tests.conftest import normalise


def _write_files(lines: pd.DataFrame, root) -> dict[str, str]:
    """Write each landed file's lines under ``root``; returns written path -> original path."""
    paths = {}
    for path, g in lines.groupby("file_path"):
        local = os.path.join(root, path.lstrip("/"))
        os.makedirs(os.path.dirname(local), exist_ok=True)
        text = "\n".join(g.sort_values("line_no")["line"]) + "\n"
        with open(local, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        paths[local] = path
    return paths


def _original(paths, uri):
    return paths[urlparse(uri).path]


def test_files_round_trip_to_lines(spark, data_root, tmp_path):
    lines = pd.read_parquet(f"{data_root}/odd/posting_lines.parquet")
    paths = _write_files(lines, tmp_path)
    got = read_landed_files(spark, str(tmp_path)).collect()
    rows = [(_original(paths, r.file_path), r.line_no, r.line) for r in got]
    assert normalise(rows) == normalise(lines.itertuples(index=False, name=None))


def test_streamed_files_parse_like_the_table(spark, data_root, tmp_path):
    lines = pd.read_parquet(f"{data_root}/odd/posting_lines.parquet")
    paths = _write_files(lines, tmp_path / "landing")
    stream = stream_landed_files(spark, str(tmp_path / "landing" / "landing" / "postings" / "*" / "*"))
    query = (
        load_postings(parse_posting_lines(stream))
        .writeStream.format("memory")
        .queryName("landed_files_probe")
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = spark.table("landed_files_probe").collect()
    want = load_postings(parse_posting_lines(read_lines(spark, f"{data_root}/odd"))).collect()
    assert normalise((_original(paths, r[0]), *r[1:]) for r in got) == normalise(tuple(r) for r in want)


def test_refresh_from_files_matches_refresh_from_lines(spark, data_root, tmp_path):
    from jobsift.plans import landing

    lines = pd.read_parquet(f"{data_root}/odd/posting_lines.parquet")
    _write_files(lines, tmp_path)
    from_files = {r.table_name: r.row_count for r in landing.run_refresh_reports_from_files(spark, str(tmp_path), "t_files").collect()}
    from_lines = {r.table_name: r.row_count for r in landing.run_refresh_reports_from_csv(spark, f"{data_root}/odd", "t_lines").collect()}
    assert from_files == from_lines
    assert normalise(tuple(r) for r in spark.table("t_files.avg_salary").collect()) == normalise(
        tuple(r) for r in spark.table("t_lines.avg_salary").collect()
    )


def test_stream_load_csv_files(spark, data_root, tmp_path):
    from jobsift.streaming.landing import stream_load_csv_files

    lines = pd.read_parquet(f"{data_root}/odd/posting_lines.parquet")
    paths = _write_files(lines, tmp_path / "in")
    folder = str(tmp_path / "in" / "landing" / "postings" / "*" / "*")
    target, quarantine, checkpoint = (str(tmp_path / n) for n in ("out", "rejected", "cp"))
    stream_load_csv_files(spark, folder, target, quarantine, checkpoint)
    out = stream_load_csv_files(spark, folder, target, quarantine, checkpoint)
    want = load_postings(parse_posting_lines(read_lines(spark, f"{data_root}/odd"))).collect()
    assert normalise((_original(paths, r[0]), *r[1:]) for r in out.collect()) == normalise(tuple(r) for r in want)
