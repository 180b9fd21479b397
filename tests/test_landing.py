"""Landed-line parsing against an independent pure-Python parser, the CSV file
reader on a small edge file, and the reports rebuilt from landed files."""

from __future__ import annotations

import math
import re
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsift.plans import landing, reports
from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA
from jobsift.sources.catalog import save_table
from jobsift.sources.csv import load_postings, parse_posting_lines, quarantine, read_postings_csv
from jobsift.sources.tables import read_postings
from tests.conftest import normalise

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def split_line(line: str) -> list[str]:
    """Cells of one line: a quoted cell closes at its first unescaped quote and
    must be followed by a comma or the line end, else the cell runs to the next comma."""
    cells, i, n = [], 0, len(line)
    while True:
        end = None
        if i < n and line[i] == '"':
            j = i + 1
            while j < n:
                if line[j] == "\\" and j + 1 < n:
                    j += 2
                    continue
                if line[j] == '"':
                    if j + 1 == n or line[j + 1] == ",":
                        end = j + 1
                    break
                j += 1
        if end is None:
            k = line.find(",", i)
            end = n if k < 0 else k
        cells.append(line[i:end])
        if end >= n:
            return cells
        i = end + 1
        if i == n:
            cells.append("")
            return cells


def cell_text(raw: str):
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        raw = raw[1:-1].replace('\\"', '"')
    return raw or None


def salary_ok(text):
    return text is None or DECIMAL.fullmatch(text) is not None or text in ("NaN", "Infinity", "+Infinity", "-Infinity")


def flag_ok(text):
    return text is None or text.lower() in ("true", "false")


def reference_parse(lines: pd.DataFrame):
    loaded, quarantined = [], []
    for path, no, line in lines.itertuples(index=False):
        if no == 1 or line == "":
            continue
        cells = [cell_text(c) for c in split_line(line)]
        padded = (cells + [None] * 9)[:9]
        sal, flag = padded[6], padded[7]
        salary = float("nan") if sal == "NaN" else (float(sal) if sal is not None and salary_ok(sal) else None)
        fif = None if flag is None or not flag_ok(flag) else flag.lower() == "true"
        source = "demo" if path.rsplit("/", 1)[-1] == "demo.csv" else "all"
        loaded.append((path, no, source, *padded[:6], salary, fif, padded[8]))
        if len(cells) != 9:
            reason = "cell_count"
        elif not salary_ok(sal):
            reason = "salary"
        else:
            reason = None if flag_ok(flag) else "flag"
        if reason:
            quarantined.append((path, no, line, reason))
    return loaded, quarantined


@pytest.fixture(scope="module")
def odd_lines(data_root):
    return pd.read_parquet(f"{data_root}/odd/posting_lines.parquet")


def _float32(rows):
    # Salaries are 32-bit in Spark; round the reference the same way.
    out = []
    for r in rows:
        r = list(r)
        if isinstance(r[9], float) and not math.isnan(r[9]):
            r[9] = float(pd.Series([r[9]], dtype="float32").astype("float64")[0])
        out.append(tuple(r))
    return out


def test_load_and_quarantine_match_reference_parser(spark, data_root, odd_lines):
    want_loaded, want_quarantine = reference_parse(odd_lines)
    loaded = landing.run_load_postings_csv(spark, f"{data_root}/odd", database="test_landing")
    assert loaded.columns == ["file_path", "line_no", "input", *POSTING_COLUMNS]
    assert normalise(tuple(r) for r in loaded.collect()) == normalise(_float32(want_loaded))
    got_q = landing.run_quarantine_posting_lines(spark, f"{data_root}/odd").collect()
    assert normalise(tuple(r) for r in got_q) == normalise(want_quarantine)
    assert spark.table("test_landing.postings_quarantine").count() == len(want_quarantine)


def test_load_summary_laws(spark, data_root, odd_lines):
    rows = landing.run_load_summary(spark, f"{data_root}/odd").collect()
    assert sum(r.lines for r in rows) == len(odd_lines)
    for r in rows:
        assert r.lines == 1 + r.blank_lines + r.data_lines
        assert r.quarantined_lines <= r.data_lines
        assert r.input == ("demo" if r.file_path.endswith("/demo.csv") else "all")


def test_refresh_reports_from_csv(spark, data_root):
    saved = landing.run_refresh_reports_from_csv(spark, f"{data_root}/odd", "test_csv_reports")
    counts = {r.table_name: r.row_count for r in saved.collect()}
    assert set(counts) == set(reports.REPORT_TABLES)
    loaded = landing.run_load_postings_csv(spark, f"{data_root}/odd", database="test_csv_loaded")
    main = loaded.where("input = 'all'").select(*POSTING_COLUMNS)
    demo = loaded.where("input = 'demo'").select(*POSTING_COLUMNS)
    assert counts["job_order_salary"] == main.count()
    expected = {name: build(main) for name, build in reports.MAIN_REPORTS.items()}
    expected["bigdata"] = reports.category(demo, reports.BIGDATA)
    for table, want in expected.items():
        saved = spark.table(f"test_csv_reports.{table}")
        assert saved.columns == want.columns
        assert normalise(tuple(r) for r in saved.collect()) == normalise(tuple(r) for r in want.collect()), table


# Made-up rows for the test: wrong header names, quoting, escapes, a bad salary,
# a bad flag, short and long rows and a blank line.
EDGE_CSV = """c0,c1,c2,c3,c4,c5,c6,c7,c8
1,web,1-3年,北京,Acme,20-99人,10.5,true,"Vue,CSS"
2,web,3-5年,北京,Birch,100-499人,20,FALSE,React
3,Web,1-3年,北京,Cedar,20-99人,30,false,case decoy
4,web ,1-3年,上海,Dune,20-99人,8,false,space decoy
5,Java,3-5年,上海,Elm,500-999人,20,True,Spring
6,Java,不限,上海,Fir,20-99人,15-25K,1,bad float and bad boolean
7,Java,1-3年,深圳,Gale,20-99人,12.25,,""
8,java,1-3年,深圳,Holt,20-99人,,false,case decoy
9,大数据,5-10年,深圳,Iris,1000人以上,40,true,Spark,extra
10,大数据,3-5年,,Jade,100-499人,20,false,"say \\"hi\\""
11,,不限,北京,Kite,20-99人,5,false,no job name

12,大数据,1-3年,深圳
2,web,3-5年,北京,Birch,100-499人,20,FALSE,React
"""


def test_csv_file_reader_edge_file(spark, tmp_path):
    path = tmp_path / "all.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    df = read_postings_csv(spark, str(path))
    rows = {r.id: r for r in df.collect() if r.id != "2"}
    assert df.count() == 13
    assert rows["1"].demand == "Vue,CSS"
    assert rows["10"].demand == 'say "hi"'
    assert rows["6"].job_salary is None and rows["6"].job_salary_fif is None and rows["6"].demand == "bad float and bad boolean"
    assert rows["7"].job_salary_fif is None and rows["7"].demand is None
    assert rows["12"].job_name == "大数据" and rows["12"].demand is None
    avg = {r.job_name: r.average_job_salary for r in reports.avg_salary(df).collect()}
    assert avg["Java"] == 16.13 and avg["java"] is None and avg["web"] == 16.83
    ids = [r.id for r in reports.job_order_salary(df).orderBy("id").collect()]
    assert ids == list(range(1, 14))


def test_load_summary_brute_force(spark, data_root, odd_lines):
    _, quarantined = reference_parse(odd_lines)
    bad = pd.Series([q[0] for q in quarantined]).value_counts()
    want = []
    for path, g in odd_lines.groupby("file_path"):
        blank = int(((g["line"] == "") & (g["line_no"] != 1)).sum())
        data = int(((g["line"] != "") & (g["line_no"] != 1)).sum())
        source = "demo" if path.rsplit("/", 1)[-1] == "demo.csv" else "all"
        want.append((path, source, len(g), blank, data, int(bad.get(path, 0))))
    got = [tuple(r) for r in landing.run_load_summary(spark, f"{data_root}/odd").collect()]
    assert normalise(got) == normalise(want)


def test_long_quoted_cells(spark):
    cell = 'a,b \\" ' * 20_000
    lines = [("/x/all.csv", i, f'1,web,,,,,1e1f,TRUE,"{cell}"') for i in (1, 2, 3)]
    rows = parse_posting_lines(spark.createDataFrame(lines, "file_path string, line_no long, line string"))
    loaded = load_postings(rows).collect()
    assert len(loaded) == 2 and quarantine(rows).count() == 0
    assert loaded[0].demand == cell.replace('\\"', '"') and loaded[0].job_salary == 10 and loaded[0].job_salary_fif


def test_reports_from_csv_tables(spark, sf001, tmp_path):
    types = [(f.name, f.dataType.simpleString()) for f in POSTING_SCHEMA]
    tidy = [F.regexp_replace(c, r"[\n\r]", " ").alias(c) if t == "string" else F.col(c) for c, t in types]
    for source, name in (("all", "all.csv"), ("demo", "demo.csv")):
        postings = read_postings(spark, sf001, source).select(*tidy)
        postings.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / name))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        assert read_postings_csv(spark, str(tmp_path / "all.csv")).rdd.getNumPartitions() > 1
        got = reports.build_reports_from_csv(
            spark, str(tmp_path / "all.csv"), str(tmp_path / "demo.csv"), "test_csv_tables"
        ).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = {r.table_name: r.row_count for r in reports.run_refresh_all_reports(spark, sf001).collect()}
    assert {r.table_name: r.row_count for r in got} == want
    inputs = {s: read_postings(spark, sf001, s).count() for s in ("all", "demo")}
    assert all(r.input_rows == inputs["demo" if r.table_name == "bigdata" else "all"] for r in got)


def test_save_after_an_interrupted_one(spark, sf001, tmp_path):
    saved = spark.range(3)
    save_table(saved, "interrupted", "test_interrupted")
    folder = spark.table("test_interrupted.interrupted").inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    kept = tmp_path / "kept"
    shutil.copytree(folder, kept)
    spark.sql("DROP TABLE test_interrupted.interrupted")
    shutil.copytree(kept, folder)  # files without a catalog entry
    for n in (5, 4, 0, 2):
        save_table(spark.range(n), "interrupted", "test_interrupted")
        assert spark.table("test_interrupted.interrupted").count() == n
    # One copy beside the files that were there before, however many saves.
    copies = [f for f in os.listdir(os.path.dirname(folder)) if f.startswith("interrupted")]
    assert len(copies) == 2
