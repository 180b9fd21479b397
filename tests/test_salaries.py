"""Implausible salaries and pay texts against plain Python versions."""

import math
import re
import unicodedata
from collections import defaultdict
from statistics import median

from jobsift.functions.columns import normalise_text
from jobsift.plans import salaries
from jobsift.schema import POSTING_COLUMNS, POSTING_SCHEMA
from jobsift.sources.csv import load_postings, parse_posting_lines
from jobsift.sources.tables import read_lines, read_postings
from tests.conftest import normalise


def expected_implausible(rows):
    paid, out = defaultdict(list), []
    for r in rows:
        if r.job_salary is not None and 0 < r.job_salary < math.inf:
            paid[normalise_text(r.job_name)].append(r.job_salary)
    typical = {job: median(values) for job, values in paid.items()}
    for r in rows:
        usual, pay = typical.get(normalise_text(r.job_name)), r.job_salary
        if pay is None or math.isnan(pay) or pay == 0:
            continue

        def fits(value, usual=usual):
            return usual is not None and 0 < value <= 10 * usual and 10 * value >= usual

        if not fits(pay):
            likely = pay / 1000 if fits(pay / 1000) else None
            out.append((r.id, r.job_name, r.company_name, r.company_local, pay, usual, likely))
    return out


def test_implausible_salaries(spark, data_root):
    folder = f"{data_root}/odd"
    want = expected_implausible(read_postings(spark, folder).collect())
    got = salaries.run_implausible_salaries(spark, folder).collect()
    assert want and normalise(map(tuple, got)) == normalise(want)


def test_odd_salaries(spark):
    pay = [10.0, 10.0, 12000.0, 100.0, 101.0, 1.0, 0.9, -3.0, math.inf, -math.inf, math.nan, 0.0, None]
    jobs = [("Java", p) for p in pay] + [(None, -1.0), (None, None)]
    rows = [(str(i), job, None, None, None, None, p, None, None) for i, (job, p) in enumerate(jobs)]
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    got = salaries.implausible_salaries(df).collect()
    assert {r.id: r.likely_salary for r in got} == {"2": 12.0, "4": None, "6": None, "7": None, "8": None, "9": None, "13": None}
    assert salaries.implausible_salaries(df.limit(0)).count() == 0


def read_pay(text):
    text = re.sub(r"\s", "", unicodedata.normalize("NFKC", text).lower())
    found = re.fullmatch(r"([0-9.]+)([k千万]?)(-([0-9.]+)([k千万]?))?(·([0-9]+)薪)?", text)
    if not found:
        return None, None, None
    low, unit, _, high, other, _, months = found.groups()
    times = {"k": 1, "千": 1, "万": 10, "": 1}
    ends = [float(low) * times[unit or other or ""]]
    ends.append(float(high) * times[other or unit] if high else ends[0])
    return min(ends), max(ends), int(months) if months else None


def test_pay_texts_of_landed_lines(spark, data_root):
    parsed = parse_posting_lines(read_lines(spark, f"{data_root}/odd"))
    got = salaries.landed_pay_texts(parsed).collect()
    assert got and any(r.pay_min for r in got)
    for r in got:
        assert (r.pay_min, r.pay_max, r.months) == read_pay(r.pay_text)
    empty = load_postings(parsed).where("job_salary IS NULL").count()
    no_text = parsed.where("kind = 'data' AND job_salary IS NULL AND salary_text IS NULL").count()
    assert len(got) == empty - no_text


def test_pay_text_forms(spark):
    want = {
        "15-25K": (15, 25, None),
        " １０ - 15k·13薪": (10, 15, 13),
        "1.5万": (15, 15, None),
        "2-1万": (10, 20, None),
        "8千-1万": (8, 10, None),
        "20·14薪": (20, 20, 14),
        "面议": (None, None, None),
        "15-": (None, None, None),
        " ": (None, None, None),
    }
    lines = [("/a.csv", i + 2, ",".join(["x"] * 6 + [f'"{text}"', "true", "d"])) for i, text in enumerate(want)]
    lines += [("/a.csv", 1, ",".join(POSTING_COLUMNS)), ("/a.csv", 90, "x,x,x,x,x,x,12,true,d"), ("/a.csv", 91, "x,x"), ("/a.csv", 92, "")]
    parsed = parse_posting_lines(spark.createDataFrame(lines, "file_path string, line_no long, line string"))
    got = salaries.landed_pay_texts(parsed).collect()
    assert {r.pay_text: (r.pay_min, r.pay_max, r.months) for r in got} == want
