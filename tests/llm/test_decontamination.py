"""Benchmark passages against a plain search for every window."""

import hashlib
import os
import re

import pandas as pd

from jobsift.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(texts, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item) if item is not None else "")
    sizes = {len(w) for w in windows}
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[i : i + n]))) is not None:
                    hit |= {*range(i, i + n)}
                    found |= own
        yield len(w), len(hit), sorted(found)


def test_documents(spark, sf01):
    docs = pd.read_parquet(os.path.join(sf01, "documents.parquet"))
    bench = pd.read_parquet(os.path.join(sf01, "benchmark.parquet"))
    want = [
        (doc, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
        for doc, (n, hit, ids) in zip(docs.doc_id, expected(docs.text, bench.itertuples(index=False)))
    ]
    assert sorted(map(tuple, decontamination.run_decontamination(spark, sf01).collect())) == sorted(want)
    assert sum(w[-1] for w in want) > 0


def test_odd_rows(spark):
    long = " ".join(f"w{i % 37}" for i in range(30))
    items = [(1, long), (1, long), (2, "Two, WORDS"), (None, "é"), (4, None), (5, "..."), (6, "a a a a"), (7, "one two three")]
    texts = [
        None, "", "two words", "x two\nwords two words é", "a a a a a a b a a a", long, f"{long} {long.upper()}",
        long[3:-3], "one, two THREE", "one two", "é" * 50_000, "two words " * 20_000, long,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 n_words", "2 hits")
    bench = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "'x' window", "3 shingle")
    got = sorted(map(tuple, decontamination.find_benchmark_passages(docs, bench).collect()))
    assert got == [(i, n, hit, ids, hit > 0) for i, (n, hit, ids) in enumerate(expected(texts, items))]
    assert decontamination.find_benchmark_passages(docs.limit(0), bench).count() == 0
    assert not decontamination.find_benchmark_passages(docs, bench.limit(0)).filter("contaminated").count()
