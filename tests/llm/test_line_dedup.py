"""Line removal against a plain version; filters and counts stay reversible."""

import collections
import hashlib
import os

import numpy as np
import pandas as pd

from jobsift.llm import line_dedup

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts, limit=10):
    texts = [t or "" for t in texts]
    counts = collections.Counter(k for t in texts for k in {key(x) for x in t.split("\n")})
    out = []
    for t in texts:
        lines = t.split("\n")
        kept = [x for x in lines if not key(x) or counts[key(x)] < limit]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_documents(spark, sf01):
    docs = pd.read_parquet(os.path.join(sf01, "documents.parquet"))
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in zip(docs.doc_id, expected(docs.text))]
    assert sorted(map(tuple, line_dedup.run_line_dedup(spark, sf01).collect())) == sorted(want)
    assert sum(w[2] for w in want) > 0


def test_odd_rows(spark):
    texts = [None, "", "\n", "A b \n\n a B", "a b", "a b\r\nÄ", "ä\na  b", " a b", "x" * 200_000 + "\na b\n"] * 2
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n long")
    got = line_dedup.drop_repeated_lines(df.selectExpr("text", "n", "'x' lines_before", "5 key"), min_docs=6)
    assert got.columns == ["text", "n", "key", "lines_before", "lines_dropped"]
    rows = {r.n: (r.lines_before, r.lines_dropped, r.text) for r in got.collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts, 6)
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_filters_in_several_passes(spark, sf01, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 3)
    monkeypatch.setattr(line_dedup, "PASS_BYTES", 100)
    docs = pd.read_parquet(os.path.join(sf01, "documents.parquet"))[:300]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs), min_docs=5).toPandas().set_index("doc_id")
    want = expected(docs.text, 5)
    assert [tuple(got.loc[i, ["lines_before", "lines_dropped", "text"]]) for i in docs.doc_id] == want


def test_counts_after_deleting_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    some = docs.filter("doc_id % 3 = 0")
    counts = line_dedup.update_counts(line_dedup.count_lines(docs), deleted=some)
    rest = line_dedup.count_lines(docs.filter("doc_id % 3 <> 0"))
    assert sorted(counts.collect()) == sorted(rest.collect())
    back = line_dedup.update_counts(counts, added=some)
    assert sorted(back.collect()) == sorted(line_dedup.count_lines(docs).collect())


def test_filters_follow_the_counts(spark):
    rng = np.random.default_rng(3)
    frame = lambda counts: spark.createDataFrame([(int(k) - 2**62, int(n)) for k, n in counts.items()], "key long, n_docs long")
    before = {k: n for k, n in zip(rng.integers(0, 2**63, 3000), rng.integers(1, 20, 3000))}
    after = {k: max(1, n + d) for (k, n), d in zip(before.items(), rng.integers(-9, 9, 3000))}
    after |= {k: 12 for k in rng.integers(0, 2**63, 4000)}  # more than the old filter can hold
    for old, new in ((before, after), (after, before), ({}, before), (before, {1: 1})):
        filters = line_dedup.build_filters(frame(old))
        held = line_dedup._load({r.shard: bytes(r.filter) for r in line_dedup.update_filters(filters, frame(old), frame(new)).collect()})
        keys = np.array([int(k) - 2**62 for k in new], np.int64).view(np.uint64)
        assert line_dedup._reported(keys, held, 1).tolist() == [n >= 10 for n in new.values()]


def test_cuckoo_filter():
    keys = np.random.default_rng(0).integers(1, 2**63, 200_000, dtype=np.uint64)
    held = line_dedup.CuckooFilter.of(keys[:100_000])
    assert held.contains(keys[:100_000]).all() and held.contains(keys[100_000:]).sum() < 3
    held.delete(keys[:500])
    assert held.contains(keys[:500]).sum() < 3 and held.contains(keys[500:100_000]).all()
    assert held.insert(keys[:500]) and held.contains(keys[:100_000]).all()
