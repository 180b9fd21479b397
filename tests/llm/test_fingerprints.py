"""Fingerprints against exact shingle sets, and the next-document order."""

import hashlib
import os

import numpy as np
import pandas as pd
import pyarrow as pa

from jobsift.llm import fingerprints as fp


def shingle_set(text):
    words = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in text.lower()).split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def check(df, docs):
    docs = docs.assign(text=docs.text.fillna("")).sort_values(["doc_id", "text"], ignore_index=True)
    got = df.toPandas()
    rows = []
    for i, text in enumerate(docs.text):
        after, cut = docs.text[(i + 1) % len(docs)], len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        rows.append((docs.doc_id[i], len(text), hashlib.sha256(edited.encode()).hexdigest(), text, edited, after))
    want = pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "text", "edited", "after"])
    key = ["doc_id", "n_chars", "edited_sha256"]
    both = got.merge(want.drop_duplicates(key), on=key)
    assert len(got) == len(docs) == len(both)
    return both


def test_documents(spark, sf01):
    both = check(fp.run_fingerprints(spark, sf01), pd.read_parquet(os.path.join(sf01, "documents.parquet")))
    assert both.groupby("text").fingerprint.nunique().max() == 1
    for near, other in (("near_edited", "edited"), ("near_next", "after")):
        exact = []
        for a, b in zip(both.text, both[other], strict=True):
            a, b = shingle_set(a), shingle_set(b)
            exact.append(len(a & b) / len(a | b) if a | b else 1.0)
        error = both[near] - np.array(exact)
        assert error.abs().max() < 0.25 and abs(error.mean()) < 0.01 and error.std() < 0.05
    counts = np.array([len(shingle_set(t)) for t in both.text])
    ratio = both.n_shingles[counts > 0] / counts[counts > 0]
    assert abs(ratio - 1).mean() < 0.08


def test_odd_rows(spark):
    rows = [(3, "c d"), (3, "c d"), (1, None), (7, ""), (2, "É\u2028 x" * 3), (9, "word " * 40000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 id", "2 fingerprint", "3 __next")
    check(fp.compare_with_edited(df), pd.DataFrame(rows, columns=["doc_id", "text"]))
    assert fp.compare_with_edited(df.limit(1)).count() == 1
    assert fp.compare_with_edited(df.limit(0)).count() == 0
    assert fp.compare_with_edited(spark.createDataFrame([(None, "a"), (None, None)], "doc_id long, text string")).count() == 2
    mixed = spark.createDataFrame([(None, "a b"), (2, "c"), (None, "d"), (1, "e")], "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.n_chars) for r in fp.compare_with_edited(mixed).collect())
    assert got == [(1, 1), (2, 1), (9, 1), (9, 3)]


def test_merged_parts_equal_the_whole(spark):
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 2**48, n, dtype=np.uint64) for n in (500, 3, 0, 900)]
    whole = fp.smallest(np.concatenate(parts))
    assert (fp.merge([fp.smallest(p) for p in parts]) == whole).all()
    assert (fp.from_text(fp.to_text(whole)) == whole).all()
    rows = [("a" if i % 3 else None, fp.to_text(fp.smallest(p))) for i, p in enumerate(parts)]
    merged = dict(fp.merge_fingerprints(spark.createDataFrame(rows, "key string, fingerprint string"), "key").collect())
    assert merged["a"] == fp.to_text(fp.merge(parts[1:3])) and merged[None] == fp.to_text(fp.merge([parts[0], parts[3]]))


def test_containment():
    long = " ".join(f"w{i}" for i in range(3000))
    half = " ".join(f"w{i}" for i in range(1500))
    a, b = fp.sketch(pa.array([half, long]))
    assert fp.containment(a, b) > 0.8 and 0.3 < fp.containment(b, a) < 0.7
