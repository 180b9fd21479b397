"""The similarity join against all pairs compared on exact shingle sets."""

import os

import numpy as np
import pandas as pd
import pytest

from jobsift.llm import shingle_sets, similarity_join
from tests.llm.test_near_dedup import expected


def test_documents(spark, sf01):
    docs = pd.read_parquet(os.path.join(sf01, "documents.parquet"))
    want = [w[:3] for w in expected(docs, 5)]
    assert sorted(map(tuple, similarity_join.run_similarity_join(spark, sf01).collect())) == want
    assert sum(w[0] != w[2] for w in want) > 20


@pytest.mark.parametrize("boundary", [0, 12, 100])
def test_any_boundary_gives_the_same_links(spark, monkeypatch, boundary):
    rng = np.random.default_rng(boundary)
    monkeypatch.setattr(similarity_join, "choose_boundary", lambda *_: boundary)
    texts = []
    for size in (1, 2, 4, 5, 6, 8, 9, 10, 11, 14, 15, 20, 40, 130):
        for _ in range(4):
            base = [f"w{v}" for v in rng.integers(0, 10**6, size)]
            for _ in range(5):
                words = list(base)
                for _ in range(rng.integers(0, 3)):
                    words.insert(int(rng.choice([0, len(words)])), f"n{rng.integers(0, 10**6)}")
                texts.append(" ".join(words))
    docs = pd.DataFrame({"doc_id": rng.permutation(len(texts)), "text": texts})
    for size, percent in ((1, 80), (5, 80)):
        got = similarity_join.join_similar(spark.createDataFrame(docs), size, percent)
        assert sorted(map(tuple, got.collect())) == [w[:3] for w in expected(docs, size)]


def test_boundary_weighs_pairs_against_lists():
    sets = np.zeros(101)
    sets[1:] = 10
    short, long = (similarity_join.choose_boundary(sets, sets * n, 80) for n in (0, 500))
    assert 0 <= short < 20 < long


def test_filter_grows_with_its_values(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "FILTER_BITS", 1 << 10)
    values = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 40_000)
    held = shingle_sets.BitFilter(spark.createDataFrame(pd.DataFrame({"v": values[:20_000]})))
    assert held.may_hold(values[:20_000]).all()
    assert held.may_hold(values[20_000:]).mean() < 0.15


def test_odd_rows(spark):
    texts = [None, "", " \n", "a", "A", "a b c d e", "a  b\nc d E", "word " * 30_000, "word word word word word"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 node", "2 rarest")
    got = sorted(map(tuple, similarity_join.join_similar(df).collect()))
    assert got == [w[:3] for w in expected(pd.DataFrame({"doc_id": range(len(texts)), "text": texts}), 5)]
    assert similarity_join.join_similar(df.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "p q r"), (1, "p q r"), (None, "p q r"), (None, "z")], "doc_id long, text string")
    got = sorted(map(tuple, similarity_join.join_similar(repeated).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (None, 1, 1), (None, 1, None)]
