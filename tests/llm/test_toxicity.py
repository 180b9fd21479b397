"""Toxicity scores on held-out labels and on odd rows."""

import collections
import math
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from jobsift.llm import toxicity
from jobsift.llm.words import LETTERS, split_words


def test_held_out_labels(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = toxicity.run_toxicity(spark, data_dir).toPandas()
    assert got.score.between(0, 1).all() and (got.predicted == (got.score >= 0.3)).all()
    assert (got.held_out == got.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 4 == 2)).all()
    assert len(got) == len(pd.read_parquet(os.path.join(data_dir, "documents.parquet"), columns=["doc_id"]))
    known = got[got.held_out].merge(pd.read_parquet(os.path.join(data_dir, "labels.parquet")), on="doc_id")
    rank, toxic = known.score.rank(), known.toxic == 1
    auc = (rank[toxic].mean() - (toxic.sum() + 1) / 2) / (~toxic).sum()
    right = (toxic & (known.predicted == 1)).sum()
    f1 = 2 * right / (toxic.sum() + known.predicted.sum())
    print(f"area under the curve {auc:.3f}, F1 {f1:.3f}, precision {right / known.predicted.sum():.3f}")
    assert auc > 0.92 and f1 > 0.7


def test_odd_rows(spark):
    plain = ["the river runs past the old mill", "a letter came on monday", "we walked home"]
    texts = [*[f"{p} {i}" for i in range(40) for p in plain], *[f"you grumblefool {i} go away" for i in range(60)]]
    rows = [(i, t, int(i >= 120)) for i, t in enumerate(texts)] + [(500, None, 0), (501, "", None), (502, "x" * 200_000, None)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in [*rows, *rows[-3:]]] + [(None, "grumblefools!")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in [*rows, *rows[:9]]] + [(None, 1)], "doc_id long, toxic int")
    got = toxicity.score_texts(docs.selectExpr("*", "'x' toxicity", "1 toxic", "2 features"), labels).toPandas()
    assert len(got) == len(rows) + 4 and got.toxicity.between(0, 1).all()
    assert got[got.doc_id.isna()].toxicity.item() > 0.5 > got[got.doc_id == 501].toxicity.max()
    assert toxicity.score_texts(docs.limit(0), labels).count() == 0
    assert toxicity.score_texts(docs, labels.filter("toxic = 0")).agg({"toxicity": "max"}).first()[0] == 0


def plain_evidence(texts, word):
    """Toxic minus ordinary log-likelihood by interpolated Kneser-Ney smoothing."""
    orders, top = toxicity.ORDERS, [collections.Counter(), collections.Counter()]
    for text, toxic in texts:
        for own in {f" {w} " for w in re.findall("[0-9a-z]+", text)}:
            for i in range(1, len(own)):
                top[not toxic][own[max(0, i - orders[-1]) : i + 1]] += 1
    levels = {orders[-1]: top}
    for longer, order in zip(orders[::-1], orders[-2::-1]):
        levels[order] = [collections.Counter(), collections.Counter()]
        for k, held in enumerate(levels[longer]):
            for gram, n in held.items():
                levels[order][k][gram[-order - 1 :]] += n if len(gram) <= order + 1 else 1
        if order <= toxicity.SHARED:
            both = levels[order][0] if longer <= toxicity.SHARED else levels[order][0] + levels[order][1]
            levels[order] = [both, both]

    def chance(k, context, byte):
        p = 1 / 256
        for order in orders:
            own = context[len(context) - min(order, len(context)) :]
            seen = {g[-1]: n for g, n in levels[order][k].items() if g[:-1] == own}
            if seen:
                total = sum(seen.values())
                p = max(seen.get(byte, 0) - 0.75, 0) / total + 0.75 * len(seen) / total * p
        return p

    own = f" {word} "
    return sum(math.log(chance(0, own[:i], own[i]) / chance(1, own[:i], own[i])) for i in range(1, len(own)))


def test_evidence_is_that_of_kneser_ney(spark):
    # Made-up words.
    texts = [("grumble grumblefool fool", 1), ("fool foolish grumbling", 1), ("full moon humble", 0), ("humbling tumble fools full", 0), ("", 0)]
    df = spark.createDataFrame(texts, "text string, toxic int")
    tables = toxicity._tables(toxicity._spelling_counts(df))
    for word in ("fool", "grumble", "humble", "moonfool", "zzz", "a"):
        words = split_words(np.array([0, len(word)]), np.frombuffer(word.encode(), np.uint8), LETTERS)
        assert toxicity._evidence(words, np.array([0]), tables)[0] == pytest.approx(plain_evidence(texts, word), abs=0.02), word
