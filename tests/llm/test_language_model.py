"""Scores against a plain unigram model and a plain partial-matching model."""

import collections
import dataclasses
import math
import os
import re
import zlib

import numpy as np
import pandas as pd

from jobsift.llm import language_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def base_scores(train, texts):
    counts = collections.Counter(w for t in train for w in [*words(t), None])
    n, v = sum(counts.values()), len(counts)
    for t in texts:
        own = [*words(t), None]
        yield len(own), sum(w in counts for w in own), sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own)


def plain_scores(train, texts, order=language_model.ORDER):
    """Escape by method D with exclusion, straight from the counts of a trie of bytes."""
    streams = lambda ts: [b"\n" * order + "".join(w + " " for w in words(t)).encode() + b"\n" for t in ts]
    trie = collections.defaultdict(collections.Counter)
    for s in streams(train):
        for i in range(order, len(s)):
            for k in range(order + 1):
                trie[s[i - k : i]][s[i]] += 1

    def chances(context):
        shorter = chances(context[1:]) if context else [1 / 256] * 256
        seen = trie.get(context)
        if not seen:
            return shorter
        n, left = sum(seen.values()), sum(p for b, p in enumerate(shorter) if b not in seen)
        return [(seen[b] - 0.5) / n if b in seen else 0.5 * len(seen) / n * p / left for b, p in enumerate(shorter)]

    for s in streams(texts):
        score = 0
        for i in range(order, len(s)):
            p = chances(s[i - order : i])
            assert abs(sum(p) - 1) < 1e-9
            score += math.log10(p[s[i]])
        yield score


def test_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    docs = pd.read_parquet(os.path.join(data_dir, "documents.parquet")).set_index("doc_id")
    got = language_model.run_language_model(spark, data_dir).toPandas().set_index("doc_id").loc[docs.index]
    held_out = docs.index.map(lambda i: zlib.crc32(str(i).encode()) % 7 == 2)
    assert (got.held_out == held_out).all()
    want = pd.DataFrame(base_scores(docs.text[~held_out], docs.text), index=docs.index)
    assert (got.n_tokens == want[0]).all() and (got.n_known == want[1]).all()
    assert np.allclose(got.base_score, want[2], rtol=1e-9)
    assert (got.train_tokens == want[0][~held_out].sum()).all()
    unseen = got[got.held_out]
    assert unseen.score.sum() > unseen.base_score.sum()
    seen = got[~got.held_out]
    assert seen.score.sum() / seen.n_tokens.sum() > unseen.score.sum() / unseen.n_tokens.sum()


def test_odd_rows(spark, monkeypatch):
    texts = [None, "", " \n ", "A b a", "a", "É é a  b\t", "abracadabra bra", "x" * 5000, "x y " * 999, "a b a", "ünß ~|{}"]
    train = [*texts[:9], "the quick brown fox jumps over the lazy dog " * 3, "0123456789 " * 4]
    frame = lambda ts: spark.createDataFrame(list(enumerate(ts)), "doc_id long, text string").selectExpr("*", "1 row", "2 key")
    got = language_model.score_texts(frame(texts), language_model.train(frame(train))).toPandas().sort_values("doc_id")
    want = list(base_scores(train, texts))
    assert list(zip(got.n_tokens, got.n_known)) == [w[:2] for w in want]
    assert np.allclose(got.base_score, [w[2] for w in want])
    for text, score, plain in zip(texts, got.score, plain_scores(train, texts)):
        assert abs(score - plain) < 1e-5 - plain * 1e-6, (text, score, plain)
    # With few words and grams at hand the joined counts and contexts give the same scores.
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 3)
    model = language_model.train(frame(train))
    none = [np.zeros_like(held) for held in model.slots.value]
    model = dataclasses.replace(model, slots=spark.sparkContext.broadcast(none))
    few = language_model.score_texts(frame(texts), model).toPandas().sort_values("doc_id")
    assert np.allclose(few.base_score, got.base_score) and list(few.n_known) == list(got.n_known)
    assert np.allclose(few.score, got.score, rtol=1e-5)
    empty = frame(texts).limit(0)
    assert language_model.score_texts(empty, language_model.train(empty)).count() == 0
    assert language_model.score_texts(frame(texts), language_model.train(empty)).count() == len(texts)
