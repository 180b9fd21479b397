"""Encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random

import pandas as pd
import pytest
import sentencepiece

from jobsift.llm import sentencepiece_bpe as bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def model():
    with open(PATH, "rb") as file:
        return bpe.PieceModel(file.read())


def check(model, library, texts):
    ids, starts = model.encode(texts)
    for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
        own = ids[a:b].tolist()
        assert own == library.encode(text), repr(text[:100])
        assert model.decode(own) == library.decode(own), repr(text[:100])


def test_odd_texts(model, library):
    texts = ["", " ", "  ", "a", " a", "a ", "\n", "\t\x00x", "<s>", "<0x0A>", "</s><unk>", "▁", "a▁b", "🙂é　ﬁ"]
    texts += [" " * n for n in range(100)] + [" " * n + "word" for n in range(100)]
    texts += ["a" * 1001, "ab" * 3000, "=" * 5000, "hahaha" * 700, "日本語の長い文章" * 500, " " * 100_000, "x  y   z" * 9]
    check(model, library, texts)


def test_random_texts(model, library):
    rng = random.Random(5)
    alphabets = ["ab ", "the inga", " ▁a", "éèß ñ", "0123456789abcdef", "".join(map(chr, range(1, 0x250))), "日本語のテ🙂 "]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(400))) for _ in range(4000)]
    texts += ["".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(50))]
    check(model, library, texts)


def test_decoding_of_any_ids(model, library):
    rng = random.Random(6)
    for _ in range(300):
        ids = [rng.randrange(3, 259 if rng.random() < 0.5 else 32000) for _ in range(rng.randrange(12))]
        assert model.decode(ids) == library.decode(ids)


def test_documents(spark, sf01, library):
    docs = pd.read_parquet(os.path.join(sf01, "documents.parquet"))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = []
    for doc, text in zip(docs.doc_id, docs.text):
        ids = library.encode(text)
        want.append((doc, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert sorted(map(tuple, bpe.run_tokenization(spark, sf01).collect())) == sorted(want)


def test_columns_round_trip(spark):
    rows = [(1, None), (1, ""), (2, " a  b\n"), (3, "é" * 70_000), (3, "é" * 70_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' token_ids", "7 ids")
    coded = bpe.encode_texts(docs)
    assert coded.columns == ["doc_id", "text", "ids", "token_ids"]
    got = sorted((r.doc_id, r.text) for r in bpe.decode_ids(coded).collect())
    assert got == sorted((i, t or "") for i, t in rows)
    assert bpe.round_trip_digests(docs.limit(0)).count() == 0
