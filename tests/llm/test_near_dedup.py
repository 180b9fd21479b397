"""Near-duplicate groups against all pairs compared on exact shingle sets."""

import collections
import os
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from jobsift.llm import near_dedup, shingle_sets, similarity_join


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(docs, size):
    """(id, set size, least id reachable) from every pair that shares a shingle."""
    sets = [shingle_set(t, size) for t in docs.text]
    where, parent = collections.defaultdict(list), list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        common = collections.Counter(j for s in own for j in where[s])
        for j, n in common.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                parent[root(i)] = root(j)
        for s in own:
            where[s].append(i)
    least = {}
    for i, doc in enumerate(docs.doc_id):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(sets[i]), least[root(i)], doc == least[root(i)]) for i, doc in enumerate(docs.doc_id))


def test_documents(spark, sf01):
    docs = pd.read_parquet(os.path.join(sf01, "documents.parquet"))
    want = expected(docs, 4)
    assert sorted(map(tuple, near_dedup.run_near_dedup(spark, sf01).collect())) == want
    assert sum(not w[3] for w in want) > 20


def edited(rng, words, share):
    return " ".join(f"e{rng.random()}" if rng.random() < share else w for w in words)


def test_large_group_with_links_around_the_limit(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "BLOCK_SHINGLES", 6000)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = [edited(rng, base, rng.random() * 0.08) for _ in range(250)] + [" ".join(base)] * 100
    texts += [edited(rng, [f"v{i}" for i in range(n)], 0.02) for n in (6, 9, 14, 30) for _ in range(25)]
    docs = pd.DataFrame({"doc_id": rng.sample(range(10**6), len(texts)), "text": texts})
    df, want = spark.createDataFrame(docs), expected(docs, 5)
    assert sorted(map(tuple, near_dedup.group_near_duplicates(df).collect())) == want
    assert sorted(map(tuple, similarity_join.join_similar(df).collect())) == [w[:3] for w in want]


def test_pages_of_one_template_are_not_compared(spark, monkeypatch):
    """Pages that share a template but are no near-duplicates stay out of the exact comparison."""
    rng = random.Random(4)
    template = [f"t{i}" for i in range(120)]
    pages = [" ".join(template[:60] + [f"p{rng.random()}" for _ in range(30)] + template[60:]) for _ in range(400)]
    pages += [pages[0] + " more words", pages[1] + " more"]
    docs, compared = pd.DataFrame({"doc_id": range(len(pages)), "text": pages}), []
    deal = shingle_sets.deal_open

    def counted(sets, percent):
        dealt = deal(sets, percent)
        compared.append((sets.count(), dealt.count()))
        return dealt

    monkeypatch.setattr(shingle_sets, "deal_open", counted)
    got = near_dedup.group_near_duplicates(spark.createDataFrame(docs))
    assert sorted(map(tuple, got.collect())) == expected(docs, 5)
    [(left, dealt)] = compared
    assert left > 300 and dealt < 10


def test_common_passage_does_not_make_one_family(spark, monkeypatch):
    """Groups of near copies that only share a passage are compared apart, and a
    large group is spread over tasks."""
    monkeypatch.setattr(shingle_sets, "BLOCK_SHINGLES", 3000)
    rng = random.Random(5)
    passage = [f"t{i}" for i in range(12)]
    texts = []
    for group in range(120):
        base = [f"g{group}w{i}" for i in range(150)]
        texts += [" ".join(edited(rng, base, 0.05).split() + passage) for _ in range(4)]
    base = [f"v{i}" for i in range(150)]
    texts += [edited(rng, base, 0.05) for _ in range(150)]
    docs, families, tasks = pd.DataFrame({"doc_id": range(len(texts)), "text": texts}), [], []
    deal = shingle_sets.deal_open

    def counted(sets, percent):
        dealt = deal(sets, percent)
        families.append(dealt.toPandas().groupby("family").node.nunique())
        key = ["family", "one", "two"]
        grouped = dealt.groupBy(*key).applyInPandas(lambda rows: rows[key][:1], "family bigint, one int, two int")
        tasks.append(grouped.withColumn("task", F.spark_partition_id()).toPandas().groupby("family").task.nunique())
        return dealt

    monkeypatch.setattr(shingle_sets, "deal_open", counted)
    # Frequencies tell as little as those of very many texts.
    monkeypatch.setattr(shingle_sets, "collect_cells", lambda _: np.zeros(shingle_sets.CELLS, np.int64))
    with_all_tasks = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(with_all_tasks, "false")
    try:
        got = near_dedup.group_near_duplicates(spark.createDataFrame(docs))
        assert sorted(map(tuple, got.collect())) == expected(docs, 5)
    finally:
        spark.conf.unset(with_all_tasks)
    assert sorted(families[0])[-2] <= 4 < families[0].max() <= 150
    assert tasks[0].max() > 1


def test_odd_rows(spark):
    texts = [None, "", " \n", "a", "A", "a b", "a b c d e", "a  b\nc d E", "x" * 200_000, "é b c", "a b c d e f"]
    texts += ["word " * 30_000, "word word word word word"]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 node", "2 component")
    assert sorted(map(tuple, near_dedup.group_near_duplicates(df).collect())) == expected(docs, 5)
    assert near_dedup.group_near_duplicates(df.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "p q r"), (1, "p q r"), (None, "p q r"), (None, "z"), (2, "p q r")], "doc_id long, text string")
    got = sorted(map(tuple, near_dedup.group_near_duplicates(repeated).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, 1, False), (None, 1, None, True)]


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(1000), 300)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = dict(shingle_sets.connected_components(edges).collect())
    assert got == {n: min(order) for n in order if n != min(order)}
