"""The stages hand on documents and drop what they should."""

import os

import corpus_pipeline


def test_all_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes, name
        assert 0.5 * left < after.count() <= left, name
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.columns == ["doc_id", "token_ids", "n_tokens"]
    assert 0.4 * left < tokens.count() < left


def test_report_adds_up(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    report = corpus_pipeline.run_report(spark, sf001).toPandas()
    totals = report.groupby("position")[["documents", "documents_dropped", "characters", "characters_dropped"]].sum()
    assert totals.documents[1] == docs.count() and totals.characters[1] == docs.selectExpr("sum(length(text))").first()[0]
    for unit in ("documents", "characters"):  # each stage gets what the one before it left
        left = totals[unit] - totals[f"{unit}_dropped"]
        assert list(left[:-1]) == list(totals[unit][1:])
    assert (report.documents_dropped >= 0).all() and totals.documents_dropped.sum() > 0


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0, name


def test_copies_keep_a_survivor(spark):
    # Made-up texts: copies, near copies, and independent texts with a common last line.
    line = lambda name, i: " ".join(f"{name}{i}w{k}" for k in range(12))
    copied = "\n".join(line("copy", i) for i in range(8))
    near = ["\n".join([*(line("near", i) for i in range(20)), f"version {v}"]) for v in range(12)]
    apart = [f"{line('own', i)}\n{line('also', i)}\nAll rights reserved" for i in range(12)]
    texts = [copied] * 15 + near + apart
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    short = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert [r.text for r in short.orderBy("doc_id").collect()] == [
        *texts[:27], *(t.removesuffix("\nAll rights reserved") for t in apart)
    ]
    left = corpus_pipeline.drop_near_duplicates(spark, short, "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 15, *range(27, 39)]


def test_rows_with_repeated_and_missing_ids(spark, sf001):
    # Made-up texts.
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    passage = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).filter("length(text) > 200").first().text
    rows = [(1, text("a"))] * 3 + [(2, text("b")), (3, text("b")), (3, text("c")), (None, text("c")), (None, text("d")), (None, None)]
    rows += [(None, f"{text('e')} {passage}"), (7, text("f")), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' toxicity", "1 lines_dropped", "2 kept")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    assert sorted(r.text or "" for r in left.collect()) == sorted([*{t for _, t in rows if t}, "", ""])
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, sf001)
    assert clean.count() == len(rows) - 1
    for name, stage in corpus_pipeline.STAGES[:2]:
        after = stage(spark, docs, sf001)
        assert after.dtypes == docs.dtypes and after.count() == len(rows), name
        assert {(r.toxicity, r.lines_dropped, r.kept) for r in after.collect()} == {("x", 1, 2)}
