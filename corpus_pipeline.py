"""Clean a corpus of documents and turn it into tokens, stage by stage.

Every stage is a function of ``(spark, docs, data_dir)`` that returns a
DataFrame; all but the last return documents with the columns they got.
``run`` stores each stage's result before the next one reads it, so a lost
executor costs at most one stage, and the last stage's result is returned.
Rows are told apart by their id and text, so repeated and missing ids are fine.
``data_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import decontamination, line_dedup, near_dedup, sentencepiece_bpe, toxicity
from jobsift.session import materialize
from jobsift.sources.tables import read_table


# Whole documents go to Python; fewer at a time keep its memory low.
BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _set_aside(docs: DataFrame, names: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with other names for those of the columns ``names`` it has, and the
    way back."""
    taken = {n: f"__{i}_{n}" for i, n in enumerate(names) if n in docs.columns}
    return docs.withColumnsRenamed(taken), {new: old for old, new in taken.items()}


def _digest(column: str) -> Column:
    return F.unhex(F.md5(F.col(column).cast("binary")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic.  A quarter of the labels stays unused,
    for judging the scores."""
    _small_batches(spark)
    labels = read_table(spark, data_dir, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    apart, back = _set_aside(docs, ["toxicity"])
    scored = toxicity.score_texts(apart, labels)
    return scored.filter(F.col("toxicity") < toxicity.THRESHOLD).drop("toxicity").withColumnsRenamed(back).select(docs.columns)


def count_independent_lines(docs: DataFrame) -> DataFrame:
    """In how many groups of near-duplicates each line key occurs: ``key, n_docs``.

    One text speaks for its group, so copies don't make their own lines look
    shared.  Lines that only other members have are listed with 0.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    kept = near_dedup.group_near_duplicates(texts).filter("kept").select("doc_id", F.lit(1).alias("n")).distinct()
    lines = line_dedup.line_keys(texts).dropDuplicates(["doc_id"]).join(kept, "doc_id", "left")
    counts = lines.select(F.explode("keys").alias("key"), F.coalesce("n", F.lit(0)).alias("n"))
    return counts.groupBy("key").agg(F.sum("n").alias("n_docs"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many independent documents share, and documents of which
    nothing is left."""
    _small_batches(spark)
    counts = materialize(count_independent_lines(docs), "independent-line-counts")
    apart, back = _set_aside(docs, ["lines_before", "lines_dropped"])
    short = line_dedup.drop_repeated_lines(apart, counts=counts)
    emptied = (F.col("lines_dropped") > 0) & (F.trim("text") == "")
    short = short.filter(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        short = short.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return short.drop("lines_before", "lines_dropped").withColumnsRenamed(back).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that of the least id."""
    _small_batches(spark)
    row = F.struct(F.col("doc_id").alias("id"), _digest("text").alias("text"))
    groups = near_dedup.group_near_duplicates(docs.select(row.alias("doc_id"), "text"))
    # Rows with the same id and text are kept or dropped together, so one has to be picked.
    rows = materialize(groups.groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")), "near-duplicates")
    rows = rows.select(F.col("doc_id.id").alias("__id"), F.col("doc_id.text").alias("__digest"), "kept", "n")
    dropped, repeated = (rows.filter(f).select("__id", "__digest") for f in ("NOT kept OR n > 1", "kept AND n > 1"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & _digest("text").eqNullSafe(F.col("__digest"))
    single = docs.join(dropped, same, "left_anti")
    picked = docs.join(repeated, same).dropDuplicates(["__id", "__digest"])
    return single.unionByName(picked.select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    _small_batches(spark)
    texts = docs.select(_digest("text").alias("doc_id"), "text")
    found = decontamination.find_benchmark_passages(texts, read_table(spark, data_dir, "benchmark")).filter("contaminated")
    found = found.select(F.col("doc_id").alias("__digest")).distinct()
    return docs.join(found, _digest("text") == F.col("__digest"), "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, the token ids of the text, and their number."""
    _small_batches(spark)
    coded = sentencepiece_bpe.encode_texts(docs.select("doc_id", "text"))
    return coded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


def count_dropped(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per source and language: documents and characters, and how many of them are
    missing in ``after``.  Texts that a stage shortened count by what they lost."""
    def sizes(docs: DataFrame, sign: int) -> DataFrame:
        chars = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
        counts = docs.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("n"), F.sum(chars).alias("chars"))
        return counts.withColumn("sign", F.lit(sign))

    had = F.col("sign") == 1
    return sizes(before, 1).unionByName(sizes(after, -1)).groupBy("source", "lang").agg(
        F.sum(F.when(had, F.col("n"))).alias("documents"),
        F.sum(F.col("n") * F.col("sign")).alias("documents_dropped"),
        F.sum(F.when(had, F.col("chars"))).alias("characters"),
        F.sum(F.col("chars") * F.col("sign")).alias("characters_dropped"),
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning stage drops per source and language, to review a run.

    ``documents`` and ``characters`` are those that the stage got; ``position`` is
    its place in the pipeline.  Tokenization drops nothing and isn't listed.
    """
    steps = [("documents", read_table(spark, data_dir, "documents"))]
    for name, stage in STAGES[:-1]:
        steps.append((name, materialize(stage(spark, steps[-1][1], data_dir), f"corpus-{name.replace(' ', '-')}")))
    parts = [
        count_dropped(before, after).select(F.lit(i).alias("position"), F.lit(name).alias("stage"), "*")
        for i, ((_, before), (name, after)) in enumerate(pairwise(steps), 1)
    ]
    return reduce(DataFrame.unionByName, parts)
