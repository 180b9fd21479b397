"""Bottom-k fingerprints of documents.

A text's fingerprint keeps the ``SKETCH_SIZE`` smallest hashes of its distinct
five-word shingles.  Fingerprints merge (the union's fingerprint follows from
the parts' alone) and estimate resemblance, containment and distinct shingle
counts.  A text with fewer shingles than that is represented exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.words import NOT_SPACE, shingles, split_words, text_slices
from jobsift.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
# Hashes are kept to 48 bits: 8 characters each in the text form.
HASH_BITS = 48


def sketch(column: pa.Array) -> list[np.ndarray]:
    """The fingerprint of each text: its smallest distinct shingle hashes, ascending."""
    out: list[np.ndarray] = []
    for _, offsets, data in text_slices(column):
        hashes, first = shingles(split_words(offsets, data, NOT_SPACE), SHINGLE_WORDS)
        hashes >>= np.uint64(64 - HASH_BITS)
        for a, b in zip(first[:-1], first[1:], strict=True):
            out.append(smallest(hashes[a:b]))
    return out


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The ``SKETCH_SIZE`` smallest distinct values, ascending."""
    wanted = 4 * SKETCH_SIZE
    if len(hashes) > 2 * wanted:  # sort only a part, unless repeats fill it
        few = np.unique(np.partition(hashes, wanted)[:wanted])
        if len(few) >= SKETCH_SIZE:
            return few[:SKETCH_SIZE]
    return np.unique(hashes)[:SKETCH_SIZE]


def merge(sketches: Sequence[np.ndarray]) -> np.ndarray:
    """The fingerprint of all the parts' shingles together."""
    return smallest(np.concatenate([np.zeros(0, np.uint64), *sketches]))


def distinct_count(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``SKETCH_SIZE``."""
    if len(a) < SKETCH_SIZE:
        return float(len(a))
    return (SKETCH_SIZE - 1) * 2.0**HASH_BITS / float(a[-1] + np.uint64(1))


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of shingles in common, 0 to 1; 1 for two empty texts."""
    both = np.concatenate([a, b])
    both.sort()
    repeated = both[1:] == both[:-1]
    union = len(both) - int(repeated.sum())
    if union == 0:
        return 1.0
    if union <= SKETCH_SIZE or max(len(a), len(b)) < SKETCH_SIZE:
        return float(repeated.sum()) / union
    # Keep the union's smallest values: index of the k-th distinct one.
    distinct = np.concatenate([[True], ~repeated])
    last = int(np.searchsorted(np.cumsum(distinct), SKETCH_SIZE + 1))
    return float(repeated[: last - 1].sum()) / SKETCH_SIZE


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too, 0 to 1; 1 for an empty a."""
    if not len(a):
        return 1.0
    common = resemblance(a, b) * distinct_count(merge([a, b]))
    return min(1.0, common / distinct_count(a))


def to_text(a: np.ndarray) -> str:
    """Printable form: base64 of the big-endian hashes, 8 characters each."""
    raw = np.ascontiguousarray(a.astype(">u8")).view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BITS // 8 :]
    return base64.b64encode(raw.tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, HASH_BITS // 8)
    full = np.zeros((len(raw), 8), np.uint8)
    full[:, 8 - HASH_BITS // 8 :] = raw
    return full.view(">u8").reshape(-1).astype(np.uint64)


def fingerprint_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``fingerprint`` for every row; NULL counts as the empty text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([to_text(x) for x in sketch(batch.column(1))], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(each, f"id {kind}, fingerprint string").withColumnRenamed("id", id_column)


def merge_fingerprints(prints: DataFrame, key: str) -> DataFrame:
    """One fingerprint per value of ``key`` (NULL is a value of its own).

    Each task first merges what it has read, so a key is shuffled once per
    task however many rows it has.
    """

    def fold(parts: dict, batch: pa.RecordBatch) -> None:
        for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = from_text(text or "")
            parts[k] = merge([parts[k], own]) if k in parts else own

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict = {}
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            fold(parts, batch)
        if kind is not None:
            arrays = [pa.array(list(parts), kind), pa.array([to_text(x) for x in parts.values()], pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "fingerprint"])

    rows = prints.select(F.col(key).alias("key"), "fingerprint")
    schema = f"key {rows.schema['key'].dataType.simpleString()}, fingerprint string"
    local = rows.mapInArrow(each, schema)
    return local.repartition("key").mapInArrow(each, schema).withColumnRenamed("key", key)


# Rows that one block holds at most, about.
BLOCK_ROWS = 50_000


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the next document and an edited text.

    In the edited text the last quarter (rounded down, in code points) is
    replaced by as many code points from the start of the next document, or
    all of it.  Next is by ascending ``doc_id``, after the last comes the
    first; rows with equal ids are ordered by text, NULL ids come last, NULL
    texts are empty.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next`` and ``n_shingles`` (estimated).

    The rows are dealt into blocks of consecutive ids, and each block also
    gets the first document of the block after it, so texts move once.
    """
    spark = docs.sparkSession
    parts = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // BLOCK_ROWS)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = rows.select("doc_id").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.5 / parts)
    splits = [-np.inf, *sorted({0.0, *cuts}), np.inf]
    blocks = Bucketizer(splits=splits, inputCol="__id", outputCol="__block", handleInvalid="keep")

    def in_blocks(df: DataFrame) -> DataFrame:
        return blocks.transform(df.withColumn("__id", F.col("doc_id").cast("double"))).withColumn(
            "__block", F.coalesce(F.col("__block").cast("int"), F.lit(2**31 - 1))
        )

    # One row per block: the block before each, in a circle.
    firsts = in_blocks(rows.select("doc_id")).groupBy("__block").agg(F.min("doc_id").alias("id")).collect()
    firsts.sort(key=lambda r: r["__block"])
    before = [(b["id"], firsts[i - 1]["__block"]) for i, b in enumerate(firsts)]
    lead = spark.createDataFrame(before, f"__first {rows.schema['doc_id'].dataType.simpleString()}, __before int")
    leads = F.broadcast(lead)  # a row per block
    first_rows = rows.join(leads, F.col("doc_id").eqNullSafe(F.col("__first"))).select(
        "doc_id", "text", F.col("__before").alias("__block"), F.lit(1).alias("__next")
    )
    dealt = in_blocks(rows).select("doc_id", "text", "__block", F.lit(0).alias("__next")).unionByName(first_rows)
    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, n_shingles double"
    )
    order = ["__block", "__next", F.col("doc_id").asc_nulls_last(), "text"]
    return dealt.repartition("__block").sortWithinPartitions(*order).mapInArrow(_with_next, schema)


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it in its block; rows marked
    ``__next`` only serve the row before them."""
    held: pa.Table | None = None
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            table = pa.Table.from_batches([batch.slice(at, 1000)])
            if held is not None:
                table = pa.concat_tables([held, table])
            held = table.slice(table.num_rows - 1)
            if table.num_rows > 1:
                yield _compared(table)


def _compared(table: pa.Table) -> pa.RecordBatch:
    """Rows of all but the last; its own comparison follows with later rows."""
    texts = table.column("text").to_pylist()
    own, block = table.column("__next").to_pylist(), table.column("__block").to_pylist()
    at = [i for i in range(len(texts) - 1) if not own[i] and block[i] == block[i + 1]]
    prints = sketch(table.column("text"))
    edited = []
    for i in at:
        text, cut = texts[i], len(texts[i]) // 4
        edited.append(text[: len(text) - cut] + texts[i + 1][:cut])
    edited_prints = sketch(pa.array(edited, pa.large_string()))
    ids = table.column("doc_id").to_pylist()
    arrays = [
        pa.array([ids[i] for i in at], pa.int64()),
        pa.array([len(texts[i]) for i in at], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array([to_text(prints[i]) for i in at], pa.string()),
        pa.array([to_text(p) for p in edited_prints], pa.string()),
        pa.array([resemblance(prints[i], p) for i, p in zip(at, edited_prints, strict=True)], pa.float64()),
        pa.array([resemblance(prints[i], prints[i + 1]) for i in at], pa.float64()),
        pa.array([distinct_count(prints[i]) for i in at], pa.float64()),
    ]
    names = "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next n_shingles".split()
    return pa.RecordBatch.from_arrays(arrays, names)


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and measure how an edit of a quarter shows."""
    return compare_with_edited(read_table(spark, data_dir, "documents"))
