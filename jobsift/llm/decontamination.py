"""Find benchmark passages in documents by a prefix-filtered join.

A benchmark item's windows are its runs of ``WINDOW_WORDS`` words (an item
with fewer words is one window).  A window occurs in a document only if all of
its short shingles do, so it is enough to look for one of them: its rarest in
the documents, the one-element prefix that exact containment needs.  Document
positions of those shingles are joined with the windows, bounded by the
shingle's place in the window and the document's length, and each pair is
verified word by word.

Only positions that pass a bitmap of the wanted shingles are shuffled.  The
bitmap has a fixed size; a larger benchmark makes it less selective, never
wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.words import LETTERS, Words, gram_hashes, split_words, text_slices
from jobsift.session import materialize
from jobsift.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# 2**27 bits: 16 MB.
BITMAP_BITS = 27


def _grams(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, positions, hashes) of the runs of 1 to ``SHINGLE_WORDS`` words."""
    left = np.repeat(words.first[1:], words.counts()) - np.arange(len(words.hash))
    for size in range(1, SHINGLE_WORDS + 1):
        at = np.flatnonzero(left >= size)
        yield size, at, gram_hashes(words.hash, size)[at]


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, window`` (word hashes) ``, shingles``; one row per window of an item.

    A window's shingles have ``SHINGLE_WORDS`` words, or all words of a
    shorter window.  Items without words have no windows.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            ids, windows, shingles = [], [], []
            for row, offsets, data in text_slices(batch.column(1)):
                words = split_words(offsets, data, LETTERS)
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    for start in range(a, max(a, b - WINDOW_WORDS) + (b > a)):
                        window = words.hash[start : min(b, start + WINDOW_WORDS)]
                        size = min(SHINGLE_WORDS, len(window))
                        ids.append(items[row + i])
                        windows.append(window.view(np.int64).tolist())
                        shingles.append(gram_hashes(window, size)[: len(window) - size + 1].view(np.int64).tolist())
            kind = pa.list_(pa.int64())
            arrays = [pa.array(ids, pa.string()), pa.array(windows, kind), pa.array(shingles, kind)]
            yield pa.RecordBatch.from_arrays(arrays, ["item_id", "window", "shingles"])

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return rows.mapInArrow(each, "item_id string, window array<bigint>, shingles array<bigint>")


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """Bitmap of the slots of all ``shingle`` values: 2**BITMAP_BITS bits.  Only words
    with a bit set are collected, so a small benchmark takes little of the driver's memory."""
    slot = F.shiftrightunsigned("shingle", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(F.lit(63)).cast("int"))
    rows = shingles.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (BITMAP_BITS - 6), "<i8")
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint8)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def _shingle_counts(docs: DataFrame, bitmap) -> DataFrame:
    """How often the shingles marked in ``bitmap`` occur in all documents."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = bitmap.value
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, offsets, data in text_slices(batch.column(0)):
                for _, _, hashes in _grams(split_words(offsets, data, LETTERS)):
                    found.append(hashes[_marked(wanted, hashes)])
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    return docs.select("text").mapInArrow(each, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def _marked_positions(docs: DataFrame, bitmap) -> DataFrame:
    """Per document row: its word count and the positions of marked shingles,
    each with the words around it that a window could cover."""
    before, after = WINDOW_WORDS - 1, WINDOW_WORDS

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = bitmap.value
        for batch in batches:
            counts, found = [np.zeros(0, np.int64)], []
            for row, offsets, data in text_slices(batch.column(1)):
                words = split_words(offsets, data, LETTERS)
                counts.append(words.counts())
                for _, at, hashes in _grams(words):
                    hit = _marked(wanted, hashes)
                    at, hashes = at[hit], hashes[hit]
                    texts = np.searchsorted(words.first, at, "right") - 1
                    for text, i, h in zip(texts.tolist(), at.tolist(), hashes.view(np.int64).tolist(), strict=True):
                        first, last = int(words.first[text]), int(words.first[text + 1])
                        low = max(first, i - before)
                        around = words.hash[low : min(last, i + after)].view(np.int64)
                        found.append((row + text, h, i - first, i - low, around.tolist()))
            found.sort(key=lambda x: x[0])
            ends = np.searchsorted(np.array([x[0] for x in found], np.int64), np.arange(batch.num_rows + 1))
            kinds = {"shingle": pa.int64(), "position": pa.int32(), "place": pa.int32(), "around": pa.list_(pa.int64())}
            fields = [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds.values(), 1)]
            hits = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, names=list(kinds))
            )
            arrays = [batch.column(0), pa.array(np.concatenate(counts)), hits]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "hits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    hit = "array<struct<shingle: bigint, position: int, place: int, around: array<bigint>>>"
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, n_words bigint, hits {hit}")


def _covered(start: Column, size: Column, window) -> Column:
    """Words that a span adds to the earlier spans of its document."""
    reached = F.coalesce(F.max(start + size).over(window), F.lit(0))
    return F.greatest(F.lit(0), start + size - F.greatest(start, reached))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document lies inside windows of benchmark items.

    Returns one row per row of ``docs``: ``doc_id, n_words, n_hit`` (words
    inside any occurrence of a window) ``, item_ids`` (sorted strings of the
    items with occurring windows) ``, contaminated``.  NULL and empty texts
    have no words.  A NULL ``item_id`` counts as the empty string, repeated
    ones as one item.  Other columns are ignored.
    """
    spark = docs.sparkSession
    items = materialize(benchmark_windows(benchmark), "benchmark-windows")
    shingles = items.select(F.explode("shingles").alias("shingle"))
    counts = _shingle_counts(docs, spark.sparkContext.broadcast(_bitmap(shingles)))
    # The rarest shingle of each window.  Without a count a shingle, and so
    # its window, occurs in no document.
    places = items.select("window", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    rarest = (
        places.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"))
        .filter("rarest.n > 0")
        .select("window", F.xxhash64("window").alias("window_id"), "rarest.shingle", "rarest.offset")
    )
    rarest = materialize(rarest, "benchmark-prefixes")
    marked = _marked_positions(docs, spark.sparkContext.broadcast(_bitmap(rarest)))
    marked = materialize(marked.withColumn("row", F.monotonically_increasing_id()), "benchmark-candidates")

    size = F.size("window")
    start = F.col("hit.position") - F.col("offset")
    found = (
        marked.select("row", "n_words", F.explode("hits").alias("hit"), F.col("hit.shingle").alias("shingle"))
        .join(rarest, "shingle")
        .filter((F.col("hit.place") >= F.col("offset")) & (start + size <= F.col("n_words")))
        .filter(F.slice("hit.around", F.col("hit.place") - F.col("offset") + 1, size) == F.col("window"))
        .select("row", "window_id", start.alias("start"), size.alias("size"))
    )
    earlier = Window.partitionBy("row").orderBy("start", "size", "window_id").rowsBetween(Window.unboundedPreceding, -1)
    hit_words = (
        found.withColumn("new", _covered(F.col("start"), F.col("size"), earlier))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"))
    )
    owners = items.select("item_id", F.xxhash64("window").alias("window_id")).distinct()
    hit_items = (
        found.select("row", "window_id")
        .distinct()
        .join(owners, "window_id")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return (
        marked.select("row", "doc_id", "n_words")
        .join(hit_words.join(hit_items, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
