"""Exact similarity join of documents on their word shingles.

Two documents are linked if the distinct shingles they share are at least
``min_percent`` of those that either has.  The join is size-aware:

* A small ("light") set is listed under every pair of its rarest shingles.  Two
  light sets that are similar have such a pair in common, and few others do.
* A large ("heavy") set has too many pairs.  It is listed under each of its
  rarest shingles instead, and a scan of those lists counts how many of them it
  has in common with others.  Light sets close enough in size to a heavy one are
  listed there as well.

The boundary is the size at which both ways together cost least, reckoned from
the numbers of sets of each size and the lengths of their lists.  Lists of
several sets are then checked on the full sets, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import shingle_sets as ss
from jobsift.llm.words import mix
from jobsift.session import materialize
from jobsift.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Larger sets are always heavy: their pairs grow with the square of their size.
MOST_LIGHT = 100

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _frequencies(docs: DataFrame, shingle_words: int) -> np.ndarray:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ss.CELLS, np.int64)
        for batch in batches:
            for _, sets in ss.sets_of(batch.column(0), shingle_words):
                counts += np.bincount(ss.cell(sets.hashes), minlength=ss.CELLS)
        yield ss.cell_rows(counts)

    return ss.collect_cells(docs.select("text").mapInArrow(each, "cell int, n bigint"))


def _prefixes(docs: DataFrame, shingle_words: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """``doc_id, n_shingles, node``, the set's rarest shingles and the expected
    length of their lists."""
    held = docs.sparkSession.sparkContext.broadcast(frequency)
    usual = frequency.mean()  # what unrelated shingles add to a cell

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in ss.sets_of(batch.column(1), shingle_words):
                hashes, text, _ = ss.rare_prefixes(sets.hashes, sets.text, sets.sizes, held.value, percent, least=2)
                n = len(sets.sizes)
                ends = np.cumsum(np.bincount(text, minlength=n))
                raw = [hashes[a:b].tobytes() for a, b in zip(np.concatenate([[0], ends]), ends, strict=False)]
                others = np.bincount(text, np.maximum(held.value[ss.cell(hashes)] - usual, 0), minlength=n)
                columns = [batch.column(0).slice(row, n), pa.array(sets.sizes), pa.array(sets.nodes), pa.array(raw, pa.binary())]
                names = ["doc_id", "n_shingles", "node", "rarest", "list_length"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(others, pa.float64())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, node bigint, rarest binary, list_length double"
    return materialize(docs.select("doc_id", "text").mapInArrow(each, schema), "rarest-shingles")


def _pairs_of(sizes: np.ndarray, percent: int) -> np.ndarray:
    n = np.minimum(sizes, sizes - ss.least_common(sizes, percent) + 2)
    return n * (n - 1) // 2


def choose_boundary(sets: np.ndarray, list_length: np.ndarray, percent: int) -> int:
    """The largest size of a light set, given the number of sets and the total
    length of their lists for each size from 0 on."""
    sizes = np.arange(len(sets))
    pairs = sets * _pairs_of(sizes, percent)
    lists = sets * (sizes - ss.least_common(sizes, percent) + ss.common_shingles(sizes)) + list_length
    # Sets above the boundary, and those they can be similar to, use the lists.
    costs = [pairs[: b + 1].sum() + lists[-(-(b + 1) * percent // 100) :].sum() for b in sizes]
    return int(np.argmin(costs))


def _lists(prefixes: DataFrame, percent: int, boundary: int, wanted: ss.BitFilter | None = None) -> DataFrame:
    """``bucket, node, share``: each set under its pairs or single shingles.  Lists
    that a set has in common with a similar one have shares of 1 or more in all."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            buckets, nodes, shares = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0)]

            def add(own: np.ndarray, node: int, share: float, buckets=buckets, nodes=nodes, shares=shares) -> None:
                buckets.append(own)
                nodes.append(np.full(len(own), node))
                shares.append(np.full(len(own), share))

            for size, node, raw in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if not size or node in seen:
                    continue
                seen.add(node)
                rarest, fewest = np.frombuffer(raw, np.uint64), -(-size * percent // 100)
                if size <= boundary:
                    a, b = np.triu_indices(min(size, size - fewest + 2), 1)
                    add(mix(rarest[a] * _FACTOR + rarest[b]), node, 1.0)
                if size * 100 >= (boundary + 1) * percent or fewest < 2:
                    add(rarest[: size - fewest + ss.common_shingles(size)], node, 1 / ss.common_shingles(fewest))
            columns = [np.concatenate(buckets).view(np.int64), np.concatenate(nodes), np.concatenate(shares)]
            keep = slice(None) if wanted is None else wanted.may_hold(columns[0])
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], ["bucket", "node", "share"])

    return prefixes.select("n_shingles", "node", "rarest").mapInArrow(each, "bucket bigint, node bigint, share double")


def _centres(members: DataFrame) -> DataFrame:
    """``bucket, centre`` of the buckets with several nodes."""
    ends = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    return ends.filter("centre <> last").drop("last")


def join_similar(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links lead to.  A text with
    fewer words than a shingle has its whole sequence as its only one; texts
    without words, NULL included, are linked with nothing.  A NULL id is never
    the least unless all are.
    """
    frequency = _frequencies(docs, shingle_words)
    prefixes = _prefixes(docs, shingle_words, min_percent, frequency)
    sizes = prefixes.filter(F.col("n_shingles") <= MOST_LIGHT).groupBy("n_shingles")
    by_size = sizes.agg(F.count(F.lit(1)).alias("sets"), F.sum("list_length").alias("length")).toPandas()
    counts, lengths = np.zeros(MOST_LIGHT + 1), np.zeros(MOST_LIGHT + 1)
    counts[by_size["n_shingles"]], lengths[by_size["n_shingles"]] = by_size["sets"], by_size["length"]
    boundary = choose_boundary(counts, lengths, min_percent)

    shared = materialize(_centres(_lists(prefixes, min_percent, boundary)).select("bucket"), "shared-lists")
    members = _lists(prefixes, min_percent, boundary, ss.BitFilter(shared)).join(shared, "bucket")
    members = materialize(members.dropDuplicates(["bucket", "node"]), "list-members")
    enough = members.groupBy("node").agg(F.sum("share").alias("share")).filter(F.col("share") >= ss.ENOUGH)
    members = members.join(enough.select("node"), "node", "left_semi").select("bucket", "node")
    members = materialize(members.join(_centres(members), "bucket"), "list-members")
    groups = ss.group_nodes(docs, members, shingle_words, min_percent)
    return ss.with_components(prefixes, groups)


def run_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by four fifths of their five-word shingles."""
    return join_similar(read_table(spark, data_dir, "documents"))
