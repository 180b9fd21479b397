"""Drop lines that many documents share, keeping the counts reversible.

An exact table counts in how many documents each line key occurs.  Adding
documents adds their counts, deleting documents subtracts them, so the table
always equals one built from the current documents (:func:`update_counts`).
Keys found in enough documents go into cuckoo filters, one per shard of the
key space, which support insertion and deletion as counts cross the limit.

Documents are filtered in one pass without a shuffle: a line whose key is in
its shard's filter is dropped.  A filter can also report a key that it does
not hold, but every key of the corpus is in the exact table.  The table's
other keys are therefore looked up as well, and the few false reports (about
one in 500 million) are listed as exceptions, which makes the pass exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.words import NOT_SPACE, span_hashes, text_slices
from jobsift.session import materialize
from jobsift.sources.tables import read_table

MIN_DOCUMENTS = 10
# Keys per shard, so that one task builds a filter of a few megabytes.
SHARD_KEYS = 1 << 20
# Filter bytes that tasks hold at once; more filters take further passes.
PASS_BYTES = 64 << 20

_SLOTS = 4


class CuckooFilter:
    """Set of 64-bit keys as 32-bit fingerprints in buckets of four slots."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds ``keys``, at most four fifths full."""
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(keys)) / (0.8 * _SLOTS)))))
        while True:
            made = cls(np.zeros((buckets, _SLOTS), np.uint32))
            if made.insert(keys):
                return made
            buckets *= 2

    @staticmethod
    def _prints(keys: np.ndarray) -> np.ndarray:
        return np.maximum(keys >> np.uint64(32), np.uint64(1)).astype(np.uint32)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        # The low bits choose the shard, so the bucket comes from a product.
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) & (len(self.table) - 1)

    def _other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return buckets ^ ((prints.astype(np.int64) * 0x5BD1E995 >> 13) & (len(self.table) - 1))

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if the table is too full to hold them all."""
        prints, buckets = self._prints(keys), self._bucket(keys)
        for turn in range(1000):
            if not len(prints):
                return True
            _, now = np.unique(buckets, return_index=True)  # one key per bucket at a time
            at, new = buckets[now], prints[now]
            free = self.table[at] == 0
            full = ~free.any(axis=1)
            slot = np.where(full, turn % _SLOTS, free.argmax(axis=1))
            evicted = self.table[at, slot][full]
            self.table[at, slot] = new
            later = np.ones(len(prints), bool)
            later[now] = False
            prints = np.concatenate([prints[later], evicted])
            buckets = np.concatenate([buckets[later], self._other(at[full], evicted)])
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove one entry of each key, which must have been inserted."""
        for p, b in zip(self._prints(keys), self._bucket(keys), strict=True):
            for bucket in (b, self._other(np.array([b]), np.array([p]))[0]):
                found = np.flatnonzero(self.table[bucket] == p)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, buckets = self._prints(keys), self._bucket(keys)
        found = (self.table[buckets] == prints[:, None]).any(axis=1)
        return found | (self.table[self._other(buckets, prints)] == prints[:, None]).any(axis=1)


def _lines(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of texts: bytes, text offsets, each line's text, start, end and
    key.  The key hashes the line without white space at its ends and with A-Z
    lower-cased; it is 0 for blank lines."""
    for _, offsets, data in text_slices(column):
        breaks = np.flatnonzero(data == 10)
        start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        end = np.sort(np.concatenate([breaks, offsets[1:]]))
        text = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(text))
        solid = np.flatnonzero(NOT_SPACE[data])
        head, tail = np.searchsorted(solid, start), np.searchsorted(solid, end) - 1
        filled = head <= tail
        keys = np.zeros(len(start), np.uint64)
        keys[filled] = span_hashes(data, solid[head[filled]], solid[tail[filled]] + 1)
        yield data, offsets, text, start, end, keys


def count_lines(docs: DataFrame) -> DataFrame:
    """In how many rows of ``docs`` each line key occurs: ``key, n_docs``.

    NULL and empty texts and blank lines have no keys.  Repeated rows count
    each time.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, text, _, _, keys in _lines(batch.column(0)):
                text, keys = text[keys > 0], keys[keys > 0]
                order = np.lexsort((text, keys))
                text, keys = text[order], keys[order]
                new_key = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
                once = new_key | np.concatenate([[True], text[1:] != text[:-1]])[: len(keys)]
                first = np.flatnonzero(new_key)
                counts = np.add.reduceat(once.astype(np.int64), first) if len(first) else first
                yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(counts)], ["key", "n"])

    return docs.select("text").mapInArrow(each, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n_docs"))


def line_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, keys``: the different line keys of each row of ``docs``, which take
    far less room than its text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, offsets, text, _, _, keys in _lines(batch.column(1)):
                n = len(offsets) - 1
                text, keys = text[keys > 0], keys[keys > 0]
                order = np.lexsort((keys, text))
                text, keys = text[order], keys[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                ends = np.searchsorted(text[new], np.arange(n + 1))
                own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[new].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), own], ["doc_id", "keys"])
                row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, keys array<bigint>")


def update_counts(counts: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """``counts`` after adding and deleting documents; keys without documents go."""
    for docs, sign in ((added, 1), (deleted, -1)):
        if docs is not None:
            counts = counts.unionByName(count_lines(docs).withColumn("n_docs", sign * F.col("n_docs")))
    return counts.groupBy("key").agg(F.sum("n_docs").alias("n_docs")).filter("n_docs <> 0")


def build_filters(counts: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """Cuckoo filters over the keys in at least ``min_docs`` documents:
    ``shard, shards, filter`` (bytes)."""
    repeated = counts.filter(F.col("n_docs") >= min_docs).select("key")
    shards = 1 + repeated.count() // SHARD_KEYS

    return _filters_of(repeated.withColumn("shard", F.pmod("key", F.lit(shards))), shards)


def _filters_of(keys: DataFrame, shards: int) -> DataFrame:
    """One filter for the ``key``s of each ``shard``."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        table = CuckooFilter.of(keys["key"].to_numpy().view(np.uint64)).table
        return pd.DataFrame({"shard": keys["shard"].iloc[:1], "shards": shards, "filter": [table.tobytes()]})

    return keys.groupBy("shard").applyInPandas(build, "shard bigint, shards bigint, filter binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """The filters of the counts ``before``, changed into those of ``after``.

    Only keys whose count crossed the limit are inserted or deleted, each in its
    own shard.  A shard that has become too full is built anew.
    """
    often = lambda counts, name: counts.filter(F.col("n_docs") >= min_docs).select("key", F.lit(True).alias(name))
    crossed = often(before, "was").join(often(after, "now"), "key", "full").filter("was IS NULL OR now IS NULL")
    shards = filters.agg(F.max("shards")).first()[0]
    if shards is None:
        return build_filters(after, min_docs)
    crossed = crossed.select(F.pmod("key", F.lit(shards)).alias("shard"), "key", F.col("now").isNotNull().alias("new"))

    def change(held: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        raw = held["filter"].iloc[0] if len(held) else b""
        own = CuckooFilter(np.frombuffer(raw, np.uint32).reshape(-1, _SLOTS).copy()) if raw else CuckooFilter.of(np.zeros(0, np.uint64))
        values, new = keys["key"].to_numpy(np.int64).view(np.uint64), keys["new"].to_numpy(bool)
        own.delete(values[~new])
        # A failed insertion loses keys, so the shard can't be used any more.
        raw = own.table.tobytes() if own.insert(values[new]) else None
        return pd.DataFrame({"shard": [(held if len(held) else keys)["shard"].iloc[0]], "shards": shards, "filter": [raw]})

    changed = filters.groupBy("shard").cogroup(crossed.groupBy("shard"))
    changed = materialize(changed.applyInPandas(change, "shard bigint, shards bigint, filter binary"), "line-filters")
    full = changed.filter("filter IS NULL").select("shard")
    keys = after.filter(F.col("n_docs") >= min_docs).select(F.pmod("key", F.lit(shards)).alias("shard"), "key")
    rebuilt = _filters_of(keys.join(full, "shard", "left_semi"), shards)
    return changed.filter("filter IS NOT NULL").unionByName(rebuilt)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return keys.view(np.int64) % shards


def _reported(keys: np.ndarray, filters: dict[int, CuckooFilter], shards: int) -> np.ndarray:
    """Which keys the given shards' filters report."""
    found = np.zeros(len(keys), bool)
    own = _shard(keys, shards)
    for shard, held in filters.items():
        at = np.flatnonzero((own == shard) & (keys > 0))
        found[at] = held.contains(keys[at])
    return found


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCUMENTS, counts: DataFrame | None = None) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` documents.

    Returns ``docs`` with the shortened ``text`` and, last, ``lines_before``
    and ``lines_dropped``.  NULL and empty texts are one empty line, which
    stays; the other lines stay in order, joined by line breaks.  ``counts``
    may hold the :func:`count_lines` of ``docs``, kept up to date elsewhere.
    """
    spark = docs.sparkSession
    extra = {"lines_before", "lines_dropped"}
    docs = docs.select([c for c in docs.columns if c not in extra])
    if counts is None:
        counts = materialize(count_lines(docs), "line-counts")
    filters = materialize(build_filters(counts, min_docs), "line-filters")
    sizes = filters.select("shard", "shards", F.length("filter").alias("size")).orderBy("shard").collect()
    passes: list[list[int]] = [[]]
    room = PASS_BYTES
    for row in sizes:
        if row["size"] > room and passes[-1]:
            passes.append([])
            room = PASS_BYTES
        passes[-1].append(row["shard"])
        room -= row["size"]
    shards = sizes[0]["shards"] if sizes else 1
    out = docs.withColumns({"lines_before": F.lit(None).cast("bigint"), "lines_dropped": F.lit(0).cast("bigint")})
    schema, names = out.schema, out.columns
    at = names.index("text")
    for i, own in enumerate(passes):
        tables = filters.filter(F.col("shard").isin(own)).select("shard", "filter").collect()
        held = spark.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in tables})
        wrong = _false_reports(counts.filter(F.col("n_docs") < min_docs), held, shards)

        def each(batches: Iterator[pa.RecordBatch], held=held, wrong=wrong) -> Iterator[pa.RecordBatch]:
            loaded = _load(held.value)
            for batch in batches:
                row = 0
                for texts, n_lines, n_dropped in _without(batch.column(at), loaded, shards, wrong):
                    columns = batch.slice(row, len(texts)).columns
                    columns[at] = texts.cast(batch.schema.field(at).type)
                    columns[-2] = pc.coalesce(columns[-2], n_lines)
                    columns[-1] = pc.add(columns[-1], n_dropped)
                    yield pa.RecordBatch.from_arrays(columns, names)
                    row += len(texts)

        if i:
            out = materialize(out, "line-pass")
        out = out.mapInArrow(each, schema)
    return out


def _load(tables: dict[int, bytes]) -> dict[int, CuckooFilter]:
    return {k: CuckooFilter(np.frombuffer(v, np.uint32).reshape(-1, _SLOTS)) for k, v in tables.items()}


def _false_reports(others: DataFrame, held, shards: int) -> np.ndarray:
    """Keys that the filters report although they don't hold them."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = _load(held.value)
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[_reported(keys, loaded, shards)].view(np.int64))], ["key"])

    rows = others.select("key").mapInArrow(each, "key bigint").collect()
    return np.array(sorted(r["key"] for r in rows), np.int64).view(np.uint64)


def _without(
    column: pa.Array, filters: dict[int, CuckooFilter], shards: int, wrong: np.ndarray
) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """For runs of texts: the texts without the lines that the filters hold, lines
    before, lines dropped."""
    for data, offsets, text, start, end, keys in _lines(column):
        drop = _reported(keys, filters, shards) & ~np.isin(keys, wrong)
        raw = data.tobytes()
        whole = [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        counts = np.bincount(text, minlength=len(whole))
        dropped = np.bincount(text[drop], minlength=len(whole))
        first = np.concatenate([[0], np.cumsum(counts)])
        for i in np.flatnonzero(dropped):
            lines = np.flatnonzero(~drop[first[i] : first[i + 1]]) + first[i]
            whole[i] = b"\n".join([raw[start[j] : end[j]] for j in lines])
        yield pa.array(whole, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(dropped)


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of what stays of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id",
        F.col("lines_before").alias("n_lines"),
        F.col("lines_dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )
