"""Sets of word shingles, and groups of texts whose sets are similar enough.

A text's set is known by a hash of it, its ``node``, so equal sets are one node
however many texts have them.  Operators find buckets of nodes that may be
alike in their own way; :func:`group_nodes` decides which of them are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.words import NOT_SPACE, mix, shingles, split_words, text_slices
from jobsift.operators.components import connected_components
from jobsift.session import materialize, scratch_scope

# Shingles of the sets that one task compares with as many others.
BLOCK_SHINGLES = 1 << 20
# Bits of the filters, which grow with what they hold, and cells of the frequency
# tables that tasks hold.  More data fill them up, which costs pruning but never a link.
FILTER_BITS, MOST_FILTER_BITS = 1 << 22, 1 << 26
CELLS = 1 << 18


class Sets:
    """Distinct shingle hashes of a run of texts; those of text i lie in
    ``hashes[first[i]:first[i + 1]]``, sorted."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, shingle_words: int):
        hashes, first = shingles(split_words(offsets, data, NOT_SPACE), shingle_words)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes, self.text = hashes[new], text[new]
        self.sizes = np.bincount(self.text, minlength=len(first) - 1)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        sums = np.zeros(len(self.sizes), np.uint64)
        np.add.at(sums, self.text, mix(self.hashes))
        self.nodes = mix(sums + self.sizes.astype(np.uint64)).view(np.int64)


def sets_of(column: pa.Array, shingle_words: int) -> Iterator[tuple[int, Sets]]:
    """The sets of runs of texts, each with its first row."""
    for row, offsets, data in text_slices(column):
        yield row, Sets(offsets, data, shingle_words)


class BitFilter:
    """Tells most 64-bit values that a column doesn't hold from those it does."""

    def __init__(self, values: DataFrame):
        """``values`` has one column of bigint; NULL is never held."""
        value = F.col(values.columns[0])
        values = values.filter(value.isNotNull())
        # A filter that is nearly full lets everything pass.
        wanted = 8 * values.count()
        self.n_words = min(max(FILTER_BITS, 1 << wanted.bit_length()), MOST_FILTER_BITS) // 64
        word = F.shiftright(value, 6).bitwiseAND(F.lit(self.n_words - 1))
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(F.lit(63)).cast("int"))
        rows = values.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        words = np.zeros(self.n_words, np.int64)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
        self.words = values.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        values = values.view(np.uint64)
        word = (values >> np.uint64(6)) & np.uint64(self.n_words - 1)
        return (self.words.value[word] >> (values & np.uint64(63))) & np.uint64(1) == 1


def cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) & (CELLS - 1)


def collect_cells(counts: DataFrame) -> np.ndarray:
    """Sums of ``n`` by ``cell``: how frequent the shingles of each cell are."""
    out = np.zeros(CELLS, np.int64)
    rows = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return out


def cell_rows(counts: np.ndarray) -> pa.RecordBatch:
    filled = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], ["cell", "n"])


def least_common(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a set of each size shares with any that is similar enough."""
    return -(-sizes * percent // 100)


def common_shingles(sizes: np.ndarray) -> np.ndarray:
    """How many of the shingles that :func:`rare_prefixes` gives for each of two
    similar sets of these sizes are common to them; the smaller number counts."""
    return 1 + sizes // 16


def rare_prefixes(
    hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray, frequency: np.ndarray, percent: int, least: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest shingles of each set: (hash, text, share).

    All sets are ordered alike, by frequency and then by hash, so two similar
    sets have several of them in common (and at least ``least``, or all they
    have).  The shares of those add up to 1 or more.
    """
    order = np.lexsort((hashes, frequency[cell(hashes)], text))
    hashes, text = hashes[order], text[order]
    place = np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[text]
    fewest = least_common(sizes, percent)
    keep = place < (sizes - fewest + np.maximum(common_shingles(sizes), least))[text]
    return hashes[keep], text[keep], (1 / common_shingles(fewest))[text[keep]]


# Sums of shares round.
ENOUGH = 1 - 1e-6


def fetch_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node, size, shingles`` (bytes) of each of ``nodes``, from the texts of ``docs``."""
    wanted = BitFilter(nodes)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, sets in sets_of(batch.column(0), shingle_words):
                rows = [i for i in np.flatnonzero(wanted.may_hold(sets.nodes) & (sets.sizes > 0)).tolist() if sets.nodes[i] not in seen]
                seen.update(sets.nodes[rows].tolist())
                raw = [sets.hashes[sets.first[i] : sets.first[i + 1]].tobytes() for i in rows]
                columns = [pa.array(sets.nodes[rows]), pa.array(sets.sizes[rows]), pa.array(raw, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["node", "size", "shingles"])

    found = docs.select("text").mapInArrow(each, "node bigint, size bigint, shingles binary")
    found = found.join(nodes.toDF("node").distinct(), "node", "left_semi")
    return materialize(found.dropDuplicates(["node"]), "shingle-sets")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda raw: np.frombuffer(raw.as_py(), np.uint64)
        for batch in batches:
            keep = [_similar(read(x), read(y), percent) for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Sets that differ too much in size can't be similar.
    close = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}"), F.col("size").alias(f"size_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").filter(close)
    return both.select("a", "b", "set_a", "set_b").mapInArrow(each, "a bigint, b bigint")


def _compare_blocks(percent: int):
    """Links that connect the components among up to two blocks of a family."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        component, node = rows["component"].to_numpy(copy=True), rows["node"].to_numpy()
        # Where each shingle occurs: texts sorted by shingle.
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(flat, kind="stable")
        _, shingle, df = np.unique(flat, return_inverse=True, return_counts=True)
        owner, first = owner[order], np.cumsum(df) - df
        ends, found = np.cumsum(sizes), []
        # Of two components at most one is the largest, so its members needn't look.
        names, members = np.unique(component, return_counts=True)
        for i in np.flatnonzero(component != names[members.argmax()]):
            own = shingle[ends[i] - sizes[i] : ends[i]]
            own = own[df[own] > 1]
            n = df[own]
            at = np.repeat(first[own] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            common = np.bincount(owner[at], minlength=len(sets))
            similar = (100 * common >= percent * (sizes[i] + sizes - common)) & (component != component[i])
            # One link to each other component is enough, and joins them here too.
            others, place = np.unique(component[similar], return_index=True)
            if len(others):
                found += [(node[i], b) for b in node[similar][place]]
                component[np.isin(component, others)] = component[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _rare_members(sets: DataFrame, percent: int) -> DataFrame:
    """``bucket, node, component, share``: the sets by each of their rarest shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                np.add.at(counts, cell(np.frombuffer(raw.as_py(), np.uint64)), 1)
        yield cell_rows(counts)

    frequency = collect_cells(sets.select("shingles").mapInArrow(count, "cell int, n bigint"))
    held = sets.sparkSession.sparkContext.broadcast(frequency)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(raw.as_py(), np.uint64) for raw in batch.column(2)]
            sizes = np.fromiter(map(len, own), np.int64, len(own))
            text = np.repeat(np.arange(len(own)), sizes)
            hashes, text, share = rare_prefixes(np.concatenate([np.zeros(0, np.uint64), *own]), text, sizes, held.value, percent)
            row = pa.array(text)
            columns = [pa.array(hashes.view(np.int64)), batch.column(0).take(row), batch.column(1).take(row), pa.array(share)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "node", "component", "share"])

    schema = "bucket bigint, node bigint, component bigint, share double"
    return sets.select("node", "component", "shingles").mapInArrow(each, schema)


def _in_mixed_buckets(members: DataFrame) -> DataFrame:
    """The ``members`` of buckets with several components, with the least one
    (``low``) and the number ``n`` of the bucket's members."""
    ends = [F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")]
    buckets = members.groupBy("bucket").agg(*ends).filter("low <> high").drop("high")
    return members.select("bucket", "node", "component", "share").join(buckets, "bucket")


def _without_frequent(members: DataFrame) -> DataFrame:
    """``members`` without the most frequent buckets of each set, so that common
    passages don't connect what isn't similar.

    Similar sets have at least ``1 / share`` buckets in common.  If each leaves out
    one less than that, in the same order, they still have the rarest of them in common.
    """
    frequent_first = Window.partitionBy("node").orderBy(F.col("n").desc(), F.col("bucket").desc())
    return members.withColumn("place", F.row_number().over(frequent_first)).filter(F.col("place") >= F.round(1 / F.col("share")))


def deal_open(sets: DataFrame, percent: int) -> DataFrame:
    """The sets still to be compared: ``family, one, two`` (blocks) ``, node,
    component, shingles``.

    Only sets that have enough of their rare shingles in common with other
    components are left.  Components that the rarest of these connect form a family,
    which is dealt to blocks; each pair of blocks is one task's work.
    """
    members = materialize(_rare_members(sets, percent), "rare-shingles")
    for _ in range(2):  # again without the sets that the first turn leaves out
        members = _in_mixed_buckets(members)
        enough = members.groupBy("node").agg(F.sum("share").alias("share")).filter(F.col("share") >= ENOUGH)
        members = materialize(members.join(enough.select("node"), "node", "left_semi"), "open-members")
    members = materialize(_in_mixed_buckets(_without_frequent(_in_mixed_buckets(members))), "open-members")
    families = connected_components(members.select(F.col("component").alias("a"), F.col("low").alias("b")))
    families = families.select(F.col("node").alias("component"), F.col("component").alias("family"))
    found = sets.join(members.select("node").distinct(), "node", "left_semi").join(families, "component", "left")
    found = found.withColumn("family", F.coalesce("family", "component"))
    blocks = found.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Few families have several blocks.  A join by family would keep all of them in one task.
    found = found.join(F.broadcast(blocks.filter("blocks > 1")), "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return (
        found.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
        .select("family", "one", "two", "node", "component", "shingles")
    )


def compare_open(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the components of ``sets`` (with ``component``)."""
    dealt = deal_open(sets, percent)
    return dealt.groupBy("family", "one", "two").applyInPandas(_compare_blocks(percent), "a bigint, b bigint")


def group_nodes(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node, component`` of the nodes linked with others, the least one of each
    component left out.

    ``members`` (``bucket, node, centre``) puts every two nodes that may be
    similar into a common bucket.  First each node is compared with one centre,
    that of most of its buckets: a star instead of all pairs.  What is left are buckets with members of
    several components, and only those are compared further.
    """
    with scratch_scope(docs.sparkSession) as scratch:
        sets = fetch_sets(docs, members.select("node"), shingle_words)
        shared = members.filter("node <> centre").groupBy("node", "centre").agg(F.count(F.lit(1)).alias("n"))
        edges = shared.groupBy(F.col("node").alias("a")).agg(F.max_by("centre", F.struct("n", "centre")).alias("b"))
        links = materialize(verified(edges, sets, percent), "similar-pairs")
        groups = connected_components(links)
        labelled = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        left = labelled.join(mixed.filter("low <> high").select("bucket"), "bucket", "left_semi").select("node", "component").distinct()
        more = materialize(compare_open(materialize(sets.join(left, "node"), "open-sets"), percent), "similar-pairs")
        return scratch.keep(connected_components(groups.toDF("a", "b").union(more)), "similar-groups")


def with_components(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for the rows ``doc_id, n_shingles, node``:
    the least ``doc_id`` of each group.  Texts without shingles stay alone."""
    rows = texts.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    least = rows.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(least, "component", "left").select("doc_id", "n_shingles", component_id.alias("component_id"))
