"""Groups of similar sets within a key, without comparing all pairs of a key.

Two sets are alike if at least four fifths of the values that either has are in both.
They then differ in at most ``k`` values, a quarter of the smaller set's size.  So if
all values are dealt to ``k + 2`` parts by hash, the two agree in at least two parts.
Every set is listed under each pair of its parts (very large ones, whose pairs would be
too many, under each part), and only sets that share a list are compared, in two steps:

* each set with the first one of its list, which links families of near copies by one
  comparison a member;
* what is still in different groups, leaving out pairs within a list's largest group.

All links that could join two groups are checked on the full sets, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.components import connected_components
from jobsift.session import materialize

MIN_PERCENT = 80
# With more differences allowed, sets are listed under single parts.
MOST_PAIRED = 32


def _rounded_up(k: Column) -> Column:
    """``k`` with its three leading binary digits, so that large sets have few levels."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(k)) - 2, F.lit(0)))
    return (F.ceil(k / step) * step).cast("bigint")


def _lists(sets: DataFrame) -> DataFrame:
    """``bucket, node``: each set under every pair of its parts, for each number of
    parts that it can have in common with a set of another size."""
    size = F.size("members")
    least = F.floor((size * MIN_PERCENT + 99) / 100)
    # Sets of up to three values are alike only if they are equal.
    levels = sets.where(size > 3).select(
        "node",
        "key",
        F.array_sort(F.transform("members", lambda v: F.xxhash64(v))).alias("hashes"),
        F.explode(F.array_distinct(F.transform(F.sequence(F.floor(least / 4), F.floor(size / 4)), _rounded_up))).alias("k"),
    )

    def part(i: Column) -> Column:
        return F.xxhash64(F.filter("hashes", lambda h: F.pmod(h, F.col("k") + 2) == i))

    parts = levels.select("node", "key", "k", F.transform(F.sequence(F.lit(0), F.col("k") + 1), part).alias("parts"))
    first = parts.where(F.col("k") <= MOST_PAIRED).select("*", F.posexplode("parts").alias("i", "one"))
    both = first.where("i <= k").select("*", F.posexplode(F.slice("parts", F.col("i") + 2, F.col("k") + 2)).alias("j", "other"))
    single = parts.where(F.col("k") > MOST_PAIRED).select("node", "key", "k", F.posexplode("parts").alias("i", "one"))
    lists = both.select(F.xxhash64("key", "k", "i", "j", "one", "other").alias("bucket"), "node")
    return lists.union(single.select(F.xxhash64("key", "k", "i", "one"), "node"))


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets have the same key and are alike."""
    left, right = (sets.select(F.col("node").alias(n), F.col("key").alias(f"key_{n}"), F.col("members").alias(f"of_{n}")) for n in "ab")
    found = pairs.distinct().join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - common
    return found.where((F.col("key_a") == F.col("key_b")) & (common * 100 >= either * MIN_PERCENT)).select("a", "b")


def _shared_lists(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``bucket, node, first`` of the lists with several nodes, and the sets on them.

    Most sets are alone on their lists, so lists name them by a short hash, and are
    moved once; only what is left is looked up.
    """
    named = F.xxhash64("node").alias("name")
    every, on_list = _lists(sets).select("bucket", named), Window.partitionBy("bucket")
    every = every.withColumns({"low": F.min("name").over(on_list), "high": F.max("name").over(on_list)})
    shared = materialize(every.where("low <> high").select("bucket", "name").distinct(), "similar-set-lists")
    listed = sets.withColumn("name", named).join(shared.select("name").distinct(), "name", "left_semi")
    listed = materialize(listed.dropDuplicates(["node"]), "similar-set-members")
    nodes = shared.join(listed.select("name", "node"), "name").drop("name")
    firsts = nodes.groupBy("bucket").agg(F.min("node").alias("first"))
    return materialize(nodes.join(firsts, "bucket"), "similar-set-lists"), listed.drop("name")


def group_similar_sets(sets: DataFrame) -> DataFrame:
    """``node, component`` of the sets that links lead from to a lesser node.

    ``sets`` has for each ``node`` its ``key``, which alike sets share, and its
    ``members``, different values without NULL; rows may be repeated.  Equal sets under
    one key are expected to be one node.  Nodes without links, and the least one of each
    group, aren't listed.
    """
    shared, sets = _shared_lists(sets)

    to_first = shared.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b"))
    links = materialize(_alike(to_first, sets), "similar-set-links")
    groups = materialize(connected_components(links), "similar-set-groups")

    placed = shared.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("own"))
    counts = placed.groupBy("bucket", "own").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("bucket").agg(F.max(F.struct("n", "own"))["own"].alias("largest"), F.count(F.lit(1)).alias("groups"))
    open_lists = materialize(placed.join(largest.where("groups > 1"), "bucket"), "similar-set-open-lists")
    outside = open_lists.where("own <> largest").select("bucket", F.col("node").alias("a"), F.col("own").alias("own_a"))
    others = open_lists.select("bucket", F.col("node").alias("b"), F.col("own").alias("own_b"))
    across = outside.join(others, "bucket").where("own_a <> own_b")
    pairs = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return connected_components(links.unionByName(_alike(pairs, sets)))
