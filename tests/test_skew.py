"""A key holding a third of all rows: numbering and ranking stay dense and
the hot key is spread over several partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsift.operators.ranking import position_within_groups
from jobsift.operators.row_ids import with_row_id, with_running_totals

ROWS = 30_000


def _skewed(spark):
    # A third of the rows share one (group, value); the rest are spread out.
    base = spark.range(ROWS).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 97).cast("string"))).alias("grp"),
        F.when(F.col("id") % 3 == 0, F.lit(10.0)).otherwise((F.col("id") % 1000).cast("double")).alias("value"),
    )
    return base.repartition(8)


def test_hot_value_rows_get_dense_ids_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = with_row_id(_skewed(spark), [F.col("value").desc(), F.col("grp").asc()])
        ids = [r.id for r in numbered.select("id").collect()]
        hot = numbered.where(F.col("grp") == "hot").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(ids) == list(range(1, ROWS + 1))
    assert len(hot) >= 3
    assert max(r["count"] for r in hot) < ROWS // 3


def test_positions_within_a_hot_group(spark):
    ranked = position_within_groups(_skewed(spark), "grp", [F.col("value").desc()])
    per_group = ranked.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
        F.count_distinct("position").alias("distinct"),
    )
    for r in per_group.collect():
        assert (r.lo, r.hi, r.distinct) == (1, r.n, r.n)
    assert per_group.where(F.col("grp") == "hot").first().n == ROWS // 3


def test_numbering_joins_no_rows_on_the_group(spark, capsys):
    position_within_groups(_skewed(spark), "grp", [F.col("value").desc()]).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_sums_within_groups_over_many_partitions(spark):
    rows = [(None, i, 1) for i in range(50)] + [("a", i, 2) for i in range(400)] + [("b", 1, None), ("b", 2, 3)]
    df = spark.createDataFrame(rows, "g string, i int, w long")
    got = with_running_totals(df, [F.col("g").asc(), F.col("i").asc()], {"sum": "w"}, "g").collect()
    assert {(r.g, r.i): r["sum"] for r in got if r.g != "b"} == (
        {(None, i): i + 1 for i in range(50)} | {("a", i): 2 * i + 2 for i in range(400)}
    )
    assert {r["sum"] for r in got if r.g == "b" and r.i == 2} == {3}
