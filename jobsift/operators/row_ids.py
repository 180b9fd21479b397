"""Dense, repeatable row numbers over a global order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order (plus a unique tiebreaker, so
even one hot key value spreads over many partitions), sorted within each
partition, and tagged with their partition and position.  The tagged frame
is stored once as Parquet in the shared checkpoint folder (see
``jobsift.session.materialize``), which fixes every row's position and lets
the counting pass read only the position column.  Per-partition row counts
(one row per range partition, a proven size bound) become running offsets
that are broadcast, so the rows aren't shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.joins import join_on_keys
from jobsift.session import materialize

# The position tag is monotonically_increasing_id(): partition index in the
# upper 31 bits, row index within the partition in the lower 33 bits.
_ROW_BITS = 33


def with_row_id(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "id",
    first: bool = True,
) -> DataFrame:
    """Add a bigint ``name`` numbering rows 1..N in ``order``, with no gaps.

    Rows tied on every order key get distinct numbers in an unspecified order,
    so callers add keys until tied rows are interchangeable.  The new column
    comes first when ``first`` is true, else last.
    """
    tie, pos = "__row_tie", "__row_pos"
    keys = list(order) + [F.col(tie).asc()]
    ranged = df.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*keys)
    tagged = materialize(
        ranged.sortWithinPartitions(*keys).withColumn(pos, F.monotonically_increasing_id()).drop(tie),
        "row-ids",
    )
    part = F.shiftright(F.col(pos), _ROW_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(
        F.count(F.lit(1)).alias("__rows"), F.min(pos).alias("__first")
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part",
        "__first",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("__part")).withColumn(
        name, (F.col("__offset") + F.col(pos) - F.col("__first") + 1).cast("bigint")
    )
    rest = [c for c in df.columns if c != name]
    cols = [name, *rest] if first else [*rest, name]
    return numbered.select(*cols)


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    weights: dict[str, Column | str],
    group: str | None = None,
) -> DataFrame:
    """Add one column per entry of ``weights``: the sum of that weight over all
    rows up to and including this one in the global ``order``.

    With a ``group`` column, which ``order`` has to start with, the sums restart
    with every group.  Only the group that a range partition begins with can have
    earlier rows elsewhere, so at most one sum per partition is carried over, and a
    group with most of the rows stays spread over its partitions.

    Same plan as :func:`with_row_id`: range partitions sorted on the order and
    stored once, running sums inside each partition (one range partition per
    task), and per-partition totals turned into offsets.  ``order``
    should be unique per row for a repeatable result; a weight of ``F.lit(1)``
    gives the row number.
    """
    tie, pos = "__run_tie", "__run_pos"
    keys = list(order) + [F.col(tie).asc()]
    w_cols = {name: f"__w_{i}" for i, name in enumerate(weights)}
    ranged = (
        df.withColumns({w_cols[n]: (F.col(w) if isinstance(w, str) else w) for n, w in weights.items()})
        .withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(*keys)
    )
    tagged = materialize(
        ranged.sortWithinPartitions(*keys)
        .withColumn(pos, F.monotonically_increasing_id())
        .drop(tie)
        .withColumn("__part", F.shiftright(F.col(pos), _ROW_BITS)),
        "running-totals",
    )
    groups = [] if group is None else [group]
    in_part = Window.partitionBy("__part", *groups).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumns({f"__local{c}": F.sum(c).over(in_part) for c in w_cols.values()})
    totals = tagged.groupBy("__part", *groups).agg(*[F.sum(c).alias(f"__total{c}") for c in w_cols.values()])
    before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__part",
        *groups,
        F.row_number().over(before.rowsBetween(Window.unboundedPreceding, 0)).alias("__nth"),
        *[F.sum(f"__total{c}").over(before).alias(f"__offset{c}") for c in w_cols.values()],
    ).where("__nth > 1")
    out = join_on_keys(local, F.broadcast(offsets), ["__part", *groups], "left")
    return out.select(
        *df.columns,
        *[(F.coalesce(f"__offset{c}", F.lit(0)) + F.col(f"__local{c}")).alias(n) for n, c in w_cols.items()],
    )


def with_running_total(df: DataFrame, order: Sequence[Column], weight: str, name: str = "running_total") -> DataFrame:
    """Running sum of the ``weight`` column over the global ``order``."""
    return with_running_totals(df, order, {name: weight})
