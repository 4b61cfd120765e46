"""Distributed, reproducible row numbering.

A global ``row_number()`` window without ``PARTITION BY`` runs in a single
task, and a window partitioned by a key runs each key in one task, which
fails when one key holds a large share of the rows. These operators number
rows in a total order with work spread over all tasks:

1. range-partition the rows on the full sort order (a hot key is split
   across partitions by its later sort columns) and sort each partition;
2. tag each row with its partition and its position inside it, and write
   the result once to the checkpoint folder, so that the passes below see
   exactly the same numbers whatever executors are lost;
3. count the rows of each partition (one row per partition reaches the
   driver, a bound set by the partition count, not by the data);
4. add the cumulative count of earlier partitions to each row's position.

The numbers depend only on the data and the order, never on how the data
was split, so reruns give identical keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize

#: monotonically_increasing_id keeps the row index within its partition in the low 33 bits.
_POSITION_BITS = 33
#: Tasks that one job's ids have room for.
_MAX_TASKS = 1 << 22


def with_unique_ids(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Add the unique id ``name``, above ``start``, to rows that are about to be stored.

    An id joins a row's position in its task with the task's number, so no
    sort, shuffle or count is needed. Ids have gaps and follow no order. They
    are fixed once the rows are written: give them in the writing pass and
    read them back from there.
    """
    place = df.withColumn("_place", F.monotonically_increasing_id())
    position = F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    task = F.shiftright("_place", _POSITION_BITS)
    return place.withColumn(name, position * _MAX_TASKS + task + F.lit(start + 1).cast("long")).drop("_place")


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "row_number",
    start: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order_by``.

    ``order_by`` should be a total order; rows that tie are numbered in an
    arbitrary but consistent order, which is harmless when tied rows are
    identical copies. Only the columns ``keep`` are stored and returned
    (default: all).
    """
    # The row's position in the input breaks ties last, so that even identical
    # copies have distinct sort keys and a mass of them is split over partitions.
    order = list(order_by) + [F.col("_input_pos")]
    ordered = (
        df.withColumn("_input_pos", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POSITION_BITS)
    tagged = ordered.select(*(df.columns if keep is None else keep), pid.alias("_pid"), position.alias("_pos"))
    stored = materialize(tagged)
    # One row per partition reaches the driver.
    counts = dict(stored.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = (
        F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
        if offsets
        else F.lit(0).cast("long")
    )
    numbered = stored.withColumn(name, F.lit(start).cast("long") + offset + F.col("_pos") + 1)
    return numbered.drop("_pid", "_pos")


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    rank_name: str = "rank",
    size_name: str | None = None,
) -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... following ``order_by``.

    Equivalent to ``row_number() OVER (PARTITION BY group ORDER BY ...)``,
    but a group larger than one task can hold is still split: rows are
    numbered globally in (group, order) order, and each row's rank is its
    global number minus the first number of its group. The per-group
    minimum comes from a partial aggregation, so hot groups are combined
    map-side before the shuffle. ``size_name`` optionally adds the group's
    row count.
    """
    numbered = number_rows(
        df, [F.col(c).asc_nulls_first() for c in group_cols] + list(order_by), "_global"
    )
    firsts = numbered.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group_cols]).agg(
        F.min("_global").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    joined = numbered.join(firsts, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols])
    out = joined.select(
        *df.columns,
        (F.col("_global") - F.col("_first") + 1).cast("int").alias(rank_name),
        *([F.col("_size").cast("int").alias(size_name)] if size_name else []),
    )
    return out
