"""Exact medians of money per group, with bounded memory per task.

Spark's ``percentile`` keeps every distinct value of a group in one task,
and the national median is a single group over every client. Here the
k-th smallest value of a group is found by three rounds of counting:

* values are integer cents, so ``|v| < 2**47`` for ``decimal(14,2)``;
* round 1 counts values per (group, ``v >> 32``), round 2 per
  (group, ``v >> 16``) inside the bucket chosen in round 1, round 3 per
  exact value inside the bucket chosen in round 2;
* a round has at most 2**16 buckets per group and search range, so the
  running count over buckets is a small window, and every count is a
  partial aggregation that combines rows before the shuffle.

The median interpolates the two middle values and is rounded half away
from zero to whole cents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize
from lapsehouse.schemas import MONEY

_SHIFTS = (32, 16, 0)
_BUCKET_BITS = 16
_FULL_RANGE = (-(1 << 48), (1 << 48) - 1)


def _same(cols: Sequence[str], prefix: str):
    return [F.col(c).eqNullSafe(F.col(prefix + c)) for c in cols]


def kth_values(
    values: DataFrame,
    group_cols: Sequence[str],
    targets: DataFrame,
    shifts: Sequence[int] = _SHIFTS,
) -> DataFrame:
    """The value of rank ``_rank`` (1-based, ascending) for each target.

    ``values``: group columns and ``_v`` (long, non-NULL).
    ``targets``: group columns, ``_target`` (an id) and ``_rank``.
    ``shifts`` are the bucket widths (as bit shifts) of the rounds; the first
    must cover the whole value range in at most 2**16 buckets and the last
    must be 0.
    Returns group columns, ``_target`` and ``_value``.
    """
    group_cols = list(group_cols)
    keys = group_cols + ["_target"]
    state = targets.withColumn("_lo", F.lit(_FULL_RANGE[0])).withColumn("_hi", F.lit(_FULL_RANGE[1]))
    candidates = values.withColumn("_lo", F.lit(_FULL_RANGE[0]))
    for turn, shift in enumerate(shifts):
        if turn:
            # The search ranges of a group are either equal or disjoint, so each
            # value meets at most one of them.
            ranges = state.select(*[F.col(c).alias("_r" + c) for c in group_cols], "_lo", "_hi").distinct()
            candidates = values.join(ranges, _same(group_cols, "_r")).filter(
                F.col("_v").between(F.col("_lo"), F.col("_hi"))
            )
        hist = (
            candidates.select(*group_cols, "_lo", F.shiftright(F.col("_v"), shift).alias("_b"))
            .groupBy(*group_cols, "_lo", "_b")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        w = Window.partitionBy(*group_cols, "_lo").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        cum = hist.withColumn("_cum", F.sum("_n").over(w))
        wanted = state.select(*[F.col(c).alias("_s" + c) for c in keys + ["_lo"]], "_rank")
        picked = cum.join(wanted, _same(group_cols + ["_lo"], "_s")).filter(
            (F.col("_cum") - F.col("_n") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum"))
        )
        # At most two rows per group: materialised so that the next round
        # reads it as a small table instead of re-planning this round.
        state = materialize(
            picked.select(
                *[F.col("_s" + c).alias(c) for c in keys],
                (F.col("_rank") - (F.col("_cum") - F.col("_n"))).alias("_rank"),
                F.shiftleft(F.col("_b"), shift).alias("_lo"),
                (F.shiftleft(F.col("_b") + 1, shift) - 1).alias("_hi"),
            )
        )
    return state.select(*keys, F.col("_lo").alias("_value"))


def _shifts_for(lo: int | None, hi: int | None) -> list[int]:
    """Rounds needed for values in ``[lo, hi]``: start at the narrowest covering width."""
    if lo is None:
        return [0]
    for start in (0, 16, 32):
        if (hi >> start) - (lo >> start) < (1 << _BUCKET_BITS):
            return list(range(start, -1, -_BUCKET_BITS))
    return list(_SHIFTS)


def group_medians(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    count_name: str = "known",
    median_name: str = "median",
) -> DataFrame:
    """Exact median and count of the non-NULL money values per group.

    One row per group with at least one value; NULL group values form their
    own group. With no group columns the result is one row over all values,
    or no row when there are none (see :func:`overall_median`).
    """
    overall = not group_cols
    # Without groups, one literal group keeps every join an equi-join.
    group_cols = list(group_cols) or ["_g"]
    source = df.withColumn("_g", F.lit(0)) if overall else df
    # Every round reads the values, so they are computed and stored once.
    values = materialize(
        source.filter(F.col(value_col).isNotNull()).select(*group_cols, (F.col(value_col) * 100).cast("long").alias("_v"))
    )
    # One small job also gives the value range.
    stored = materialize(
        values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_count"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    )
    lo, hi = stored.agg(F.min("_lo"), F.max("_hi")).first()
    counts = stored.drop("_lo", "_hi")
    middle = F.explode(
        F.array(
            F.struct(F.lit(0).alias("_target"), F.floor((F.col("_count") + 1) / 2).cast("long").alias("_rank")),
            F.struct(F.lit(1).alias("_target"), F.ceil((F.col("_count") + 1) / 2).cast("long").alias("_rank")),
        )
    )
    targets = counts.select(*group_cols, middle.alias("_m")).select(*group_cols, "_m._target", "_m._rank")
    pairs = kth_values(values, group_cols, targets, _shifts_for(lo, hi)).groupBy(*group_cols).agg(F.sum("_value").alias("_twice"))
    # (a + b) / 2 in cents, rounded half away from zero.
    twice = F.col("_twice")
    cents = F.when(twice >= 0, F.floor((twice + 1) / 2)).otherwise(-F.floor((-twice + 1) / 2))
    medians = pairs.select(*group_cols, (cents.cast("decimal(20,0)") / 100).cast(MONEY).alias(median_name))
    if overall:
        return counts.join(F.broadcast(medians), "_g").select(F.col("_count").alias(count_name), F.col(median_name))
    medians = medians.select(*[F.col(c).alias("_m" + c) for c in group_cols], median_name)
    joined = counts.join(medians, _same(group_cols, "_m"))
    return joined.select(*group_cols, F.col("_count").alias(count_name), F.col(median_name))


def medians_with_overall(
    df: DataFrame, value_col: str, group_col: str, count_name: str = "known", median_name: str = "median"
) -> tuple[DataFrame, DataFrame]:
    """Per-group medians and the overall median, found in the same counting rounds.

    Each value is counted once for its group and once for the overall
    scope, so both results share every pass over the data. Returns
    ``(per_group, overall)`` as :func:`group_medians` and
    :func:`overall_median` would.
    """
    scopes = F.explode(
        F.array(
            F.struct(F.lit(0).alias("_scope"), F.col(group_col).alias("_grp")),
            F.struct(F.lit(1).alias("_scope"), F.lit(None).cast(df.schema[group_col].dataType).alias("_grp")),
        )
    )
    scoped = df.filter(F.col(value_col).isNotNull()).select(scopes.alias("_k"), value_col).select(
        "_k._scope", "_k._grp", value_col
    )
    both = group_medians(scoped, value_col, ["_scope", "_grp"], count_name, median_name)
    both = materialize(both)
    per_group = both.filter(F.col("_scope") == 0).select(F.col("_grp").alias(group_col), count_name, median_name)
    overall_rows = both.filter(F.col("_scope") == 1).select(F.lit(0).alias("_g"), count_name, median_name)
    one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
    overall = one.join(F.broadcast(overall_rows), "_g", "left").select(
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name), F.col(median_name)
    )
    return per_group, overall


def overall_median(df: DataFrame, value_col: str, count_name: str = "known", median_name: str = "median") -> DataFrame:
    """Exactly one row: count and median of all non-NULL values; NULL median when none."""
    one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
    med = group_medians(df, value_col, (), count_name, median_name).withColumn("_g", F.lit(0))
    return one.join(F.broadcast(med), "_g", "left").select(
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name), F.col(median_name)
    )
