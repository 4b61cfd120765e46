"""Type 1 dimension maintenance: insert-if-absent, upsert and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize_observed
from lapsehouse.operators.numbering import number_rows


def insert_missing(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: add incoming rows whose key is new."""
    new_rows = incoming.join(current.select(*keys), list(keys), "left_anti")
    return current.unionByName(new_rows.select(*current.columns))


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE``: merge ``incoming`` onto ``current``.

    One row per key of either side. Keys on both sides take every column of
    ``update_cols`` from ``incoming``, NULL included; keys only in
    ``current`` keep their row; keys only in ``incoming`` are new. The
    ``keep_cols`` (such as a surrogate key) always come from ``current``
    and are NULL on new rows. A boolean ``_is_new`` column marks new keys.

    The choice between sides uses presence markers, not ``coalesce``, so an
    incoming NULL really overwrites an old value.
    """
    keys = list(keys)
    cur = current.select(*keys, *keep_cols, *update_cols).withColumn("_in_current", F.lit(True))
    inc = incoming.select(*keys, *[F.col(c).alias(f"_inc_{c}") for c in update_cols]).withColumn(
        "_in_incoming", F.lit(True)
    )
    joined = cur.join(inc, keys, "full_outer")
    from_incoming = F.col("_in_incoming").isNotNull()
    cols: list[Column] = [F.col(k) for k in keys]
    cols += [F.col(c) for c in keep_cols]
    cols += [F.when(from_incoming, F.col(f"_inc_{c}")).otherwise(F.col(c)).alias(c) for c in update_cols]
    cols.append(F.col("_in_current").isNull().alias("_is_new"))
    return joined.select(*cols)


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing surrogate key, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def assign_new_keys(
    df: DataFrame,
    key_col: str,
    is_new: Column,
    order_by: Sequence[Column],
    start: int | None = None,
) -> DataFrame:
    """Give rows where ``is_new`` holds the keys start+1, start+2, ... in ``order_by`` order.

    Other rows keep their key. ``start`` defaults to the largest key among
    the other rows (0 when there are none). The new rows are numbered with
    :func:`lapsehouse.operators.numbering.number_rows`, so keys do not
    depend on partitioning and never collide with existing keys.
    """
    # Materialised once so that the split below does not compute ``df`` twice;
    # the largest existing key is observed during the same write.
    flagged, seen = materialize_observed(
        df.withColumn("_new", is_new), F.max(F.when(~is_new, F.col(key_col))).alias("max_key")
    )
    if start is None:
        start = int(seen["max_key"]) if seen["max_key"] is not None else 0
    old = flagged.filter(~F.col("_new")).drop("_new")
    fresh = number_rows(flagged.filter(F.col("_new")).drop("_new"), order_by, "_key", start)
    fresh = fresh.withColumn(key_col, F.col("_key")).drop("_key")
    return old.unionByName(fresh.select(*old.columns))
