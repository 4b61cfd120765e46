"""Deduplication: newest row per key, repeated keys, identical copies, archived losers.

"Newest row per key" is an aggregation, not a window: the maximum of a
struct that starts with the ordering columns. Aggregations combine rows
map-side before the shuffle, so a key holding a third of all rows costs
one small partial result per task instead of one huge sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct key: the row that sorts last by ``order_cols``.

    Ties on ``order_cols`` are broken by the remaining values, so the result
    is deterministic; identical copies are interchangeable. The output has
    the key columns followed by ``value_cols`` (default: every other column).
    """
    keys = list(keys)
    values = [c for c in (value_cols or df.columns) if c not in keys]
    packed = list(order_cols) + [c for c in values if c not in order_cols]
    newest = F.max(F.struct(*[F.col(c) for c in packed])).alias("_newest")
    return df.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_newest.{c}").alias(c) for c in values]
    )


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per distinct key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """``GROUP BY keys HAVING COUNT(*) > 1``: keys on two or more rows, with their counts."""
    return key_counts(df, keys, name).filter(F.col(name) > 1)


def duplicated_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs on two or more rows (a semi join).

    The keys are stored first: adaptive execution can't split a hot key where one
    side of the join comes straight from an aggregation.
    """
    return df.join(materialize(duplicate_keys(df, keys).select(*keys)), list(keys), "left_semi")


def exclude_rows(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (an anti join).

    Unlike SQL ``NOT IN``, a NULL key in ``other`` does not empty the result;
    keys should be a non-NULL row identity.
    """
    return df.join(other.select(*keys).distinct(), list(keys), "left_anti")


def distinct_with_copies(df: DataFrame, cols: Sequence[str], name: str = "copies") -> DataFrame:
    """Distinct rows over ``cols`` with how many times each occurs."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def copies_by_digest(df: DataFrame, keep: Sequence[str], name: str = "copies") -> DataFrame:
    """Distinct rows of ``df`` with how many times each occurs, reduced to the columns ``keep``.

    The other columns take part as a 64-bit digest, so that tasks hold short keys
    instead of whole rows. ``keep`` should identify a row: only rows that agree in
    it are ever told apart by their digests.
    """
    others = [F.col(c) for c in df.columns if c not in keep]
    # A digest passes over NULLs, so it also takes in where they are.
    digest = F.xxhash64(*others, *(c.isNull() for c in others))
    return df.groupBy(*keep, digest.alias("_digest")).agg(F.count(F.lit(1)).alias(name)).drop("_digest")


#: Copies of one row expanded by a single task; rows with more are cut into chunks first.
COPY_CHUNK = 100_000


def expand_copies(df: DataFrame, count_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (the column is dropped).

    Rows with at most ``chunk`` copies are expanded where they are. A row
    with more copies is first cut into chunks of ``chunk`` copies, the
    chunks are spread over tasks by a shuffle of those few rows, and each
    task expands its own chunks, so a single row repeated a vast number of
    times never lands in one task.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    few = df.filter(n <= chunk).withColumn("_copy", F.explode(F.sequence(F.lit(1), n.cast("int"))))
    many = df.filter(n > chunk)
    chunks = many.withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("int"))))
    chunks = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    spread = chunks.repartition(F.col("_chunk"), F.xxhash64(*cols))
    expanded = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))))
    return few.select(*cols).unionByName(expanded.select(*cols))


def losing_row_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    row_id_cols: Sequence[str],
) -> DataFrame:
    """Distinct rows with ``_lost``, how many of their copies lose to a newer row of their key.

    A distinct row loses all its copies, or all but one when it is the
    newest row of its key. Rows are collapsed with a partial aggregation
    first, so repeated copies cost one row each in the shuffle.
    """
    keys, row_ids = list(keys), list(row_id_cols)
    distinct = distinct_with_copies(df, df.columns, "_copies")
    newest = latest_by_key(df, keys, order_cols, row_ids).select(
        *keys, *[F.col(c).alias(f"_newest_{c}") for c in row_ids]
    )
    newest = materialize(newest)  # so that a hot key's rows can be split in the join
    joined = distinct.join(newest, keys)
    is_newest = F.lit(True)
    for c in row_ids:
        is_newest = is_newest & F.col(c).eqNullSafe(F.col(f"_newest_{c}"))
    lost = F.col("_copies") - F.when(is_newest, 1).otherwise(0)
    return joined.withColumn("_lost", lost).filter(F.col("_lost") > 0).select(*df.columns, "_lost")


def losing_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    row_id_cols: Sequence[str],
) -> DataFrame:
    """Every row except one copy of the newest row of its key.

    The result plus the newest rows equals the input, row for row.
    """
    return expand_copies(losing_row_counts(df, keys, order_cols, row_id_cols), "_lost")
