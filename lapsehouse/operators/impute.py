"""Fill missing money values with a group median, falling back to the overall median."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.joins import small_side
from lapsehouse.operators.median import medians_with_overall

PROVINCE, NATIONAL = "province", "national"


def fill_values(
    known: DataFrame,
    value_col: str,
    group_col: str,
    min_count: int = 30,
) -> tuple[DataFrame, DataFrame]:
    """Median tables used to fill gaps.

    Returns ``(per_group, overall)``: ``per_group`` has one row per group
    value with ``known``, ``median`` and ``qualifies`` (at least
    ``min_count`` known values and a non-NULL group); ``overall`` has
    exactly one row with ``known`` and ``median`` over all known values.
    """
    per_group, overall = medians_with_overall(known, value_col, group_col)
    per_group = per_group.withColumn("qualifies", (F.col("known") >= min_count) & F.col(group_col).isNotNull())
    return per_group, overall


def impute_median(
    df: DataFrame,
    value_col: str,
    group_col: str,
    known: Column,
    min_count: int = 30,
    flag_col: str | None = None,
    basis_col: str | None = None,
) -> DataFrame:
    """Fill NULL ``value_col`` with its group's median, or the overall median.

    The medians and counts are taken over rows where ``known`` holds and
    ``value_col`` is not NULL. A group qualifies for its own median with at
    least ``min_count`` known values; a NULL group never qualifies. Rows
    that already have a value keep it. ``flag_col`` (if given) becomes true
    on filled rows, including rows left NULL because nothing is known, and
    ``basis_col`` (if given) names the median used.

    The per-group table has one row per distinct group and the overall
    table exactly one row; both are joined to the gaps only.
    """
    per_group, overall = fill_values(df.filter(known), value_col, group_col, min_count)
    # One row per group value: small, so the gaps are not shuffled by a possibly hot group.
    qualified = small_side(
        per_group.filter("qualifies").select(F.col(group_col).alias("_grp"), F.col("median").alias("_grp_median"))
    )
    overall = overall.select(F.lit(0).alias("_one"), F.col("median").alias("_all_median"))
    gaps = df.filter(F.col(value_col).isNull())
    filled = (
        gaps.join(qualified, gaps[group_col] == qualified["_grp"], "left")
        .withColumn("_one", F.lit(0))
        .join(F.broadcast(overall), "_one", "left")
    )
    basis = F.when(F.col("_grp_median").isNotNull(), F.lit(PROVINCE)).otherwise(F.lit(NATIONAL))
    filled = filled.withColumn(value_col, F.coalesce("_grp_median", "_all_median"))
    if basis_col:
        filled = filled.withColumn(basis_col, basis)
    if flag_col:
        filled = filled.withColumn(flag_col, F.lit(True))
    kept = df.filter(F.col(value_col).isNotNull())
    if basis_col:
        kept = kept.withColumn(basis_col, F.lit(None).cast("string"))
    out_cols = df.columns + ([basis_col] if basis_col and basis_col not in df.columns else [])
    return kept.select(*out_cols).unionByName(filled.select(*out_cols))
