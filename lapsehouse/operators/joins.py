"""Joins of facts to dimensions, whose small sides Spark broadcasts by their size in bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize


def small_side(df: DataFrame) -> DataFrame:
    """Store a derived lookup table, so that Spark knows its size when it plans a join with it.

    Up to ``spark.sql.autoBroadcastJoinThreshold`` bytes it is broadcast;
    beyond, both sides are shuffled and adaptive execution splits hot keys.
    """
    return materialize(df)


def orphan_rows(facts: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, small: bool = False) -> DataFrame:
    """Facts whose key matches no dimension row (a left anti join); a NULL key is an orphan.

    ``small`` stores the dimension's keys first, see :func:`small_side`.
    """
    keys = dim.select(F.col(dim_key).alias("_dim_key"))
    if small:
        keys = small_side(keys)
    return facts.join(keys, fact_key == F.col("_dim_key"), "left_anti")
