"""Runs of equal values in each key's ordered rows: versions of a record, spells of a status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize
from lapsehouse.operators.numbering import number_rows


def value_runs(df: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str], at: str) -> DataFrame:
    """One row for each run of consecutive rows of a ``key`` with equal ``values``; NULL equals NULL.

    Returns ``key``, ``run`` (1, 2, 3 ... per key), ``values``, ``begins_at``
    (``at`` of the run's first row), ``ends_at`` (``begins_at`` of the key's next
    run, NULL for the last) and ``rows``. ``key`` must not be NULL, and
    ``order_by`` should be a total order within it.

    Rows are numbered over all keys and each meets its neighbour in a join on
    that number, so a key with a large share of the rows is spread over all tasks.
    Runs are then numbered alike: the next one, of whatever key, begins where a
    run's rows end. What only serves the order is left behind after the first sort.
    """
    used = list(dict.fromkeys([key, *values, at]))
    ordered = df.select(*dict.fromkeys([*used, *order_by]))
    rows = number_rows(ordered, [F.col(c) for c in (key, *order_by)], "_n", keep=used)
    before = rows.select(F.col("_n") + 1, F.struct(key, *values)).toDF("_n", "_before")
    starts = rows.join(before, "_n", "left").filter(~F.struct(key, *values).eqNullSafe(F.col("_before"))).drop("_before")
    runs = number_rows(starts, [F.col("_n")], "_run")
    following = runs.select(F.col("_run") - 1, key, at, "_n").toDF("_run", "_next_key", "_next_at", "_next")
    firsts = materialize(runs.groupBy(key).agg(F.min("_run").alias("_first")))  # so that a hot key's runs can be split in the join
    end = rows.agg(F.max("_n") + 1).first()[0]
    return runs.join(following, "_run", "left").join(firsts, key).select(
        key, (F.col("_run") - F.col("_first") + 1).cast("int").alias("run"), *values, F.col(at).alias("begins_at"),
        F.when(F.col("_next_key") == F.col(key), F.col("_next_at")).alias("ends_at"),
        (F.coalesce("_next", F.lit(end)) - F.col("_n")).alias("rows"),
    )
