"""Data-quality check results: one row per check, PASS at zero, FAIL otherwise.

A failing check is a result to record, never an exception.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """Name and texts of one check; ``fail_text`` holds ``{n}`` for the count."""

    name: str
    pass_text: str
    fail_text: str


#: The five checks of a warehouse run, in logging order.
NULL_INCOMES = Check(
    "Null incomes post-imputation",
    "All client incomes populated",
    "Found {n} clients with NULL income after imputation",
)
DUPLICATE_CLIENTS = Check(
    "Duplicate clients",
    "No duplicate client_ids found",
    "Found {n} duplicate client records",
)
ORPHAN_CLIENTS = Check(
    "Orphaned facts - missing clients",
    "All facts reference valid clients",
    "Found {n} facts with invalid client_key",
)
ORPHAN_PRODUCTS = Check(
    "Orphaned facts - missing products",
    "All facts reference valid products",
    "Found {n} facts with invalid product_key",
)
INVALID_DATES = Check(
    "Invalid dates in facts",
    "All fact dates are valid",
    "Found {n} facts with invalid/missing dates",
)
RUN_CHECKS = (NULL_INCOMES, DUPLICATE_CLIENTS, ORPHAN_CLIENTS, ORPHAN_PRODUCTS, INVALID_DATES)


def result_columns(check: Check, n: Column) -> list[Column]:
    """``check_name, status, rows_affected, description`` for a count ``n``."""
    before, after = check.fail_text.split("{n}")
    n = n.cast("long")
    return [
        F.lit(check.name).alias("check_name"),
        F.when(n == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        n.alias("rows_affected"),
        F.when(n == 0, F.lit(check.pass_text))
        .otherwise(F.concat(F.lit(before), n.cast("string"), F.lit(after)))
        .alias("description"),
    ]


def check_count(check: Check, rows: DataFrame) -> DataFrame:
    """Exactly one result row counting ``rows`` (also when ``rows`` is empty)."""
    return rows.agg(F.count(F.lit(1)).alias("_n")).select(*result_columns(check, F.col("_n")))


def checks_from_counts(counts: DataFrame, checks: dict[Check, str]) -> DataFrame:
    """One result row per check from a one-row table of counts (column per check)."""
    parts = [counts.select(*result_columns(check, F.col(col))) for check, col in checks.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
