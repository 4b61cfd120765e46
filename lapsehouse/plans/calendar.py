"""The calendar dimension: one row per day of the warehouse calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsehouse.functions.calendar import CALENDAR_END, CALENDAR_START, date_key, is_weekend, month_name
from lapsehouse.operators.merge import insert_missing


def calendar_days(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END, pad_month: bool = True
) -> DataFrame:
    """Days from ``start`` to ``end`` inclusive with key, year, month and weekend flag.

    The row count is fixed by the range (1,096 days by default), so the
    table is safe to broadcast to every task.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("short").alias("year"),
        F.month(d).cast("short").alias("month_number"),
        month_name(d, pad_month).alias("month_name"),
        is_weekend(d).alias("is_weekend"),
    )


def extend_calendar(current: DataFrame, start: date, end: date, pad_month: bool = True) -> DataFrame:
    """Add the days of ``start``..``end`` missing from ``current``; existing days stay."""
    return insert_missing(current, calendar_days(current.sparkSession, start, end, pad_month), ["date_key"])


def build_calendar(spark: SparkSession, tables_dir: str | None = None) -> DataFrame:
    """The warehouse calendar, 2024-01-01 to 2026-12-31."""
    return calendar_days(spark)
