"""Lapses across a client's policies and over time: policies lapsed at once, subtotals, rolling counts, durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsehouse.functions.calendar import CALENDAR_END
from lapsehouse.functions.text import normalize_code
from lapsehouse.operators.materialize import materialize
from lapsehouse.plans.calendar import calendar_days
from lapsehouse.plans.facts import analytical_rows, analytical_totals, current_products, known_dimensions
from lapsehouse.plans.history import lapse_spells
from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse

#: Registers of a daily sketch are 2 to this power; distinct counts are then off by 0.8% in the standard deviation.
SKETCH_BITS = 14
#: Days that the rolling counts cover.
ROLLING_DAYS = {"clients_30d": 30, "clients_365d": 365}


def concurrent_lapses(spells: DataFrame) -> DataFrame:
    """The first day on which most of each client's policies were lapsed, for clients with two or more at once.

    ``spells`` hold ``client_id``, ``policy_id``, ``lapsed_on`` and ``reinstated_on``.
    No two spells are compared: each adds one policy on its first day and takes one
    away on its last, and the running sum per client and day is the number lapsed. So
    a client has at most one row for each day, however many policies it has.
    """
    lasting = materialize(spells.filter("reinstated_on is null or reinstated_on > lapsed_on"))
    begun = lasting.select("client_id", F.col("lapsed_on").alias("day"), F.lit(1).alias("change"))
    ended = lasting.filter("reinstated_on is not null").select("client_id", "reinstated_on", F.lit(-1))
    changes = begun.union(ended).groupBy("client_id", "day").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("client_id").orderBy("day")
    counts = changes.select("client_id", "day", F.sum("change").over(so_far).alias("policies"))
    first_peak = F.max(F.struct("policies", F.datediff(F.lit("1970-01-01"), "day"), "day"))
    peaks = counts.groupBy("client_id").agg(first_peak.alias("peak")).filter("peak.policies >= 2")
    peaks = materialize(peaks.select("client_id", F.col("peak.policies").alias("peak_policies"), F.col("peak.day").alias("peak_on")))
    open_then = (F.col("lapsed_on") <= F.col("peak_on")) & (F.col("reinstated_on").isNull() | (F.col("reinstated_on") > F.col("peak_on")))
    return lasting.join(peaks, "client_id").filter(open_then).groupBy("client_id", "peak_policies", "peak_on").agg(
        F.array_sort(F.collect_set("policy_id")).alias("policies")
    )


def clients_with_concurrent_lapses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients who had several policies lapsed at the same time, with the day when most were."""
    known = read_table(spark, tables_dir, "client_records").select("client_id").distinct()
    spells = lapse_spells(read_table(spark, tables_dir, "lapse_records"), "client_id")
    return concurrent_lapses(spells.join(known, "client_id", "left_semi"))


def lapse_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses, clients and premium for every combination of province, tier and month, with all subtotals.

    A flag tells a total over all values of a column from the group of rows where the column is NULL.
    """
    month = F.trunc("full_date", "month").alias("month")
    per_client = analytical_totals(spark, tables_dir).groupBy("province", "tier", month, "client_id").agg(
        F.sum("lapses").alias("lapses"), F.sum("premium_total").alias("premium_total")
    )
    return client_cube(per_client)


def client_cube(per_client: DataFrame) -> DataFrame:
    """The cube over ``per_client``, which has one row for each client, tier and month, with the client's one province.

    A client counts once at every level: in the first of its rows, of its rows in a
    tier, or of those in a month. These marks add up like lapses, so clients are
    sorted a few times, but never repeated for each level.
    """
    def is_first(within: list[str], order: list[str]) -> Column:
        return (F.row_number().over(Window.partitionBy("client_id", *within).orderBy(*order)) == 1).cast("long")

    # How many rows count for a client, by whether tiers and months are totalled.
    marked = per_client.repartition("client_id").withColumn("in_all", is_first([], ["tier", "month"]))
    marked = marked.withColumn("in_tier", is_first(["tier"], ["month"])).withColumn("in_month", is_first(["month"], ["tier"]))
    cells = marked.groupBy("province", "tier", "month").agg(
        F.count(F.lit(1)).alias("in_cell"), *(F.sum(c).alias(c) for c in ("in_all", "in_tier", "in_month", "lapses", "premium_total"))
    )
    levels = {"all_provinces": "province", "all_tiers": "tier", "all_months": "month"}
    cube = cells.cube(*levels.values()).agg(
        *((F.grouping(column) == 1).alias(flag) for flag, column in levels.items()),
        *(F.sum(c).alias(c) for c in ("in_cell", "in_all", "in_tier", "in_month", "lapses")),
        F.sum("premium_total").cast("decimal(24,2)").alias("premium_total"),
    )
    clients = F.when(F.col("all_tiers") & F.col("all_months"), F.col("in_all")).when(F.col("all_months"), F.col("in_tier"))
    clients = clients.when(F.col("all_tiers"), F.col("in_month")).otherwise(F.col("in_cell")).alias("clients")
    return cube.select(*levels.values(), *levels, "lapses", clients, "premium_total")


# -- distinct clients over any range of days -------------------------------------
def add_daily_clients(wh: Warehouse, lapses: DataFrame, delivery: str) -> None:
    """Store one sketch of the lapsing clients for each day of ``lapses(full_date, client_id)``.

    The sketches of a ``delivery`` are kept beside those of earlier ones, whose
    lapses aren't read again. Storing a delivery twice changes nothing.
    """
    sketch = F.hll_sketch_agg("client_id", F.lit(SKETCH_BITS)).alias("clients")
    wh.replace_run(lapses.groupBy("full_date").agg(sketch), "daily_clients", delivery)


def distinct_clients(sketches: DataFrame, first: str, last: str) -> float:
    """Estimate from the stored ``sketches`` how many different clients lapsed from day ``first`` to ``last``."""
    days = sketches.filter(F.col("full_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("clients"))).first()[0] or 0)


def _either(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def rolling_clients(sketches: DataFrame) -> DataFrame:
    """For every calendar day, the estimated number of different clients in the ranges :data:`ROLLING_DAYS` that end there.

    Sketches of 1, 2, 4 ... days are each united from two of half the length. Any
    range is two of these, which may overlap, as a client counts once. The calendar
    has a fixed number of days, so one task can hold their sketches.
    """
    stored = sketches.groupBy("full_date").agg(F.hll_union_agg("clients").alias("clients"))
    days = calendar_days(sketches.sparkSession).select("full_date").join(stored, "full_date", "left")
    order = Window.orderBy("full_date")
    length, united = 1, days
    estimates = []
    for name, wanted in sorted(ROLLING_DAYS.items(), key=lambda item: item[1]):
        while 2 * length <= wanted:
            united = united.withColumn("clients", _either(F.col("clients"), F.lag("clients", length).over(order)))
            length *= 2
        whole = _either(F.col("clients"), F.lag("clients", wanted - length).over(order)) if wanted > length else F.col("clients")
        united = united.withColumn(name, F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).cast("double"))
        estimates.append(name)
    return united.select("full_date", *estimates)


def rolling_lapsing_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different clients lapsed in the last 30 and 365 days, for every day, from stored daily sketches."""
    wh = Warehouse.for_inputs(spark, tables_dir)
    add_daily_clients(wh, analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir)), "all")
    return rolling_clients(wh.read("daily_clients").filter("run_id = 'all'"))


# -- how long lapses last -----------------------------------------------------------
def duration_curve(spells: DataFrame, group: str) -> DataFrame:
    """The share of spells in each ``group`` that last longer than each number of days (Kaplan-Meier).

    ``spells`` hold ``days`` and ``ended``; those that didn't end were watched for
    ``days``. They count as long as they were watched, instead of being left out.
    """
    per_day = spells.groupBy(group, "days").agg(F.count(F.lit(1)).alias("spells"), F.count_if("ended").alias("reinstated"))
    later = Window.partitionBy(group).orderBy(F.desc("days"))
    ends = per_day.withColumn("at_risk", F.sum("spells").over(later)).filter("reinstated > 0")
    so_far = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ends.select(
        group, "days", "at_risk", "reinstated", F.product(1 - F.col("reinstated") / F.col("at_risk")).over(so_far).alias("still_lapsed")
    )


def lapse_duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product tier, the share of lapsed policies not yet reinstated after each number of days."""
    cut = F.lit(CALENDAR_END)
    spells = lapse_spells(read_table(spark, tables_dir, "lapse_records"), "product_code").filter(F.col("lapsed_on") <= cut)
    ended = F.coalesce(F.col("reinstated_on") <= cut, F.lit(False))
    watched = spells.select(
        normalize_code(F.col("product_code")).alias("product_code"),
        ended.alias("ended"),
        F.datediff(F.when(ended, F.col("reinstated_on")).otherwise(cut), "lapsed_on").alias("days"),
    )
    tiers = current_products(spark, tables_dir).select("product_code", "tier")
    return duration_curve(watched.join(tiers, "product_code", "left"), "tier")
