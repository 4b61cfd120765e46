"""Reports over the analytical lapse view and the client feed.

Every report is an aggregation over the star view's rows (each resolved
lapse; repeated deliveries count as separate lapses). Aggregations combine
rows map-side before shuffling, so a product or client that carries a large
share of the lapses does not overload a task; distinct counts are expanded
into two aggregation levels by Catalyst for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsehouse.functions.money import VALID
from lapsehouse.operators.materialize import materialize
from lapsehouse.plans.calendar import calendar_days
from lapsehouse.plans.clients import newest_parsed
from lapsehouse.plans.facts import analytical_rows, analytical_totals, current_dimensions, known_dimensions
from lapsehouse.sources.tables import read_table

#: Relative accuracy parameter of ``percentile_approx`` (rank error about n / 10,000).
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Share of all lapse rows above which a client is a heavy hitter.
HEAVY_HITTER_SHARE = 0.001
TOP_PRODUCTS = 10


def _premium_total():
    return F.sum("premium_amount").alias("premium_total")


def _added_up():
    """Lapses and premium from rows that hold totals."""
    return F.sum("lapses").alias("lapses"), F.sum("premium_total").cast("decimal(24,2)").alias("premium_total")


def monthly_lapses_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses, lapsed premium and distinct clients per month and product."""
    rows = analytical_totals(spark, tables_dir, known_dimensions(spark, tables_dir))
    return rows.groupBy("year", "month_number", "product_code").agg(
        *_added_up(), F.count_distinct("client_id").alias("clients")
    )


def premium_at_risk_by_province_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapsed premium and average premium per lapse, per client province and product tier."""
    rows = analytical_rows(spark, tables_dir)
    agg = rows.groupBy("province", "tier").agg(
        F.count(F.lit(1)).alias("lapses"), _premium_total(), F.count("premium_amount").alias("_priced")
    )
    return agg.select(
        "province", "tier", "lapses", "premium_total",
        F.when(F.col("_priced") > 0, F.col("premium_total").cast("double") / F.col("_priced")).alias("avg_premium"),
    )


def weekend_lapse_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lapses on weekend days, per month."""
    rows = analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir))
    agg = rows.groupBy("year", "month_number").agg(
        F.count(F.lit(1)).alias("lapses"), F.count_if("is_weekend").alias("weekend_lapses")
    )
    return agg.withColumn("weekend_share", F.col("weekend_lapses") / F.col("lapses"))


def lapse_status_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses per month and delivered status text, with the status's share of the month."""
    rows = analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir))
    agg = rows.groupBy("year", "month_number", "lapse_status").agg(F.count(F.lit(1)).alias("lapses"))
    # The aggregate has a handful of statuses per month; the window is small.
    month = Window.partitionBy("year", "month_number")
    return agg.withColumn("share", F.col("lapses") / F.sum("lapses").over(month))


def top_products_by_lapsed_premium(spark: SparkSession, tables_dir: str, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` products with the most premium on rows whose status is 'lapsed'."""
    rows = analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir)).filter(F.lower(F.trim(F.col("lapse_status"))) == "lapsed")
    agg = rows.groupBy("product_code").agg(
        F.first("product_name").alias("product_name"),
        F.first("tier").alias("tier"),
        F.count(F.lit(1)).alias("lapses"),
        _premium_total(),
    ).filter(F.col("premium_total").isNotNull())
    top = agg.orderBy(F.col("premium_total").desc(), F.col("product_code").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("premium_total").desc(), F.col("product_code").asc()))
    )
    return ranked.select("rank", "product_code", "product_name", "tier", "lapses", "premium_total")


def repeat_lapse_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies on two or more view rows, with their first and last lapse day and statuses."""
    rows = analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir)).filter(F.col("policy_id").isNotNull())
    agg = rows.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("lapses"),
        F.count_distinct("full_date").alias("distinct_days"),
        F.min("full_date").alias("first_lapse"),
        F.max("full_date").alias("last_lapse"),
        F.array_sort(F.collect_set("lapse_status")).alias("statuses"),
    )
    return agg.filter(F.col("lapses") >= 2)


def client_lapse_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: dimension attributes, lapses, premium, distinct products, first and last lapse."""
    rows = analytical_totals(spark, tables_dir)
    return rows.groupBy("client_id").agg(
        F.first("client_name").alias("client_name"),
        F.first("province").alias("province"),
        F.first("income").alias("income"),
        F.first("income_imputed").alias("income_imputed"),
        *_added_up(),
        F.count_distinct("product_code").alias("products"),
        F.min("full_date").alias("first_lapse"),
        F.max("full_date").alias("last_lapse"),
    )


def income_band(income):
    """Income band label of a money column; 'unknown' for NULL."""
    return (
        F.when(income.isNull(), F.lit("unknown"))
        .when(income < 20000, F.lit("under 20000"))
        .when(income < 50000, F.lit("20000-49999"))
        .when(income < 100000, F.lit("50000-99999"))
        .otherwise(F.lit("100000 and over"))
    )


def income_band_lapses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses, clients and premium per income band, imputed and reported incomes apart."""
    rows = analytical_totals(spark, tables_dir).withColumn("income_band", income_band(F.col("income")))
    lapses, premium = _added_up()
    return rows.groupBy("income_band", "income_imputed").agg(
        lapses, F.count_distinct("client_id").alias("clients"), premium
    )


def inactive_product_lapses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses recorded against products marked inactive."""
    rows = analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir)).filter(~F.col("is_active"))
    return rows.groupBy("product_code").agg(
        F.first("product_name").alias("product_name"),
        F.count(F.lit(1)).alias("lapses"),
        _premium_total(),
        F.max("full_date").alias("last_lapse"),
    )


def province_lapse_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients on file, lapsing clients and lapses per thousand clients, per province."""
    dimensions = current_dimensions(spark, tables_dir)
    on_file = dimensions[0].groupBy("province").agg(F.count(F.lit(1)).alias("clients"))
    lapsing = analytical_totals(spark, tables_dir, dimensions).groupBy(F.col("province").alias("_p")).agg(
        F.count_distinct("client_id").alias("lapsing_clients"), F.sum("lapses").alias("lapses")
    )
    joined = on_file.join(lapsing, on_file["province"].eqNullSafe(lapsing["_p"]), "left")
    return joined.select(
        "province",
        "clients",
        F.coalesce("lapsing_clients", F.lit(0)).cast("long").alias("lapsing_clients"),
        F.coalesce("lapses", F.lit(0)).cast("long").alias("lapses"),
        (F.lit(1000.0) * F.coalesce("lapses", F.lit(0)) / F.col("clients")).alias("lapses_per_1000"),
    )


def daily_lapse_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses and premium per calendar day, days without lapses included."""
    per_day = analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir)).groupBy(F.col("full_date").alias("_d")).agg(
        F.count(F.lit(1)).alias("lapses"), _premium_total()
    )
    days = calendar_days(spark)
    joined = days.join(per_day, days["full_date"] == per_day["_d"], "left")
    return joined.select(
        "date_key", "full_date", "is_weekend",
        F.coalesce("lapses", F.lit(0)).cast("long").alias("lapses"), "premium_total",
    )


# -- approximate profiles ----------------------------------------------------
def approx_province_income_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of known incomes per province (exact count), from a mergeable sketch."""
    newest = newest_parsed(read_table(spark, tables_dir, "client_records")).filter(
        F.col("income_outcome") == VALID
    )
    return newest.groupBy("province").agg(
        F.count(F.lit(1)).alias("known_incomes"),
        F.percentile_approx("income_value", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )


def approx_distinct_clients_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses and an approximate distinct-client count (HyperLogLog++) per product."""
    rows = analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir))
    return rows.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("lapses"),
        F.approx_count_distinct("client_id", DISTINCT_RSD).cast("double").alias("approx_clients"),
    )


def approx_premium_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of premium per product tier."""
    rows = analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir)).filter(F.col("premium_amount").isNotNull())
    q = F.percentile_approx("premium_amount", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    agg = rows.groupBy("tier").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "tier", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))]
    )


def approx_top_lapsing_clients(spark: SparkSession, tables_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Clients on at least ``share`` of all lapse rows with a client id.

    Counts per client are combined map-side, and the total comes from the
    same per-client table, so the report costs one aggregation. The counts
    reported are exact, which is within any approximation bound.
    """
    lapses = read_table(spark, tables_dir, "lapse_records").filter(F.col("client_id").isNotNull())
    per_client = lapses.groupBy("client_id").agg(F.count(F.lit(1)).alias("approx_lapses"))
    total = per_client.agg(F.sum("approx_lapses").alias("_n")).withColumn("_g", F.lit(0))
    joined = per_client.withColumn("_g", F.lit(0)).join(F.broadcast(total), "_g")
    return joined.filter(F.col("approx_lapses") >= F.lit(share) * F.col("_n")).select("client_id", "approx_lapses")


def reinstatement_rates(rows: DataFrame) -> DataFrame:
    """Per product and month of a policy's first lapse: lapsed policies and how many came back.

    A policy lapses on its first view row whose status, trimmed, is 'lapsed'
    ignoring case; it is reinstated when a later day of the same policy and
    product has status 'reinstated'. Each policy and product is one
    aggregate row (combined map-side), so no policy's history is gathered in
    one place.
    """
    status = F.lower(F.trim(F.col("lapse_status")))
    per_policy = rows.filter(F.col("policy_id").isNotNull()).groupBy("policy_id", "product_code").agg(
        F.min(F.when(status == "lapsed", F.col("full_date"))).alias("_first_lapse"),
        F.max(F.when(status == "reinstated", F.col("full_date"))).alias("_last_reinstated"),
    ).filter(F.col("_first_lapse").isNotNull())
    came_back = F.coalesce(F.col("_last_reinstated") > F.col("_first_lapse"), F.lit(False))
    agg = per_policy.groupBy(
        F.year("_first_lapse").cast("short").alias("year"),
        F.month("_first_lapse").cast("short").alias("month_number"),
        "product_code",
    ).agg(F.count(F.lit(1)).alias("lapsed_policies"), F.count_if(came_back).alias("reinstated_policies"))
    return agg.withColumn("reinstatement_rate", F.col("reinstated_policies") / F.col("lapsed_policies"))


def lapse_reinstatement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lapsed policies later reinstated, per product and month of first lapse."""
    return reinstatement_rates(analytical_rows(spark, tables_dir, known_dimensions(spark, tables_dir)))


def premium_at_risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses and lapsed premium per province and month, with rolling totals of three months; quiet months included."""
    rows = analytical_rows(spark, tables_dir)
    month = F.make_date("year", "month_number", F.lit(1)).alias("month")
    totals = materialize(rows.groupBy("province", month).agg(F.count(F.lit(1)).alias("n"), _premium_total()))
    months = F.explode(F.sequence(F.lit("2024-01-01").cast("date"), F.lit("2026-12-01").cast("date"), F.expr("interval 1 month")))
    grid = totals.select(F.col("province").alias("p")).distinct().select("p", months.alias("m"))
    filled = grid.join(totals, F.col("p").eqNullSafe(F.col("province")) & (F.col("m") == F.col("month")), "left")
    recent = Window.partitionBy("p").orderBy("m").rowsBetween(-2, 0)
    lapses = F.coalesce("n", F.lit(0)).cast("long")
    return filled.select(
        F.col("p").alias("province"),
        F.col("m").alias("month"),
        lapses.alias("lapses"),
        F.col("premium_total").cast("decimal(24,2)").alias("premium_total"),
        F.sum(lapses).over(recent).alias("lapses_3m"),
        F.sum("premium_total").over(recent).cast("decimal(24,2)").alias("premium_3m"),
    )
