"""Lapse facts: resolve delivered lapse rows to calendar, client and product keys.

Every delivered row becomes one fact, repeats included; unresolved keys stay
NULL so that the checks can count them and the star view leaves them out.

``lapse_id`` is unique and given in the pass that writes the facts, without a
sort; files appended later get ids above all stored ones.

Joins: the client dimension grows with the data, so it is joined by a
shuffle on ``client_id`` (adaptive execution splits a hot client or a mass
of NULL ids); the product dimension is catalogue-sized and stored before the
join, so Spark broadcasts it if it is small; the calendar has 1,096 rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsehouse.functions.calendar import date_key, in_calendar, utc_date
from lapsehouse.functions.text import normalize_code
from lapsehouse.operators.dedup import copies_by_digest
from lapsehouse.operators.joins import orphan_rows, small_side
from lapsehouse.operators.materialize import materialize, stores_results
from lapsehouse.operators.numbering import with_unique_ids
from lapsehouse.operators.merge import max_key
from lapsehouse.plans.calendar import calendar_days
from lapsehouse.plans.clients import upsert_clients
from lapsehouse.plans.products import upsert_products
from lapsehouse.plans.staging import product_rows
from lapsehouse.runs import SCHEDULED_RUN, Run
from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse, publish_view

#: Calendar, client and product columns of the analytical view.
ATTRIBUTES = (
    "full_date", "year", "month_number", "month_name", "is_weekend",
    "client_id", "client_name", "income", "province", "income_imputed",
    "product_code", "product_name", "tier", "is_active",
)
#: Lapse rows delivered this many days or more after the lapse date are late.
LATE_AFTER_DAYS = 90


# -- dimensions the facts resolve against -----------------------------------
def current_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client dimension after this run's upsert.

    Its expensive parts (deduplicated and keyed rows, medians) are already
    materialised by the upsert, so reading it again costs a scan and a
    small join.
    """
    return upsert_clients(read_table(spark, tables_dir, "client_dim_state"), read_table(spark, tables_dir, "client_records"))


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension after this run's upsert."""
    state, lines = (read_table(spark, tables_dir, name) for name in ("product_dim_state", "product_lines"))
    return small_side(upsert_products(state, lines))


def current_client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids of the dimension after this run's upsert: stored ids and fed ids.

    Resolving whether a lapse has a client needs no keys or incomes, so
    this skips deduplication, key assignment and imputation. The ids are
    stored first: adaptive execution splits a hot client only in a join of
    two stored tables.
    """
    stored = read_table(spark, tables_dir, "client_dim_state").select("client_id")
    fed = read_table(spark, tables_dir, "client_records").select("client_id")
    return materialize(stored.unionByName(fed).distinct())


def current_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes of the dimension after this run's upsert: stored and exported codes."""
    stored = read_table(spark, tables_dir, "product_dim_state").select("product_code")
    exported = product_rows(read_table(spark, tables_dir, "product_lines")).select("product_code")
    return stored.unionByName(exported).distinct()


def current_dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The client and product dimensions after this run's upserts."""
    return current_clients(spark, tables_dir), current_products(spark, tables_dir)


def known_dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """:func:`current_dimensions` for reports that only ask whether a lapse has a client.

    The clients' names, provinces and incomes are NULL, which spares the
    deduplication, the keys and the imputation of all clients.
    """
    unknown = {c: F.lit(None).cast(t) for c, t in {"name": "string", "income": "decimal(14,2)", "province": "string", "income_imputed": "boolean"}.items()}
    clients = current_client_ids(spark, tables_dir).withColumns({"client_key": F.lit(0).cast("long"), **unknown})
    return clients, current_products(spark, tables_dir)


# -- resolution ---------------------------------------------------------
def resolve_lapses(lapses: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Lapse rows with their date key and the matching client and product rows.

    Adds ``lapse_date_key``; ``client_key``, ``client_name``, ``income``,
    ``province``, ``income_imputed`` of the client whose id equals the row's
    ``client_id``; ``product_key``, ``dim_product_code``, ``product_name``,
    ``tier``, ``is_active`` of the product whose code equals the row's code
    trimmed and upper-cased. Unmatched rows keep NULLs.
    """
    client_side = clients.select(
        F.col("client_id").alias("_cid"),
        "client_key",
        F.col("name").alias("client_name"),
        "income",
        "province",
        "income_imputed",
    )
    product_side = products.select(
        F.col("product_code").alias("dim_product_code"), "product_key", "product_name", "tier", "is_active"
    )
    out = lapses.withColumn("lapse_date_key", date_key(F.col("lapse_date")))
    out = out.join(client_side, out["client_id"] == F.col("_cid"), "left").drop("_cid")
    out = out.withColumn("_code", normalize_code(F.col("product_code")))
    out = out.join(product_side, F.col("_code") == F.col("dim_product_code"), "left").drop("_code")
    return out


def fact_rows(resolved: DataFrame, run: Run, *extra: str, start: int = 0) -> DataFrame:
    """Fact columns of resolved lapse rows (plus ``extra`` columns), with ids above ``start``, ready to be stored."""
    return with_unique_ids(resolved, "lapse_id", start).select(
        "lapse_id", "policy_id", "premium_amount", "lapse_status",
        run.ts().alias("loaded_at"), "lapse_date_key", "client_key", "product_key", *extra,
    )


def star_rows(resolved: DataFrame, calendar: DataFrame, *measures: str) -> DataFrame:
    """``measures`` of resolved lapses with a calendar day, a client and a product, and these three's attributes.

    Rows whose date is outside the calendar or whose client or product is
    unresolved drop out.
    """
    days = F.broadcast(calendar.select("date_key", "full_date", "year", "month_number", "month_name", "is_weekend"))
    rows = resolved.filter(F.col("client_key").isNotNull() & F.col("product_key").isNotNull())
    rows = rows.join(days, rows["lapse_date_key"] == days["date_key"])
    return rows.withColumn("product_code", F.col("dim_product_code")).select(*measures, *ATTRIBUTES)


def resolved_lapses(
    spark: SparkSession, tables_dir: str, dimensions: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """All delivered lapse rows resolved against this run's dimensions (no ids)."""
    clients, products = dimensions or current_dimensions(spark, tables_dir)
    return resolve_lapses(read_table(spark, tables_dir, "lapse_records"), clients, products)


def analytical_rows(
    spark: SparkSession, tables_dir: str, dimensions: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Rows of the analytical view without ``lapse_id`` and ``loaded_at``, for aggregates.

    ``dimensions`` (clients, products) may be passed when the caller has
    built them already.
    """
    resolved = resolved_lapses(spark, tables_dir, dimensions)
    return star_rows(resolved, calendar_days(spark), "policy_id", "premium_amount", "lapse_status")


def analytical_totals(
    spark: SparkSession, tables_dir: str, dimensions: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """``lapses`` and ``premium_total`` of the analytical view per client, product and day, with their attributes.

    Lapses are added up before they meet the clients, so that a client with a
    large share of all lapses brings few rows to the join.
    """
    clients, products = dimensions or current_dimensions(spark, tables_dir)
    totals = read_table(spark, tables_dir, "lapse_records").groupBy(
        "client_id", normalize_code(F.col("product_code")).alias("product_code"), "lapse_date"
    ).agg(F.count(F.lit(1)).alias("lapses"), F.sum("premium_amount").alias("premium_total"))
    return star_rows(resolve_lapses(totals, clients, products), calendar_days(spark), "lapses", "premium_total")


# -- queries ----------------------------------------------------------------
def _store_facts(
    spark: SparkSession, tables_dir: str, run: Run, dimensions: tuple[DataFrame, DataFrame]
) -> DataFrame:
    facts = fact_rows(resolved_lapses(spark, tables_dir, dimensions), run)
    return Warehouse.for_inputs(spark, tables_dir).replace(facts, "fct_lapses")


@stores_results
def load_lapse_facts(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """One fact per delivered lapse row, written as ``fct_lapses`` replacing the previous run's."""
    return _store_facts(spark, tables_dir, run, current_dimensions(spark, tables_dir))


def analytical_lapses(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """Star view over the facts, which this loads: each resolved lapse with its day, client and product."""
    clients, products = current_dimensions(spark, tables_dir)
    facts = _store_facts(spark, tables_dir, run, (clients, products))
    return publish_view(star_join(facts, calendar_days(spark), clients, products), "analytical_lapses")


def star_join(facts: DataFrame, dates: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """The analytical view over stored fact and dimension tables (inner joins on keys)."""
    f = facts.alias("f")
    joined = (
        f.join(F.broadcast(dates.alias("d")), F.col("f.lapse_date_key") == F.col("d.date_key"))
        .join(clients.alias("c"), F.col("f.client_key") == F.col("c.client_key"))
        .join(products.alias("p"), F.col("f.product_key") == F.col("p.product_key"))
    )
    return joined.select(
        "f.lapse_id", "f.policy_id", "f.premium_amount", "f.lapse_status", "f.loaded_at",
        "d.full_date", "d.year", "d.month_number", "d.month_name", "d.is_weekend",
        "c.client_id", F.col("c.name").alias("client_name"), "c.income", "c.province", "c.income_imputed",
        "p.product_code", "p.product_name", "p.tier", "p.is_active",
    )


# -- repair -------------------------------------------------------------------
def repair_orphan_facts(
    wh: Warehouse, facts: DataFrame, lapses: DataFrame, clients: DataFrame, products: DataFrame, run: Run = SCHEDULED_RUN
) -> DataFrame:
    """Fill keys of ``facts`` that were unknown at loading and are in the dimensions now.

    ``facts`` also hold ``source_file`` and ``row_index``, by which the missing
    keys' codes are found in ``lapses``. The whole table is written as this run's
    version of ``fct_lapses_repaired``; nothing but missing keys changes.
    Returns a row for each delivered row repaired: its keys, those ``filled``,
    and how many ``facts`` it has.
    """
    row, keys = ["source_file", "row_index"], ["client_key", "product_key"]
    orphans = facts.filter("client_key is null or product_key is null").select(*row).distinct()
    delivered = lapses.join(orphans, row, "left_semi").dropDuplicates(row)
    found = resolve_lapses(delivered, clients, products).select(*row, *[F.col(k).alias(f"_{k}") for k in keys])
    now_known = [F.when(F.col(k).isNull() & F.col(f"_{k}").isNotNull(), F.lit(k)) for k in keys]
    repaired = facts.join(found, row, "left").withColumn("filled", F.array_compact(F.array(*now_known)))
    repaired = repaired.withColumns({k: F.coalesce(k, f"_{k}") for k in keys}).select(*facts.columns, "filled")
    stored = wh.write_version(repaired, "fct_lapses_repaired", run.run_id)
    return stored.filter(F.size("filled") > 0).groupBy(*row, *keys, "filled").agg(F.count(F.lit(1)).alias("facts"))


# -- delivery quality ---------------------------------------------------------
def with_membership(lapses: DataFrame, client_ids: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Lapse rows with ``client_key`` and ``product_key`` standing in as match markers.

    Only whether a client id or normalised product code exists is needed
    here, so the rows are joined to the sets of known ids and codes (the
    codes as a small side) instead of to the full dimensions.
    """
    ids = client_ids.select(F.col("client_id").alias("_cid"), F.lit(1).cast("long").alias("client_key"))
    codes = small_side(product_codes.select(F.col("product_code").alias("_pc"), F.lit(1).cast("long").alias("product_key")))
    out = lapses.join(ids, lapses["client_id"] == F.col("_cid"), "left").drop("_cid")
    out = out.withColumn("_code", normalize_code(F.col("product_code")))
    return out.join(codes, F.col("_code") == F.col("_pc"), "left").drop("_code", "_pc")


def issue_flags(resolved: DataFrame) -> DataFrame:
    """Boolean issue columns of resolved lapse rows."""
    return resolved.select(
        "*",
        F.col("client_key").isNull().alias("no_client"),
        F.col("product_key").isNull().alias("no_product"),
        (~in_calendar(F.col("lapse_date"))).alias("bad_date"),
        F.col("premium_amount").isNull().alias("no_premium"),
        F.coalesce(F.col("premium_amount") < 0, F.lit(False)).alias("negative_premium"),
    )


ISSUE_CODES = ("bad_date", "negative_premium", "no_client", "no_premium", "no_product", "repeated")


@stores_results
def validate_lapse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lapse rows with at least one issue and the issues found; written as quarantine."""
    lapses = read_table(spark, tables_dir, "lapse_records")
    rows = lapses.groupBy("source_file", "row_index").agg(
        *[F.first(c).alias(c) for c in lapses.columns if c not in ("source_file", "row_index")],
        F.count(F.lit(1)).alias("_copies"),
    )
    known = with_membership(rows, current_client_ids(spark, tables_dir), current_product_codes(spark, tables_dir))
    flagged = issue_flags(known).withColumn("repeated", F.col("_copies") > 1)
    issues = F.array(*[F.when(F.col(c), F.lit(c)) for c in ISSUE_CODES])
    out = flagged.select(
        "source_file", "row_index", F.filter(issues, lambda x: x.isNotNull()).alias("issues")
    ).filter(F.size("issues") > 0)
    return Warehouse.for_inputs(spark, tables_dir).replace(out, "quarantined_lapses")


def lapse_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: rows, unresolved clients and products, invalid dates, repeated rows."""
    lapses = read_table(spark, tables_dir, "lapse_records")
    row = ["source_file", "row_index", "client_id", "product_code", "lapse_date", "premium_amount"]
    distinct = copies_by_digest(lapses, row, "_copies")
    known = with_membership(distinct, current_client_ids(spark, tables_dir), current_product_codes(spark, tables_dir))
    flagged = issue_flags(known)
    n = F.col("_copies")
    return flagged.groupBy("source_file").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("no_client"), n).otherwise(0)).alias("no_client"),
        F.sum(F.when(F.col("no_product"), n).otherwise(0)).alias("no_product"),
        F.sum(F.when(F.col("bad_date"), n).otherwise(0)).alias("bad_date"),
        F.sum(n - 1).alias("repeated_rows"),
    )


def orphan_client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved client references in lapse deliveries, with lapses and premium per id."""
    per_client = read_table(spark, tables_dir, "lapse_records").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("lapses"),
        F.sum("premium_amount").alias("premium_total"),
        F.min("ingested_at").alias("first_ingested"),
    )
    return orphan_rows(per_client, current_client_ids(spark, tables_dir), F.col("client_id"), "client_id")


def orphan_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved product codes in lapse deliveries, per normalised code."""
    lapses = read_table(spark, tables_dir, "lapse_records").withColumn(
        "_code", normalize_code(F.col("product_code"))
    )
    orphans = orphan_rows(lapses, current_product_codes(spark, tables_dir), F.col("_code"), "product_code", small=True)
    return orphans.groupBy(F.col("_code").alias("product_code")).agg(
        F.count(F.lit(1)).alias("lapses"), F.count_distinct("product_code").alias("raw_forms")
    )


def late_lapse_arrivals(spark: SparkSession, tables_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Distinct lapse rows delivered more than ``days`` days after the lapse date (UTC)."""
    lapses = read_table(spark, tables_dir, "lapse_records").filter(F.col("lapse_date").isNotNull())
    lag = F.datediff(utc_date(F.col("ingested_at")), F.col("lapse_date"))
    late = lapses.withColumn("lag_days", lag.cast("int")).filter(F.col("lag_days") > days)
    return late.dropDuplicates(["source_file", "row_index"]).select(
        "source_file", "row_index", "policy_id", "lapse_date", "ingested_at", "lag_days"
    )


def exact_duplicate_lapses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of lapse rows identical in every column, with their copy count."""
    lapses = read_table(spark, tables_dir, "lapse_records")
    return copies_by_digest(lapses, ["source_file", "row_index"]).filter(F.col("copies") >= 2)


def policy_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest lapse event of every policy, with the number of its delivered rows."""
    lapses = read_table(spark, tables_dir, "lapse_records").filter(
        F.col("policy_id").isNotNull() & F.col("lapse_date").isNotNull()
    )
    latest = F.max(
        F.struct("lapse_date", "ingested_at", "source_file", "row_index", "lapse_status", "premium_amount")
    ).alias("_latest")
    return lapses.groupBy("policy_id").agg(latest, F.count(F.lit(1)).alias("events")).select(
        "policy_id", "_latest.lapse_date", "_latest.lapse_status", "_latest.premium_amount", "events"
    )


# -- incremental load ---------------------------------------------------------
#: Files first delivered before this instant were loaded by earlier runs.
INCREMENTAL_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)
#: Loaded delivery files, partitioned by the run that loaded them.
REGISTRY_SCHEMA = "source_file string, rows bigint, run_id string"
#: Facts appended by the incremental load, partitioned by delivery file.
INCREMENTAL_FACT_SCHEMA = (
    "lapse_id bigint, policy_id string, premium_amount decimal(14,2), lapse_status string, "
    "loaded_at timestamp, lapse_date_key int, client_key bigint, product_key bigint, source_file string"
)


def _file_stats(lapses: DataFrame, cutoff: datetime) -> list:
    cutoff_micros = int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
    stats = lapses.groupBy("source_file").agg(
        F.unix_micros(F.min("ingested_at")).alias("first_micros"), F.count(F.lit(1)).alias("rows")
    ).withColumn("after_cutoff", F.col("first_micros") >= F.lit(cutoff_micros))
    # One row per delivery file: file metadata, not data.
    return sorted(stats.collect(), key=lambda r: (r["first_micros"], r["source_file"]))


@stores_results
def append_new_lapse_files(
    spark: SparkSession,
    tables_dir: str,
    run: Run = SCHEDULED_RUN,
    cutoff: datetime = INCREMENTAL_CUTOFF,
    max_rows_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Append facts for lapse files not loaded before, resumable after a stop.

    Files first delivered before ``cutoff``, and files recorded by another
    run in ``loaded_lapse_files``, count as loaded. The remaining files
    are loaded in arrival order, in batches of whole files, by default about
    four, however many rows arrive. Their ids lie above all stored ones. Each batch
    overwrites the fact partitions of its own files and then records the
    files, so a stop between the two steps leads to a rewrite, never a
    duplicate. ``max_batches`` stops early (as a stop would). Returns the
    files this run has loaded with their row and fact counts.
    """
    wh = Warehouse.for_inputs(spark, tables_dir)
    lapses = read_table(spark, tables_dir, "lapse_records")
    stats = _file_stats(lapses, cutoff)
    registry = wh.read_or_empty("loaded_lapse_files", REGISTRY_SCHEMA)
    # One row per loaded delivery file: file metadata, not data.
    loaded = registry.select("source_file", (F.col("run_id") == run.run_id).alias("mine")).collect()
    done_other = {r["source_file"] for r in loaded if not r["mine"]}
    done_here = {r["source_file"] for r in loaded if r["mine"]}
    pending = [
        r for r in stats
        if r["after_cutoff"] and r["source_file"] not in done_other | done_here
    ]
    if max_rows_per_batch is None:
        max_rows_per_batch = -(-sum(r["rows"] for r in pending) // 4)
    clients = products = None
    batches, batch, batch_rows = [], [], 0
    for r in pending:
        if batch and batch_rows + r["rows"] > max_rows_per_batch:
            batches.append(batch)
            batch, batch_rows = [], 0
        batch.append(r)
        batch_rows += r["rows"]
    if batch:
        batches.append(batch)
    for i, files in enumerate(batches):
        if max_batches is not None and i >= max_batches:
            break
        if clients is None:
            clients, products = current_dimensions(spark, tables_dir)
        names = [r["source_file"] for r in files]
        rows = lapses.filter(F.col("source_file").isin(names))
        stored = wh.read_or_empty("fct_lapses_incremental", INCREMENTAL_FACT_SCHEMA, "source_file")
        facts = fact_rows(resolve_lapses(rows, clients, products), run, "source_file", start=max_key(stored, "lapse_id"))
        (
            facts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .parquet(wh.path("fct_lapses_incremental"))
        )
        done = spark.createDataFrame(
            [(r["source_file"], int(r["rows"]), run.run_id) for r in files], REGISTRY_SCHEMA
        )
        done.write.mode("append").partitionBy("run_id").parquet(wh.path("loaded_lapse_files"))
    registry = wh.read_or_empty("loaded_lapse_files", REGISTRY_SCHEMA)
    stored = wh.read_or_empty("fct_lapses_incremental", INCREMENTAL_FACT_SCHEMA, "source_file")
    mine = registry.filter(F.col("run_id") == run.run_id).groupBy("source_file").agg(F.max("rows").alias("rows"))
    facts = stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("facts"))
    return mine.join(facts, "source_file", "left").select(
        "source_file", "rows", F.coalesce(F.col("facts"), F.lit(0)).cast("long").alias("facts")
    )
