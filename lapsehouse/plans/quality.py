"""Data-quality checks of a warehouse run and the check log.

The five checks of a run count clients without income, repeated client ids,
facts with no client, facts with no product and facts with an invalid date.
The three fact checks are counted in one pass over the resolved lapses.
Results are appended to a run-partitioned log; a retried run replaces its
own rows and leaves the rest of the log alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsehouse.functions.calendar import in_calendar, utc_month
from lapsehouse.functions.text import normalize_code
from lapsehouse.operators.dedup import duplicate_keys, latest_by_key
from lapsehouse.operators.joins import orphan_rows
from lapsehouse.operators.materialize import stores_results
from lapsehouse.operators.quality import (
    DUPLICATE_CLIENTS,
    INVALID_DATES,
    NULL_INCOMES,
    ORPHAN_CLIENTS,
    ORPHAN_PRODUCTS,
    RUN_CHECKS,
    check_count,
    checks_from_counts,
)
from lapsehouse.plans.facts import (
    current_client_ids,
    current_clients,
    current_product_codes,
    orphan_client_ids,
    with_membership,
)
from lapsehouse.runs import SCHEDULED_RUN, Run
from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse, publish_view

QUALITY_SUMMARY_SIZE = 5
#: Stored schema of the warehouse check log (partitioned by run).
LOG_TABLE_SCHEMA = (
    "check_id bigint, check_name string, check_timestamp timestamp, status string, "
    "rows_affected bigint, description string, run_id string"
)


# -- the checks ---------------------------------------------------------
def with_check_order(checks: DataFrame) -> DataFrame:
    """Add ``_order``, the position of each check in logging order."""
    order = F.lit(None).cast("int")
    for i, check in reversed(list(enumerate(RUN_CHECKS))):
        order = F.when(F.col("check_name") == check.name, F.lit(i)).otherwise(order)
    return checks.withColumn("_order", order)


def client_checks(clients: DataFrame) -> DataFrame:
    """Null-income and duplicate-id checks of a client dimension."""
    null_incomes = check_count(NULL_INCOMES, clients.filter(F.col("income").isNull()))
    duplicates = check_count(DUPLICATE_CLIENTS, duplicate_keys(clients, ["client_id"]))
    return null_incomes.unionByName(duplicates)


def lapse_checks(resolved_lapses: DataFrame) -> DataFrame:
    """The three fact checks over resolved lapse rows, counted in one pass."""
    counts = resolved_lapses.agg(
        F.count_if(F.col("client_key").isNull()).alias("no_client"),
        F.count_if(F.col("product_key").isNull()).alias("no_product"),
        F.count_if(~in_calendar(F.col("lapse_date"))).alias("bad_date"),
    )
    return checks_from_counts(
        counts, {ORPHAN_CLIENTS: "no_client", ORPHAN_PRODUCTS: "no_product", INVALID_DATES: "bad_date"}
    )


def run_checks(clients: DataFrame, resolved_lapses: DataFrame) -> DataFrame:
    """The five check results over a client dimension and resolved lapses, with ``_order``."""
    return with_check_order(client_checks(clients).unionByName(lapse_checks(resolved_lapses)))


def _this_run_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    clients = current_clients(spark, tables_dir)
    lapses = read_table(spark, tables_dir, "lapse_records").select("client_id", "product_code", "lapse_date")
    known = with_membership(lapses, current_client_ids(spark, tables_dir), current_product_codes(spark, tables_dir))
    return run_checks(clients, known)


def log_rows(checks: DataFrame, run: Run, first_id: int) -> DataFrame:
    """Check results as log rows with ids ``first_id``, ``first_id + 1``, ... in check order."""
    return checks.select(
        (F.lit(first_id).cast("long") + F.col("_order")).alias("check_id"),
        F.lit(run.run_id).alias("run_id"),
        "check_name",
        run.ts().alias("check_timestamp"),
        "status",
        "rows_affected",
        "description",
    )


@stores_results
def quality_checks(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """The five check results of this run, recorded in the warehouse check log."""
    checks = _this_run_checks(spark, tables_dir)
    wh = Warehouse.for_inputs(spark, tables_dir)
    # Ids follow every id of other runs, in the delivered history and in the warehouse log.
    history = read_table(spark, tables_dir, "check_log").select("check_id", "run_id")
    logged = wh.read_or_empty("check_log", LOG_TABLE_SCHEMA).select("check_id", "run_id")
    first = _max_id(history.unionByName(logged).filter(F.col("run_id") != run.run_id)) + 1
    written = wh.replace_run(log_rows(checks, run, first).drop("run_id"), "check_log", run.run_id)
    return written.orderBy("check_id").select("check_name", "status", "rows_affected", "description")


def _max_id(log: DataFrame) -> int:
    value = log.agg(F.max("check_id")).first()[0]
    return int(value) if value is not None else 0


def check_null_incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the stored client dimension for clients without an income."""
    dim = read_table(spark, tables_dir, "client_dim_state")
    return check_count(NULL_INCOMES, dim.filter(F.col("income").isNull()))


def check_duplicate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the staged client feed for client ids on two or more rows."""
    records = read_table(spark, tables_dir, "client_records")
    return check_count(DUPLICATE_CLIENTS, duplicate_keys(records, ["client_id"]))


def check_orphan_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check facts for lapses that reference no known client."""
    counts = orphan_client_ids(spark, tables_dir).agg(F.coalesce(F.sum("lapses"), F.lit(0)).alias("n"))
    return checks_from_counts(counts, {ORPHAN_CLIENTS: "n"})


def check_orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check facts for lapses that reference no known product."""
    lapses = read_table(spark, tables_dir, "lapse_records").select("product_code")
    codes = current_product_codes(spark, tables_dir)
    orphans = orphan_rows(lapses, codes, normalize_code(F.col("product_code")), "product_code", small=True)
    return check_count(ORPHAN_PRODUCTS, orphans)


def check_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check facts for lapse dates that are missing or outside the calendar."""
    lapses = read_table(spark, tables_dir, "lapse_records")
    return check_count(INVALID_DATES, lapses.filter(~in_calendar(F.col("lapse_date"))))


# -- the log ------------------------------------------------------------
def quality_summary(spark: SparkSession, tables_dir: str, n: int = QUALITY_SUMMARY_SIZE) -> DataFrame:
    """The ``n`` newest log entries overall, newest first; published as a view."""
    log = read_table(spark, tables_dir, "check_log")
    newest = log.orderBy(F.col("check_timestamp").desc(), F.col("check_id").desc()).limit(n)
    return publish_view(
        newest.select("check_name", "status", "rows_affected", "description", "check_timestamp"),
        "quality_summary",
    )


def latest_run_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent logged result of each check."""
    log = read_table(spark, tables_dir, "check_log")
    return latest_by_key(
        log, ["check_name"], ["check_timestamp", "check_id"], ["run_id", "status", "rows_affected", "check_timestamp"]
    )


def check_history_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check and UTC month: entries, failures, distinct runs and the worst count."""
    log = read_table(spark, tables_dir, "check_log")
    return log.groupBy("check_name", utc_month(F.col("check_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("status") == "FAIL").alias("failures"),
        F.count_distinct("run_id").alias("runs"),
        F.max("rows_affected").alias("max_rows_affected"),
    )


def retried_run_id(log: DataFrame) -> str | None:
    """The run of the log row with the highest ``check_id`` (one value)."""
    return log.agg(F.max_by("run_id", "check_id")).first()[0]


@stores_results
def log_checks_with_retry(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """The whole check log after rerunning the last logged run.

    The last logged run is rerun at this run's time: its earlier rows,
    complete or partial, are replaced by its five new results, numbered
    after the highest id of the rows kept. Other runs' rows are unchanged.
    The corrected log is written as ``check_log_corrected``, apart from the warehouse's
    own log, whose ids are numbered after those of all runs it holds.
    """
    log = read_table(spark, tables_dir, "check_log")
    retried = retried_run_id(log)
    rerun = Run(retried if retried is not None else run.run_id, run.run_ts)
    kept = log.filter(F.col("run_id") != rerun.run_id)
    new_rows = log_rows(_this_run_checks(spark, tables_dir), rerun, _max_id(kept) + 1)
    return Warehouse.for_inputs(spark, tables_dir).replace(kept.unionByName(new_rows), "check_log_corrected")
