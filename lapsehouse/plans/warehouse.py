"""The whole warehouse refresh as one repeatable Spark job.

Order of work: staging, calendar, client and product dimension upserts
(from the staged feeds), deduplication audit, facts, the five checks and
their log, then the analytical and quality-summary views over the stored
tables. Every write is idempotent per run id (see
:mod:`lapsehouse.sources.warehouse`), so a run stopped half-way is
restarted by running it again with the same run id. A failing check is
recorded, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsehouse.functions.calendar import in_calendar
from lapsehouse.operators.materialize import stores_results
from lapsehouse.operators.numbering import number_rows
from lapsehouse.operators.quality import INVALID_DATES, ORPHAN_CLIENTS, ORPHAN_PRODUCTS, checks_from_counts
from lapsehouse.plans.calendar import calendar_days
from lapsehouse.plans.clients import ARRIVAL, archived_rows, other_runs_max_audit_id, upsert_clients
from lapsehouse.plans.facts import fact_rows, resolve_lapses, star_join
from lapsehouse.plans.products import upsert_products
from lapsehouse.plans.quality import LOG_TABLE_SCHEMA, client_checks, log_rows, with_check_order
from lapsehouse.plans.staging import PRODUCT_FIELDS, split_product_lines
from lapsehouse.runs import SCHEDULED_RUN, Run
from lapsehouse.schemas import CHECK_LOG
from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse, publish_view


def _max_of(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def fact_checks(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """The three fact checks over a stored fact table, counted in one pass."""
    keys = F.broadcast(calendar.select(F.col("date_key").alias("_dk")))
    flagged = facts.join(keys, facts["lapse_date_key"] == keys["_dk"], "left")
    counts = flagged.agg(
        F.count_if(F.col("client_key").isNull()).alias("no_client"),
        F.count_if(F.col("product_key").isNull()).alias("no_product"),
        F.count_if(F.col("_dk").isNull()).alias("bad_date"),
    )
    return checks_from_counts(counts, {ORPHAN_CLIENTS: "no_client", ORPHAN_PRODUCTS: "no_product", INVALID_DATES: "bad_date"})


@stores_results
def refresh_warehouse(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """Run the whole refresh for ``run`` and report the rows of each output."""
    wh = Warehouse.for_inputs(spark, tables_dir)
    seen: dict[str, Observation] = {}

    def counted(df: DataFrame, output: str, counts: Column = F.count(F.lit(1))) -> DataFrame:
        """``df``, whose rows are counted while they are written."""
        seen[output] = Observation(f"{run.run_id} {output}")
        return df.observe(seen[output], counts.alias("rows"))

    # Staging: every client and lapse row with its arrival position; product
    # lines of exactly four fields, the others quarantined.
    split = split_product_lines(read_table(spark, tables_dir, "product_lines"))
    stg_clients = wh.replace(read_table(spark, tables_dir, "client_records"), "stg_clients")
    stg_lapses = wh.replace(read_table(spark, tables_dir, "lapse_records"), "stg_lapses")
    wh.replace(
        split.filter(F.size("_f") == len(PRODUCT_FIELDS)).select(
            "source_file", "line_no", *[F.col("_f")[i].alias(c) for i, c in enumerate(PRODUCT_FIELDS)]
        ),
        "stg_products",
    )
    wh.replace(
        split.filter(F.size("_f") != len(PRODUCT_FIELDS)).select("source_file", "line_no", "line", "field_count", "reason"),
        "stg_products_rejected",
    )

    # Dimensions.
    calendar = wh.replace(counted(calendar_days(spark), "dim_date"), "dim_date")
    clients = wh.write_version(
        counted(upsert_clients(read_table(spark, tables_dir, "client_dim_state"), stg_clients), "dim_clients"),
        "dim_clients",
        run.run_id,
    )
    products = wh.write_version(
        counted(
            upsert_products(read_table(spark, tables_dir, "product_dim_state"), read_table(spark, tables_dir, "product_lines")),
            "dim_products",
        ),
        "dim_products",
        run.run_id,
    )

    # Deduplication audit of this run, ids after other runs' ids.
    audit_cols = ["audit_id", "client_id", "name", "income", "province", "action", "reason", "archived_at"]
    audit_start = other_runs_max_audit_id(wh, run.run_id)
    audit = number_rows(
        archived_rows(stg_clients, run), [F.col("client_id")] + [F.col(c) for c in ARRIVAL], "audit_id", audit_start
    )
    wh.replace_run(counted(audit.select(*audit_cols), "duplicates_audit"), "duplicates_audit", run.run_id)

    # Facts, replaced each run.
    resolved = counted(resolve_lapses(stg_lapses, clients, products), "fct_lapses")
    in_view = F.col("client_key").isNotNull() & F.col("product_key").isNotNull() & in_calendar(F.col("lapse_date"))
    resolved = counted(resolved, "analytical_lapses", F.count_if(in_view))
    facts = wh.replace(fact_rows(resolved, run), "fct_lapses")

    # Checks and their log.
    checks = with_check_order(client_checks(clients).unionByName(fact_checks(facts, calendar)))
    history = read_table(spark, tables_dir, "check_log")
    logged = wh.read_or_empty("check_log", LOG_TABLE_SCHEMA)
    first_id = max(
        _max_of(history.filter(F.col("run_id") != run.run_id), "check_id"),
        _max_of(logged.filter(F.col("run_id") != run.run_id), "check_id"),
    ) + 1
    wh.replace_run(counted(log_rows(checks, run, first_id).drop("run_id"), "quality_checks"), "check_log", run.run_id)

    # Views over the stored tables.
    publish_view(star_join(facts, calendar, clients, products), "analytical_lapses")
    stored_log = wh.read("check_log").select(*CHECK_LOG.fieldNames())
    whole_log = history.join(stored_log.select("run_id").distinct(), "run_id", "left_anti").unionByName(stored_log)
    publish_view(
        whole_log.orderBy(F.col("check_timestamp").desc(), F.col("check_id").desc())
        .limit(5)
        .select("check_name", "status", "rows_affected", "description", "check_timestamp"),
        "quality_summary",
    )

    outputs = ("dim_date", "dim_clients", "dim_products", "fct_lapses", "duplicates_audit", "quality_checks", "analytical_lapses")
    counts = [(name, int(seen[name].get["rows"])) for name in outputs]
    return spark.createDataFrame(counts, "output_name string, row_count bigint")
