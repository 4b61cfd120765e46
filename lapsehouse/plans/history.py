"""How clients and policies changed over time: client versions, lapses as of their day, lapse spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsehouse.functions.calendar import utc_date
from lapsehouse.operators.history import value_runs
from lapsehouse.operators.materialize import materialize, stores_results
from lapsehouse.plans.clients import ARRIVAL
from lapsehouse.plans.staging import with_parsed_income
from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse


def client_versions(records: DataFrame) -> DataFrame:
    """Each name, income and province that a client has had, with the time range in which they held.

    A delivery that changes nothing opens no version; a value that returns
    later opens a new one. Incomes that can't be read are NULL.
    """
    deliveries = with_parsed_income(records.dropDuplicates(["source_file", "line_no"])).withColumn("income", F.col("income_value"))
    runs = value_runs(deliveries, "client_id", ARRIVAL, ["name", "income", "province"], "received_at")
    return runs.select(
        "client_id", F.col("run").alias("version"), "name", "income", "province",
        F.col("begins_at").alias("valid_from"), F.col("ends_at").alias("valid_to"), F.col("ends_at").isNull().alias("is_current"),
    )


@stores_results
def client_lapse_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of all clients, written as ``client_history``."""
    versions = client_versions(read_table(spark, tables_dir, "client_records"))
    return Warehouse.for_inputs(spark, tables_dir).replace(versions, "client_history")


def lapses_as_of(lapses: DataFrame, versions: DataFrame) -> DataFrame:
    """Each distinct lapse of a known client with the client's version at the end (UTC) of the lapse day.

    ``on_record`` is false where the client was first heard of later; the first
    version then stands in. Each client's versions are brought down to the last of
    each day and meet the lapses as one row, so lapses are read and matched once.
    """
    day = utc_date(F.col("valid_from")).alias("day")
    version = F.struct("version", "name", "income", "province")
    changes = versions.groupBy("client_id", day).agg(F.max(version).alias("v"), F.min(version).alias("first"))
    histories = changes.groupBy("client_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "v"))).alias("history"), F.min("first").alias("first")
    )
    histories = materialize(histories)  # so that a busy client's lapses can be split in the join
    rows = lapses.dropDuplicates(["source_file", "row_index"]).join(histories, "client_id")
    so_far = F.filter("history", lambda h: h["day"] <= F.col("lapse_date"))
    found = rows.withColumn("v", F.get(so_far, F.size(so_far) - 1)["v"])
    return found.withColumn("on_record", F.col("v").isNotNull()).withColumn("v", F.coalesce("v", "first")).select(
        "source_file", "row_index", "client_id", "lapse_date", "policy_id", "premium_amount", "v.*", "on_record"
    )


def lapses_with_client_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lapses with the client's details as they stood on the lapse day, so that later changes don't rewrite reports."""
    lapses = read_table(spark, tables_dir, "lapse_records").filter("client_id is not null and lapse_date is not null")
    return lapses_as_of(lapses, client_versions(read_table(spark, tables_dir, "client_records")))


def lapse_spells(lapses: DataFrame, *details: str) -> DataFrame:
    """Each spell from a policy's lapse to the reinstatement that ends it; open spells have no end.

    A policy's lapsed and reinstated events form runs that alternate. Each lapsed
    run is a spell, and the next run begins with the event that ends it. The
    columns ``details`` of the event that began the spell are returned too.
    """
    order = ["lapse_date", "ingested_at", "source_file", "row_index"]
    status = F.lower(F.trim("lapse_status")).alias("status")
    events = lapses.select("policy_id", *order, status, *details).filter(
        F.col("status").isin("lapsed", "reinstated") & F.col("policy_id").isNotNull() & F.col("lapse_date").isNotNull()
    )
    # File and row number tell rows apart, so copies are found without the columns left out.
    events = events.distinct().withColumn("event", F.struct("lapse_date", *details))
    runs = value_runs(events, "policy_id", order, ["status"], "event").filter("status = 'lapsed'")
    lapsed_on, reinstated_on = F.col("begins_at.lapse_date"), F.col("ends_at.lapse_date")
    return runs.select(
        "policy_id", F.floor((F.col("run") + 1) / 2).cast("int").alias("spell"),
        lapsed_on.alias("lapsed_on"), reinstated_on.alias("reinstated_on"),
        F.datediff(reinstated_on, lapsed_on).alias("days_lapsed"), F.col("rows").alias("lapses"),
        *(F.col(f"begins_at.{c}").alias(c) for c in details),
    )


def policy_lapse_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long policies stay lapsed."""
    return lapse_spells(read_table(spark, tables_dir, "lapse_records"))
