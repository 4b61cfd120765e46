"""Client feed: keep-newest deduplication, audit, medians, imputation, client dimension.

A client id can arrive several times (changed details, or the same row
staged twice). Arrival order is ``received_at``, then ``line_no`` (then
``source_file``, so that the order is total); the newest row of an id
wins. Client ids are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsehouse.functions.money import MALFORMED, MISSING, VALID
from lapsehouse.operators.dedup import (
    distinct_with_copies,
    duplicate_keys,
    latest_by_key,
    losing_row_counts,
    losing_rows,
)
from lapsehouse.operators.impute import fill_values, impute_median
from lapsehouse.operators.materialize import materialize, stores_results
from lapsehouse.operators.merge import assign_new_keys, max_key, upsert
from lapsehouse.operators.numbering import number_rows, rank_within_groups
from lapsehouse.plans.staging import with_parsed_income
from lapsehouse.runs import SCHEDULED_RUN, Run
from lapsehouse.schemas import CLIENT_DIM
from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse

#: Arrival order of client rows, oldest to newest.
ARRIVAL = ("received_at", "line_no", "source_file")
#: A province needs this many known incomes to fill gaps with its own median.
MIN_PROVINCE_INCOMES = 30
AUDIT_ACTION = "ARCHIVED"
AUDIT_REASON = "Duplicate - kept more recent record"


# -- deduplication -------------------------------------------------------
def newest_rows(records: DataFrame) -> DataFrame:
    """One row per client id: its newest staged row, all columns unchanged."""
    return latest_by_key(
        records,
        ["client_id"],
        list(ARRIVAL),
        ["name", "income", "province", "source_file", "line_no", "received_at"],
    )


def newest_parsed(records: DataFrame) -> DataFrame:
    """Newest row per client with ``income_value`` and ``income_outcome``."""
    return with_parsed_income(newest_rows(records))


def latest_client_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one staged row per client id: the one that arrived last."""
    return newest_rows(read_table(spark, tables_dir, "client_records"))


def rank_client_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct staged client row numbered from newest (1) to oldest per client.

    Ranks are computed with the distributed numbering operator, so a client
    with very many versions is still split over many tasks.
    """
    records = read_table(spark, tables_dir, "client_records")
    distinct = records.groupBy("source_file", "line_no").agg(
        F.first("client_id").alias("client_id"),
        F.first("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    )
    newest_first = [F.col(c).desc_nulls_last() for c in ARRIVAL]
    ranked = rank_within_groups(distinct, ["client_id"], newest_first, "version_rank", "versions")
    return ranked.select("client_id", "source_file", "line_no", "version_rank", "versions", "copies")


def duplicate_client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids on two or more staged rows, identical copies counted."""
    return duplicate_keys(read_table(spark, tables_dir, "client_records"), ["client_id"])


def duplicated_client_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct staged row of a repeated client id, with its copy count."""
    records = read_table(spark, tables_dir, "client_records")
    repeated = materialize(duplicate_keys(records, ["client_id"]).select("client_id"))
    rows = records.groupBy("source_file", "line_no").agg(
        F.first("client_id").alias("client_id"),
        F.first("name").alias("name"),
        F.first("income").alias("income"),
        F.first("province").alias("province"),
        F.count(F.lit(1)).cast("int").alias("copies"),
    )
    return rows.join(repeated, "client_id", "left_semi").select(
        "client_id", "source_file", "line_no", "name", "income", "province", "copies"
    )


def archived_rows(records: DataFrame, run: Run) -> DataFrame:
    """Audit rows for every staged row that lost to a newer row of its id.

    Copies of the newest row beyond the first are archived too, so archived
    rows plus distinct ids equal staged rows. ``audit_id`` is not assigned
    here.
    """
    lost = losing_rows(records, ["client_id"], list(ARRIVAL), ["source_file", "line_no"])
    parsed = with_parsed_income(lost)
    return parsed.select(
        "client_id",
        "name",
        F.col("income_value").alias("income"),
        "province",
        F.lit(AUDIT_ACTION).alias("action"),
        F.lit(AUDIT_REASON).alias("reason"),
        run.ts().alias("archived_at"),
        *ARRIVAL,
    )


#: Stored schema of the deduplication audit table (partitioned by run).
AUDIT_TABLE_SCHEMA = (
    "audit_id bigint, client_id string, name string, income decimal(14,2), province string, "
    "action string, reason string, archived_at timestamp, run_id string"
)


def other_runs_max_audit_id(wh: Warehouse, run_id: str) -> int:
    """Highest audit id written by runs other than ``run_id`` (0 when none)."""
    existing = wh.read_or_empty("duplicates_audit", AUDIT_TABLE_SCHEMA)
    return max_key(existing.filter(F.col("run_id") != run_id), "audit_id")


@stores_results
def archive_duplicate_clients(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """Deduplication audit trail of this run, appended to ``duplicates_audit``.

    Audit ids continue after the highest id of other runs; a rerun of the
    same run replaces its own rows.
    """
    wh = Warehouse.for_inputs(spark, tables_dir)
    start = other_runs_max_audit_id(wh, run.run_id)
    audit = archived_rows(read_table(spark, tables_dir, "client_records"), run)
    numbered = number_rows(audit, [F.col("client_id")] + [F.col(c) for c in ARRIVAL], "audit_id", start)
    cols = ["audit_id", "client_id", "name", "income", "province", "action", "reason", "archived_at"]
    return wh.replace_run(numbered.select(*cols), "duplicates_audit", run.run_id).select(*cols)


def dedup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows against surviving clients plus archived rows, in one row."""
    records = read_table(spark, tables_dir, "client_records")
    per_id = records.groupBy("client_id").agg(F.count(F.lit(1)).alias("_rows"))
    ids = per_id.agg(
        F.sum("_rows").alias("staged_rows"),
        F.count(F.lit(1)).alias("surviving_clients"),
        F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
    )
    copies = distinct_with_copies(records, records.columns).agg(
        F.sum(F.col("copies") - 1).alias("exact_copies")
    )
    archived = losing_row_counts(records, ["client_id"], list(ARRIVAL), ["source_file", "line_no"]).agg(
        F.coalesce(F.sum("_lost"), F.lit(0)).alias("archived_rows")
    )
    g = F.lit(0).alias("_g")
    out = ids.select(g, "*").join(copies.select(g, "*"), "_g").join(archived.select(g, "*"), "_g")
    return out.select(
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long").alias("staged_rows"),
        F.col("surviving_clients").cast("long"),
        F.col("archived_rows").cast("long"),
        F.col("repeated_ids").cast("long"),
        F.coalesce(F.col("exact_copies"), F.lit(0)).cast("long").alias("exact_copies"),
    )


# -- incomes -------------------------------------------------------------
def clients_missing_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose newest row has no usable income (missing or malformed)."""
    newest = newest_parsed(read_table(spark, tables_dir, "client_records"))
    return newest.filter(F.col("income_outcome").isin(MISSING, MALFORMED)).select(
        "client_id", "province", F.col("income").alias("income_text"), F.col("income_outcome").alias("outcome")
    )


def _known_newest_incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    newest = newest_parsed(read_table(spark, tables_dir, "client_records"))
    return newest.filter(F.col("income_outcome") == VALID).select("province", F.col("income_value").alias("income"))


def province_income_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and count of known incomes per province, and whether it qualifies."""
    per_group, _ = fill_values(
        _known_newest_incomes(spark, tables_dir), "income", "province", MIN_PROVINCE_INCOMES
    )
    return per_group.select(
        "province",
        F.col("known").alias("known_incomes"),
        F.col("median").alias("median_income"),
        F.col("qualifies").alias("meets_threshold"),
    )


def national_income_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of all known client incomes, the fallback for imputation."""
    _, overall = fill_values(_known_newest_incomes(spark, tables_dir), "income", "province")
    return overall.select(F.col("known").alias("known_incomes"), F.col("median").alias("median_income"))


def incoming_clients(records: DataFrame) -> DataFrame:
    """Newest row per client id with its income typed (NULL unless valid)."""
    return newest_parsed(records).select(
        "client_id", "name", F.col("income_value").alias("income"), "province"
    )


def impute_client_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill value and basis (province or national median) for each client without income."""
    clients = incoming_clients(read_table(spark, tables_dir, "client_records"))
    filled = impute_median(
        clients.withColumn("_gap", F.col("income").isNull()),
        "income",
        "province",
        known=F.col("income").isNotNull(),
        min_count=MIN_PROVINCE_INCOMES,
        basis_col="basis",
    )
    return filled.filter("_gap").select("client_id", "province", "income", "basis")


# -- client dimension ------------------------------------------------------
def impute_dimension(dim: DataFrame) -> DataFrame:
    """Fill NULL incomes of a client dimension from its own known, non-imputed incomes."""
    return impute_median(
        dim,
        "income",
        "province",
        known=F.col("income").isNotNull() & ~F.col("income_imputed"),
        min_count=MIN_PROVINCE_INCOMES,
        flag_col="income_imputed",
    )


def client_dimension_from_empty(records: DataFrame) -> DataFrame:
    """Client dimension from nothing: newest rows, typed income, imputed gaps, keys 1..n."""
    incoming = incoming_clients(records).withColumn("income_imputed", F.lit(False))
    keyed = number_rows(incoming, [F.col("client_id")], "client_key")
    return impute_dimension(keyed).select(*CLIENT_DIM.fieldNames())


@stores_results
def build_client_dimension(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """Build the client dimension from an empty start and write it.

    The newest rows' malformed incomes are written as ``rejected_client_incomes``.
    """
    records = read_table(spark, tables_dir, "client_records")
    wh = Warehouse.for_inputs(spark, tables_dir)
    malformed = newest_parsed(records).filter(F.col("income_outcome") == MALFORMED).select(
        "client_id", "source_file", "line_no", F.col("income").alias("income_text")
    )
    wh.replace(malformed, "rejected_client_incomes")
    return wh.write_version(client_dimension_from_empty(records), "dim_clients_initial", run.run_id)


def upsert_clients(state: DataFrame, records: DataFrame) -> DataFrame:
    """Type 1 upsert of the newest staged clients onto ``state``, keys kept, then imputed.

    Matched ids take the incoming name, income and province (NULL included)
    with ``income_imputed`` false; ids only in ``state`` are unchanged; new
    ids get keys after the largest existing key in ascending id order.
    Gaps are filled from the merged table's known, non-imputed incomes.
    """
    incoming = incoming_clients(records).withColumn("_from_feed", F.lit(True))
    merged = upsert(
        state.select(*CLIENT_DIM.fieldNames()).withColumn("_from_feed", F.lit(False)),
        incoming,
        ["client_id"],
        ["name", "income", "province", "_from_feed"],
        keep_cols=["client_key", "income_imputed"],
    )
    merged = merged.withColumn(
        "income_imputed", F.when(F.col("_from_feed"), F.lit(False)).otherwise(F.col("income_imputed"))
    ).drop("_from_feed")
    keyed = assign_new_keys(
        merged, "client_key", F.col("_is_new"), [F.col("client_id")]
    ).drop("_is_new")
    return impute_dimension(keyed).select(*CLIENT_DIM.fieldNames())


@stores_results
def upsert_client_dimension(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """Upsert the client feed onto the stored client dimension and write the next version.

    The previous dimension is only read; the next one is written as a new
    version and becomes visible when complete.
    """
    state = read_table(spark, tables_dir, "client_dim_state")
    records = read_table(spark, tables_dir, "client_records")
    wh = Warehouse.for_inputs(spark, tables_dir)
    return wh.write_version(upsert_clients(state, records), "dim_clients", run.run_id)


def assign_client_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys for client ids new to the stored dimension, after its highest key."""
    state = read_table(spark, tables_dir, "client_dim_state")
    ids = read_table(spark, tables_dir, "client_records").select("client_id").distinct()
    new_ids = ids.join(state.select("client_id"), "client_id", "left_anti")
    keyed = number_rows(new_ids, [F.col("client_id")], "client_key", max_key(state, "client_key"))
    return keyed.select("client_id", "client_key")


def client_dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client as new, changed, unchanged or absent between stored dimension and feed."""
    state = read_table(spark, tables_dir, "client_dim_state").select(
        "client_id", *[F.col(c).alias(f"_old_{c}") for c in ("name", "income", "province")],
        F.lit(True).alias("_in_state"),
    )
    incoming = incoming_clients(read_table(spark, tables_dir, "client_records")).withColumn(
        "_in_feed", F.lit(True)
    )
    joined = state.join(incoming, "client_id", "full_outer")
    compared = ("income", "name", "province")
    differs = [
        F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in compared
    ]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = (
        F.when(F.col("_in_state").isNull(), F.lit("new"))
        .when(F.col("_in_feed").isNull(), F.lit("absent"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    both = F.col("_in_state").isNotNull() & F.col("_in_feed").isNotNull()
    return joined.select(
        "client_id",
        change.alias("change"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def imputation_summary_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province of the freshly built dimension: clients, known and imputed incomes, basis, fill value."""
    dim = client_dimension_from_empty(read_table(spark, tables_dir, "client_records"))
    summary = dim.groupBy("province").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(~F.col("income_imputed")).alias("known_incomes"),
        F.count_if(F.col("income_imputed")).alias("imputed"),
        F.max(F.when(F.col("income_imputed"), F.col("income"))).alias("fill_value"),
    )
    qualifies = (F.col("known_incomes") >= MIN_PROVINCE_INCOMES) & F.col("province").isNotNull()
    return summary.select(
        "province",
        "clients",
        "known_incomes",
        "imputed",
        F.when(qualifies, F.lit("province")).otherwise(F.lit("national")).alias("basis"),
        "fill_value",
    )
