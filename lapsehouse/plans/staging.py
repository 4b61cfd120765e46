"""Staging: parse the raw feeds, quarantine what cannot be parsed, load staging tables.

Inputs are the raw tables as delivered:

* ``product_lines``    - lines of pipe-delimited product exports; line 1 of
                         each file is a banner;
* ``client_csv_lines`` - lines of client CSV extracts whose headers drift
                         (padding, case, order, extra or missing columns);
* ``client_records``   - client CSV rows as staged, every field text;
* ``lapse_records``    - lapse rows from Parquet deliveries.

All parsing is column expressions inside the JVM; no row passes through
Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsehouse.functions.csv import csv_fields, delimited_fields
from lapsehouse.functions.money import money_outcome_and_value
from lapsehouse.functions.text import nullify_markers, normalize_code, normalize_header, trimmed_or_null
from lapsehouse.operators.joins import small_side
from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse

PRODUCT_FIELDS = ("product_code", "product_name", "tier", "status")
CLIENT_FIELDS = ("client_id", "name", "income", "province")


# -- product exports -----------------------------------------------------
def split_product_lines(lines: DataFrame) -> DataFrame:
    """Non-banner product lines with their fields, field count and reject reason.

    ``reason`` is NULL for a valid line, ``field_count`` when the line does
    not have exactly four fields, ``empty_code`` when the code is blank.
    """
    body = lines.filter(F.col("line_no") != 1).withColumn("_f", delimited_fields(F.col("line"), "|"))
    n = F.size("_f")
    reason = (
        F.when(n != len(PRODUCT_FIELDS), F.lit("field_count"))
        .when(F.trim(F.col("_f")[0]) == F.lit(""), F.lit("empty_code"))
    )
    return body.withColumn("field_count", n.cast("int")).withColumn("reason", reason)


def product_rows(lines: DataFrame) -> DataFrame:
    """Valid product lines, fields trimmed (empty as NULL), code and status upper-cased."""
    split = split_product_lines(lines).filter(F.col("reason").isNull())
    f = F.col("_f")
    status = F.upper(trimmed_or_null(f[3]))
    return split.select(
        "source_file",
        "line_no",
        normalize_code(f[0]).alias("product_code"),
        trimmed_or_null(f[1]).alias("product_name"),
        trimmed_or_null(f[2]).alias("tier"),
        status.alias("status"),
        F.coalesce(status == F.lit("ACTIVE"), F.lit(False)).alias("is_active"),
        f[0].alias("raw_code"),
    )


def parse_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid product export lines, parsed and normalised.

    Banners (line 1 of each file) are skipped; lines of the wrong field
    count or with a blank code are quarantined in the warehouse table
    ``rejected_product_lines`` and left out here.
    """
    lines = read_table(spark, tables_dir, "product_lines")
    Warehouse.for_inputs(spark, tables_dir).replace(rejected_product_rows(lines), "rejected_product_lines")
    return product_rows(lines).drop("raw_code")


def rejected_product_rows(lines: DataFrame) -> DataFrame:
    return split_product_lines(lines).filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "field_count", "reason"
    )


def rejected_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product export lines that cannot be parsed, with field count and reason."""
    return rejected_product_rows(read_table(spark, tables_dir, "product_lines"))


def product_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised product codes written in two or more raw spellings."""
    rows = product_rows(read_table(spark, tables_dir, "product_lines"))
    return (
        rows.groupBy("product_code")
        .agg(
            F.count_distinct("raw_code").alias("raw_forms"),
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_set("raw_code")).alias("spellings"),
        )
        .filter(F.col("raw_forms") >= 2)
    )


# -- client CSV extracts -------------------------------------------------
def split_client_csv(lines: DataFrame) -> DataFrame:
    """Data lines of client CSV extracts joined to their file's normalised header.

    Adds ``_fields`` (the line's fields), ``_header`` (the header names) and
    ``expected``/``found`` field counts. The header table has one row per
    file and is broadcast when small.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        F.col("source_file").alias("_hfile"),
        F.transform(csv_fields(F.col("line")), normalize_header).alias("_header"),
    )
    data = lines.filter(F.col("line_no") != 1).withColumn("_fields", csv_fields(F.col("line")))
    joined = data.join(small_side(headers), data["source_file"] == F.col("_hfile"), "left")
    return joined.withColumn("expected", F.size("_header").cast("int")).withColumn(
        "found", F.size("_fields").cast("int")
    )


def client_csv_rows(lines: DataFrame) -> DataFrame:
    """Accepted client CSV lines in the staging schema, matched by header name."""
    split = split_client_csv(lines).filter(F.col("expected") == F.col("found"))

    def field(name: str):
        pos = F.array_position(F.col("_header"), name)
        return F.when(pos > 0, nullify_markers(F.element_at(F.col("_fields"), pos.cast("int"))))

    return split.select("source_file", "line_no", *[field(c).alias(c) for c in CLIENT_FIELDS])


def rejected_client_csv_rows(lines: DataFrame) -> DataFrame:
    split = split_client_csv(lines)
    return split.filter(F.col("expected").isNull() | (F.col("expected") != F.col("found"))).select(
        "source_file", "line_no", "line", "expected", "found"
    )


def ingest_client_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client CSV extracts read into the staging schema.

    Ragged lines are quarantined in ``rejected_client_csv_lines``; accepted
    rows, with file and line, are written as ``stg_client_csv``.
    """
    lines = read_table(spark, tables_dir, "client_csv_lines")
    wh = Warehouse.for_inputs(spark, tables_dir)
    wh.replace(rejected_client_csv_rows(lines), "rejected_client_csv_lines")
    return wh.replace(client_csv_rows(lines), "stg_client_csv")


def rejected_client_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client CSV lines whose field count differs from their file's header."""
    return rejected_client_csv_rows(read_table(spark, tables_dir, "client_csv_lines"))


# -- client incomes ------------------------------------------------------
def with_parsed_income(df: DataFrame, text_col: str = "income") -> DataFrame:
    """Add ``income_value`` (money or NULL) and ``income_outcome`` for the income text."""
    outcome, value = money_outcome_and_value(F.col(text_col))
    return df.withColumn("income_outcome", outcome).withColumn("income_value", value)


def parse_client_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct staged client row's income typed as money and classified."""
    records = read_table(spark, tables_dir, "client_records")
    distinct = records.groupBy("source_file", "line_no").agg(
        F.first("client_id").alias("client_id"), F.first("income").alias("income_text")
    )
    parsed = with_parsed_income(distinct, "income_text")
    return parsed.select(
        "source_file",
        "line_no",
        "client_id",
        "income_text",
        F.col("income_value").alias("income"),
        F.col("income_outcome").alias("outcome"),
    )


# -- staging load --------------------------------------------------------
def stage_raw_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three staging tables, replacing earlier contents.

    ``stg_clients`` and ``stg_lapses`` take every row (repeats included) with
    its arrival position; ``stg_products`` takes the non-banner product
    lines of exactly four fields as text, and the others go to
    ``stg_products_rejected``. Returns rows staged and rejected per table;
    the counts are observed during the writes.
    """
    wh = Warehouse.for_inputs(spark, tables_dir)
    clients = read_table(spark, tables_dir, "client_records")
    lapses = read_table(spark, tables_dir, "lapse_records")
    lines = read_table(spark, tables_dir, "product_lines")
    split = split_product_lines(lines)
    products = split.filter(F.size("_f") == len(PRODUCT_FIELDS)).select(
        "source_file", "line_no", *[F.col("_f")[i].alias(c) for i, c in enumerate(PRODUCT_FIELDS)]
    )
    rejected = split.filter(F.size("_f") != len(PRODUCT_FIELDS)).select(
        "source_file", "line_no", "line", "field_count", "reason"
    )
    _, n_clients = wh.replace_counted(clients, "stg_clients")
    _, n_products = wh.replace_counted(products, "stg_products")
    _, n_rejected = wh.replace_counted(rejected, "stg_products_rejected")
    _, n_lapses = wh.replace_counted(lapses, "stg_lapses")
    rows = [("clients", n_clients, 0), ("products", n_products, n_rejected), ("lapses", n_lapses, 0)]
    return spark.createDataFrame(rows, "table_name string, rows_staged bigint, rows_rejected bigint")


def staged_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows staged and rejected per source file of the three raw inputs."""
    clients = read_table(spark, tables_dir, "client_records").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.lit(0).cast("long").alias("rows_rejected"),
        F.min("received_at").alias("first_arrival"),
        F.max("received_at").alias("last_arrival"),
    ).withColumn("table_name", F.lit("clients"))
    lapses = read_table(spark, tables_dir, "lapse_records").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.lit(0).cast("long").alias("rows_rejected"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
    ).withColumn("table_name", F.lit("lapses"))
    body = F.col("line_no") != 1
    four = F.size(delimited_fields(F.col("line"), "|")) == len(PRODUCT_FIELDS)
    # Banners count for nothing, but a file that holds only its banner has a row.
    products = read_table(spark, tables_dir, "product_lines").groupBy("source_file").agg(
        F.count_if(body & four).alias("rows_staged"),
        F.count_if(body & ~four).alias("rows_rejected"),
        F.lit(None).cast("timestamp").alias("first_arrival"),
        F.lit(None).cast("timestamp").alias("last_arrival"),
    ).withColumn("table_name", F.lit("products"))
    cols = ["table_name", "source_file", "rows_staged", "rows_rejected", "first_arrival", "last_arrival"]
    return clients.select(cols).unionByName(products.select(cols)).unionByName(lapses.select(cols))
