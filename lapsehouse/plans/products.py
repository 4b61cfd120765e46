"""Product exports: newest line per normalised code, product dimension build and upsert.

Export files are named by export date, so the newest line of a code is the
last one in (source_file, line_no) order. Codes are normalised (trimmed,
upper-cased) before deduplication, so spellings such as ``prod_1`` and
`` PROD_1`` are one product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsehouse.operators.dedup import latest_by_key
from lapsehouse.operators.merge import assign_new_keys, upsert
from lapsehouse.operators.numbering import number_rows
from lapsehouse.plans.staging import product_rows
from lapsehouse.runs import SCHEDULED_RUN, Run
from lapsehouse.schemas import PRODUCT_DIM
from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse

PRODUCT_ATTRIBUTES = ("product_name", "tier", "is_active")


def incoming_products(lines: DataFrame) -> DataFrame:
    """One row per normalised code from its newest valid export line."""
    return latest_by_key(product_rows(lines), ["product_code"], ["source_file", "line_no"], list(PRODUCT_ATTRIBUTES))


def product_dimension_from_empty(lines: DataFrame) -> DataFrame:
    """Product dimension from nothing: keys 1..n in ascending code order."""
    keyed = number_rows(incoming_products(lines), [F.col("product_code")], "product_key")
    return keyed.select(*PRODUCT_DIM.fieldNames())


def upsert_products(state: DataFrame, lines: DataFrame) -> DataFrame:
    """Type 1 upsert of the newest export lines onto ``state``; keys stay, new codes follow K."""
    merged = upsert(
        state.select(*PRODUCT_DIM.fieldNames()),
        incoming_products(lines),
        ["product_code"],
        list(PRODUCT_ATTRIBUTES),
        keep_cols=["product_key"],
    )
    keyed = assign_new_keys(
        merged, "product_key", F.col("_is_new"), [F.col("product_code")]
    )
    return keyed.select(*PRODUCT_DIM.fieldNames())


def build_product_dimension(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """Build the product dimension from an empty start and write it."""
    lines = read_table(spark, tables_dir, "product_lines")
    wh = Warehouse.for_inputs(spark, tables_dir)
    return wh.write_version(product_dimension_from_empty(lines), "dim_products_initial", run.run_id)


def upsert_product_dimension(spark: SparkSession, tables_dir: str, run: Run = SCHEDULED_RUN) -> DataFrame:
    """Upsert the product exports onto the stored product dimension and write the next version."""
    state = read_table(spark, tables_dir, "product_dim_state")
    lines = read_table(spark, tables_dir, "product_lines")
    wh = Warehouse.for_inputs(spark, tables_dir)
    return wh.write_version(upsert_products(state, lines), "dim_products", run.run_id)


def product_dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product as new, changed, unchanged or absent between stored dimension and exports."""
    state = read_table(spark, tables_dir, "product_dim_state").select(
        "product_code", *[F.col(c).alias(f"_old_{c}") for c in PRODUCT_ATTRIBUTES], F.lit(True).alias("_in_state")
    )
    incoming = incoming_products(read_table(spark, tables_dir, "product_lines")).withColumn("_in_feed", F.lit(True))
    joined = state.join(incoming, "product_code", "full_outer")
    differs = [F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(PRODUCT_ATTRIBUTES)]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = (
        F.when(F.col("_in_state").isNull(), F.lit("new"))
        .when(F.col("_in_feed").isNull(), F.lit("absent"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    both = F.col("_in_state").isNotNull() & F.col("_in_feed").isNotNull()
    return joined.select(
        "product_code",
        change.alias("change"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
