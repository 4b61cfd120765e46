"""First load of a warehouse from raw client CSV lines, product export lines and lapse deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsehouse.operators.dedup import latest_by_key
from lapsehouse.operators.materialize import materialize
from lapsehouse.plans.calendar import calendar_days
from lapsehouse.plans.clients import client_dimension_from_empty
from lapsehouse.plans.facts import fact_rows, resolve_lapses, star_join
from lapsehouse.plans.products import product_dimension_from_empty
from lapsehouse.plans.staging import (
    client_csv_rows,
    product_rows,
    rejected_client_csv_rows,
    rejected_product_rows,
)
from lapsehouse.runs import SCHEDULED_RUN, Run
from lapsehouse.sources.warehouse import Warehouse, publish_view


def load_from_files(
    wh: Warehouse, client_lines: DataFrame, product_lines: DataFrame, lapses: DataFrame, run: Run = SCHEDULED_RUN
) -> DataFrame:
    """Fill an empty warehouse and return its analytical view.

    The lines come from :func:`lapsehouse.sources.files.scan_lines`. CSV columns
    are matched by each file's own header. Ragged lines, and clients without an
    id, are set aside in ``rejected_`` tables and never stop the load. A
    client's newest row is the last one of its last file.
    """
    client_lines, product_lines = materialize(client_lines), materialize(product_lines)
    accepted = client_csv_rows(client_lines)
    wh.replace(rejected_client_csv_rows(client_lines), "rejected_client_csv_lines")
    wh.replace(accepted.filter("client_id is null"), "rejected_clients_without_id")
    wh.replace(rejected_product_rows(product_lines), "rejected_product_lines")
    staged = wh.replace(accepted.filter("client_id is not null"), "stg_clients")
    wh.replace(product_rows(product_lines), "stg_products")
    staged_lapses = wh.replace(lapses, "stg_lapses")

    # Files carry no time of receipt; their names and lines give the order.
    newest = latest_by_key(staged, ["client_id"], ["source_file", "line_no"], ["name", "income", "province", "source_file", "line_no"])
    records = newest.withColumn("received_at", run.ts())
    calendar = wh.replace(calendar_days(wh.spark), "dim_date")
    clients = wh.write_version(client_dimension_from_empty(records), "dim_clients", run.run_id)
    products = wh.write_version(product_dimension_from_empty(product_lines), "dim_products", run.run_id)
    facts = wh.replace(fact_rows(resolve_lapses(staged_lapses, clients, products), run), "fct_lapses")
    return publish_view(star_join(facts, calendar, clients, products), "analytical_lapses")
