"""The nine-client, five-product sample case worked out by hand (names made up for the test)."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from lapsehouse.plans.clients import archived_rows, client_dimension_from_empty
from lapsehouse.plans.products import product_dimension_from_empty
from lapsehouse.runs import SCHEDULED_RUN
from lapsehouse.schemas import CLIENT_RECORDS, RAW_LINES

CLIENTS = [
    ("1", "Ann Able", "50000.0", "A"),
    ("2", "Ben Bold", "62000.0", "B"),
    ("3", "Cy Calm", "", "A"),
    ("4", "Di Deft", "45000.0", "C"),
    ("4", "Di Deft", "45000.0", "C"),
    ("5", "Ed Eager", "", "B"),
    ("6", "Flo Fair", "71000.0", "A"),
    ("7", "Gus Glad", "55000.0", "B"),
    ("8", "Hal Hale", "", "C"),
]


def _records(spark):
    t = datetime(2025, 1, 1)
    rows = [(c, n, i, p, "clients.csv", line + 2, t) for line, (c, n, i, p) in enumerate(CLIENTS)]
    # The two copies of client 4 are one staged row delivered twice.
    rows[4] = rows[3]
    return spark.createDataFrame(rows, CLIENT_RECORDS)


def test_clients_golden(spark):
    dim = client_dimension_from_empty(_records(spark))
    got = {r["client_id"]: (r["income"], r["income_imputed"]) for r in dim.collect()}
    assert len(got) == 8
    assert got == {
        "1": (Decimal("50000.00"), False),
        "2": (Decimal("62000.00"), False),
        "3": (Decimal("55000.00"), True),
        "4": (Decimal("45000.00"), False),
        "5": (Decimal("55000.00"), True),
        "6": (Decimal("71000.00"), False),
        "7": (Decimal("55000.00"), False),
        "8": (Decimal("55000.00"), True),
    }
    assert [r["client_key"] for r in dim.orderBy("client_id").collect()] == list(range(1, 9))
    assert archived_rows(_records(spark), SCHEDULED_RUN).count() == 1


def test_products_golden(spark):
    lines = ["--- export ---", "prod_001|Hospital Plan|Tier 1|Active", "PROD_002|Dental Cover|Tier 2|Active",
             "prod_003|Full Medical|Tier 3|Inactive", "prod_004|Gap Cover|Tier 1|Active",
             "PROD_005|Primary Care|Tier 2|Active"]
    df = spark.createDataFrame([("export.txt", i + 1, x) for i, x in enumerate(lines)], RAW_LINES)
    dim = product_dimension_from_empty(df).orderBy("product_key").collect()
    assert [r["product_code"] for r in dim] == [f"PROD_00{i}" for i in range(1, 6)]
    assert [r["is_active"] for r in dim] == [True, True, False, True, True]


def test_product_code_variants_collapse(spark):
    lines = ["banner", "prod_1|Old| t |Active", " PROD_1 |New|t| active ", "Prod_2|X|t|", "bad|line"]
    df = spark.createDataFrame([("export_1.txt", i + 1, x) for i, x in enumerate(lines)], RAW_LINES)
    dim = {r["product_code"]: r for r in product_dimension_from_empty(df).collect()}
    assert set(dim) == {"PROD_1", "PROD_2"}
    assert dim["PROD_1"]["product_name"] == "New" and dim["PROD_1"]["is_active"]
    assert dim["PROD_2"]["is_active"] is False
    assert df.filter(F.col("line_no") == 1).count() == 1


def test_calendar_extension_keeps_existing_days(spark):
    from datetime import date

    from lapsehouse.plans.calendar import calendar_days, extend_calendar

    current = calendar_days(spark, date(2024, 1, 1), date(2024, 1, 31))
    extended = extend_calendar(current, date(2024, 1, 15), date(2024, 2, 29))
    assert extended.count() == 60
    assert extended.select("date_key").distinct().count() == 60
