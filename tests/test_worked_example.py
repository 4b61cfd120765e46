"""Every report and delivery check on one small warehouse, against answers worked out by hand.

All clients, products and lapses are made up for these tests.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lapsehouse import schemas
from lapsehouse.operators.dedup import duplicated_rows
from lapsehouse.plans import analytics, clients, facts, products, quality
from lapsehouse.sources.tables import read_table

MAR_1, MAR_3, APR_6 = date(2025, 3, 1), date(2025, 3, 3), date(2025, 4, 6)  # a Saturday, a Monday and a Sunday
SOON, FED = datetime(2025, 4, 7, 12), datetime(2025, 1, 5, 12)


def money(text):
    return Decimal(text).quantize(Decimal("0.01"))


CLIENTS = [
    ("c1", "Anna", "9000", "North", "a.csv", 2, datetime(2024, 1, 5)),
    ("c1", "Ann", "10000", "North", "b.csv", 2, FED),
    ("c2", "Ben", "60000", "North", "b.csv", 3, FED),
    ("c3", "Cy", "", "South", "b.csv", 4, FED),
    ("c4", "Di", "150000", "South", "b.csv", 5, FED),
]
STORED_CLIENTS = [
    (1, "c2", "Ben", money("50000"), "North", False, FED),
    (2, "c4", "Di", money("150000"), "South", False, FED),
    (5, "c9", "Old", money("30000"), "North", False, FED),
    (6, "c8", "Nil", None, "South", False, FED),
]
PRODUCTS = [("export_20250101.txt", i + 1, x) for i, x in enumerate(["banner", "prod_a|Alpha|Gold|Active", " PROD_B |Beta|Silver|Inactive"])]
STORED_PRODUCTS = [(7, "PROD_C", "Gamma", "Gold", True, FED)]
LAPSES = [
    ("c1", "PROD_A", MAR_1, "P1", money("100"), "Lapsed", "f1", 1, SOON),
    ("c1", "PROD_A", MAR_1, "P1", money("100"), "Lapsed", "f1", 1, SOON),
    ("c1", "prod_b", MAR_3, "P1", money("50"), "Reinstated", "f1", 2, SOON),
    ("c2", "PROD_A", MAR_3, "P2", None, "lapsed ", "f1", 3, SOON),
    ("c3", "PROD_C", APR_6, "P3", money("-20"), "Lapsed", "f1", 4, SOON),
    ("zz", "PROD_A", MAR_3, "P4", money("10"), "Lapsed", "f2", 1, SOON),
    (None, "PROD_X", MAR_3, "P5", money("10"), "Pending", "f2", 2, SOON),
    ("c9", "PROD_A", date(2023, 12, 31), "P6", money("10"), "Lapsed", "f2", 3, datetime(2024, 6, 1, 12)),
    ("c9", "PROD_B", None, "P7", money("5"), "Cancelled", "f2", 4, SOON),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    for name, rows, schema in (
        ("client_records", CLIENTS, schemas.CLIENT_RECORDS),
        ("client_dim_state", STORED_CLIENTS, schemas.CLIENT_DIM_STATE),
        ("product_lines", PRODUCTS, schemas.RAW_LINES),
        ("product_dim_state", STORED_PRODUCTS, schemas.PRODUCT_DIM_STATE),
        ("lapse_records", LAPSES, schemas.LAPSE_RECORDS),
        ("check_log", [], schemas.CHECK_LOG),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


#: The median of the known incomes 10,000, 30,000, 60,000 and 150,000 fills the gaps of c3 and c8.
FILLED = money("45000")
REPORTS = {
    analytics.monthly_lapses_by_product: [
        (2025, 3, "PROD_A", 3, money("200"), 2), (2025, 3, "PROD_B", 1, money("50"), 1), (2025, 4, "PROD_C", 1, money("-20"), 1)
    ],
    analytics.premium_at_risk_by_province_tier: [
        ("North", "Gold", 3, money("200"), 100.0), ("North", "Silver", 1, money("50"), 50.0), ("South", "Gold", 1, money("-20"), -20.0)
    ],
    analytics.weekend_lapse_share: [(2025, 3, 4, 2, 0.5), (2025, 4, 1, 1, 1.0)],
    analytics.lapse_status_mix_by_month: [
        (2025, 3, "Lapsed", 2, 0.5), (2025, 3, "Reinstated", 1, 0.25), (2025, 3, "lapsed ", 1, 0.25), (2025, 4, "Lapsed", 1, 1.0)
    ],
    analytics.top_products_by_lapsed_premium: [
        (1, "PROD_A", "Alpha", "Gold", 3, money("200")), (2, "PROD_C", "Gamma", "Gold", 1, money("-20"))
    ],
    analytics.repeat_lapse_policies: [("P1", 3, 2, MAR_1, MAR_3, ["Lapsed", "Reinstated"])],
    analytics.client_lapse_profile: [
        ("c1", "Ann", "North", money("10000"), False, 3, money("250"), 2, MAR_1, MAR_3),
        ("c2", "Ben", "North", money("60000"), False, 1, None, 1, MAR_3, MAR_3),
        ("c3", "Cy", "South", FILLED, True, 1, money("-20"), 1, APR_6, APR_6),
    ],
    analytics.income_band_lapses: [
        ("under 20000", False, 3, 1, money("250")), ("50000-99999", False, 1, 1, None), ("20000-49999", True, 1, 1, money("-20"))
    ],
    analytics.inactive_product_lapses: [("PROD_B", "Beta", 1, money("50"), MAR_3)],
    analytics.province_lapse_rates: [("North", 3, 2, 4, 4000 / 3), ("South", 3, 1, 1, 1000 / 3)],
    analytics.lapse_reinstatement_rates: [(2025, 3, "PROD_A", 2, 0, 0.0), (2025, 4, "PROD_C", 1, 0, 0.0)],
    facts.orphan_client_ids: [("zz", 1, money("10"), SOON), (None, 1, money("10"), SOON)],
    facts.orphan_product_codes: [("PROD_X", 1, 1)],
    facts.lapse_file_quality: [("f1", 5, 0, 0, 0, 1), ("f2", 4, 2, 1, 2, 0)],
    facts.validate_lapse_records: [
        ("f1", 1, ["repeated"]), ("f1", 3, ["no_premium"]), ("f1", 4, ["negative_premium"]), ("f2", 1, ["no_client"]),
        ("f2", 2, ["no_client", "no_product"]), ("f2", 3, ["bad_date"]), ("f2", 4, ["bad_date"]),
    ],
    facts.late_lapse_arrivals: [("f2", 3, "P6", date(2023, 12, 31), datetime(2024, 6, 1, 12), 153)],
    facts.exact_duplicate_lapses: [("f1", 1, 2)],
    clients.duplicate_client_ids: [("c1", 2)],
    clients.duplicated_client_rows: [("c1", "a.csv", 2, "Anna", "9000", "North", 1), ("c1", "b.csv", 2, "Ann", "10000", "North", 1)],
    clients.client_dimension_changes: [
        ("c1", "new", []), ("c2", "changed", ["income"]), ("c3", "new", []), ("c4", "unchanged", []), ("c8", "absent", []), ("c9", "absent", [])
    ],
    clients.dedup_reconciliation: [(5, 4, 1, 1, 0)],
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report(spark, tables, report):
    assert sorted(map(tuple, report(spark, tables).collect()), key=str) == sorted(REPORTS[report], key=str)


def test_days_without_lapses_are_listed(spark, tables):
    days = analytics.daily_lapse_calendar(spark, tables).collect()
    assert len(days) == 1096
    assert {(r.full_date, r.lapses, r.premium_total) for r in days if r.lapses} == {
        (MAR_1, 2, money("200")), (MAR_3, 2, money("50")), (APR_6, 1, money("-20"))
    }


def test_checks_count_what_is_wrong(spark, tables):
    single = [quality.check_null_incomes, quality.check_duplicate_clients, quality.check_orphan_clients, quality.check_orphan_products]
    found = [check(spark, tables).first() for check in [*single, quality.check_invalid_dates]]
    assert [(r.status, r.rows_affected) for r in found] == [("FAIL", n) for n in (1, 1, 2, 1, 2)]
    # The dimension of a run has one row for each client, and its gaps are filled.
    assert [r.rows_affected for r in quality.quality_checks(spark, tables).collect()] == [0, 0, 2, 1, 2]


def test_facts_and_their_view(spark, tables):
    keys = {"c1": 7, "c2": 1, "c3": 8, "c9": 5}
    codes = {"PROD_A": 8, "PROD_B": 9, "PROD_C": 7}
    loaded = facts.load_lapse_facts(spark, tables).collect()
    assert sorted((r.policy_id, r.client_key or 0, r.product_key or 0, r.lapse_date_key or 0) for r in loaded) == sorted(
        (policy, keys.get(c, 0), codes.get(p.upper(), 0), int(f"{d:%Y%m%d}") if d else 0) for c, p, d, policy, *_ in LAPSES
    )
    assert len({r.lapse_id for r in loaded}) == 9
    view = facts.analytical_lapses(spark, tables).collect()
    assert sorted((r.policy_id, r.client_name, r.income, r.product_name, r.is_weekend) for r in view) == [
        ("P1", "Ann", money("10000"), "Alpha", True), ("P1", "Ann", money("10000"), "Alpha", True),
        ("P1", "Ann", money("10000"), "Beta", False), ("P2", "Ben", money("60000"), "Alpha", False), ("P3", "Cy", FILLED, "Gamma", True),
    ]


def test_product_changes(spark, tables):
    assert {(r[0], r[1]) for r in products.product_dimension_changes(spark, tables).collect()} == {
        ("PROD_A", "new"), ("PROD_B", "new"), ("PROD_C", "absent")
    }


def test_rows_of_repeated_keys(spark, tables):
    assert duplicated_rows(read_table(spark, tables, "client_records"), ["client_id"]).count() == 2
