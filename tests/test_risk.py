"""Lapse risk on made-up clients: those who lapse every month, and those who never do."""

from datetime import date, datetime, timedelta

from lapsehouse import schemas
from lapsehouse.plans.risk import CUT, lapse_risk


def test_risk_follows_past_lapses_and_ignores_later_rows(spark):
    start = datetime(2024, 1, 1)
    clients = [(f"c{i}", "n", None, None, "f", i, start) for i in range(60)]
    late = ("new", "n", None, None, "f", 99, datetime(2026, 7, 1))
    lapses = [
        (f"c{i}", "P", day, None, None, " LAPSED", "f", i, datetime(day.year, day.month, day.day) + timedelta(days=1))
        for i in range(0, 60, 3)
        for day in (CUT - timedelta(days=30 * k + 5) for k in range(20))
    ]
    later = [(f"c{i}", "P", date(2026, 6, 1), None, None, "Lapsed", "f", i, datetime(2026, 8, 1)) for i in range(60)]
    fed = spark.createDataFrame([*clients, late], schemas.CLIENT_RECORDS)
    risk = dict(map(tuple, lapse_risk(fed, spark.createDataFrame(lapses, schemas.LAPSE_RECORDS)).collect()))
    assert set(risk) == {c[0] for c in clients}
    assert all(r > 0.9 if int(c[1:]) % 3 == 0 else r < 0.1 for c, r in risk.items())
    again = dict(map(tuple, lapse_risk(fed, spark.createDataFrame(lapses + later, schemas.LAPSE_RECORDS)).collect()))
    assert all(abs(again[c] - r) < 1e-6 for c, r in risk.items())
    none = lapse_risk(fed, spark.createDataFrame([], schemas.LAPSE_RECORDS)).collect()
    assert len(none) == 60 and {r.risk for r in none} == {0.0}
