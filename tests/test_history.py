"""Client versions, lapses as of their day and lapse spells, by hand and against plain Python."""

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lapsehouse.operators import numbering
from lapsehouse.operators.materialize import materialize
from lapsehouse.plans import history
from lapsehouse.plans.staging import with_parsed_income
from lapsehouse.schemas import LAPSE_RECORDS
from lapsehouse.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def versions(spark, tables):
    """``client_id -> [(name, income, province, valid_from)]``, worked out in Python."""
    rows = with_parsed_income(read_table(spark, tables, "client_records")).select(
        "client_id", "received_at", "line_no", "source_file", "name", "income_value", "province"
    ).distinct().collect()
    out = {}
    for client, own in groupby(sorted(map(tuple, rows), key=lambda r: r[:4]), key=lambda r: r[0]):
        out[client] = []
        for r in own:
            if not out[client] or out[client][-1][:3] != r[4:]:
                out[client].append((*r[4:], r[1]))
    return out


def test_client_history(spark, tables, versions):
    got = defaultdict(list)
    for r in history.client_lapse_history_scd2(spark, tables).orderBy("client_id", "version").collect():
        got[r.client_id].append(r)
    assert {c: [(r.name, r.income, r.province, r.valid_from) for r in own] for c, own in got.items()} == versions
    for own in got.values():
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        assert [r.valid_to for r in own] == [r.valid_from for r in own[1:]] + [None]
        assert [r.is_current for r in own] == [False] * (len(own) - 1) + [True]


def test_lapses_as_of_their_day(spark, tables, versions):
    lapses = read_table(spark, tables, "lapse_records").select("source_file", "row_index", "client_id", "lapse_date").distinct()
    expected = set()
    for file, row, client, day in lapses.collect():
        if day is not None and client in versions:
            end = datetime.combine(day + timedelta(1), time())
            n = sum(v[3] < end for v in versions[client])
            expected.add((file, row, max(n, 1), *versions[client][max(n, 1) - 1][:3], n > 0))
    got = history.lapses_with_client_as_of(spark, tables)
    rows = got.select("source_file", "row_index", "version", "name", "income", "province", "on_record").collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_lapse_spells(spark):
    """Made-up events of two policies."""
    def event(i, policy, day, status):
        return ("1", "P", date(2025, 1, day) if day else None, policy, None, status, "f", i, datetime(2025, 2, 1))

    rows = [
        event(1, "A", 1, "Reinstated"), event(2, "A", 2, "lapsed "), event(3, "A", 5, "LAPSED"), event(3, "A", 5, "LAPSED"),
        event(4, "A", 6, "Pending"), event(5, "A", 9, "Reinstated"), event(6, "A", 10, "Reinstated"), event(7, "A", 20, "Lapsed"),
        event(8, "B", 3, "Lapsed"), event(9, "B", 3, "Reinstated"), event(10, "B", None, "Lapsed"), event(11, None, 4, "Lapsed"),
        event(12, "C", 4, None),
    ]
    got = history.lapse_spells(spark.createDataFrame(rows, LAPSE_RECORDS)).orderBy("policy_id", "spell").collect()
    assert [tuple(r) for r in got] == [
        ("A", 1, date(2025, 1, 2), date(2025, 1, 9), 7, 2),
        ("A", 2, date(2025, 1, 20), None, None, 1),
        ("B", 1, date(2025, 1, 3), date(2025, 1, 3), 0, 1),
    ]


def test_lapses_are_read_once_to_find_their_clients(spark):
    read = spark.sparkContext.accumulator(0)

    def count(client):
        read.add(1)
        return client

    counted = F.udf(count).asNondeterministic()
    lapses = spark.range(100).select(
        F.lit("f").alias("source_file"), F.col("id").alias("row_index"), F.lit("1").alias("client_id"), F.lit(date(2025, 1, 5)).alias("lapse_date"),
        counted(F.col("id").cast("string")).alias("policy_id"), F.lit(None).cast("decimal(14,2)").alias("premium_amount"),
    )
    versions = [("1", n, f"name {n}", None, None, datetime(2025, 1, day)) for n, day in ((1, 5), (2, 5), (3, 6))]
    versions = spark.createDataFrame(versions, "client_id string, version int, name string, income decimal(14,2), province string, valid_from timestamp")
    found = history.lapses_as_of(lapses, versions)
    assert {(r.version, r.name, r.on_record) for r in found.collect()} == {(2, "name 2", True)}
    assert read.value == 100
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def stored_by_spells(spark, data_root, monkeypatch):
    """Columns and plans of the tables that are stored while rows are numbered."""
    stored = []

    def record(df):
        stored.append((set(df.columns), df._jdf.queryExecution().optimizedPlan().toString()))
        return materialize(df)

    monkeypatch.setattr(numbering, "materialize", record)
    history.lapse_spells(read_table(spark, f"{data_root}/sf0.001", "lapse_records"), "client_id")
    return stored


def test_spells_leave_the_order_behind(spark, data_root, monkeypatch):
    stored = stored_by_spells(spark, data_root, monkeypatch)
    assert stored and not any(columns & {"ingested_at", "source_file", "row_index"} for columns, _ in stored)


def test_spells_compare_only_what_they_use(spark, data_root, monkeypatch):
    plan = stored_by_spells(spark, data_root, monkeypatch)[0][1]
    compared = [line for line in plan.splitlines() if "Aggregate" in line]
    assert compared and not any("premium_amount" in line for line in compared)
