"""Whole jobs on the provided tables: laws, repeatability, resumption, approximations, plans."""

import csv
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsehouse.plans import analytics, clients, facts, quality, staging
from lapsehouse.plans.facts import analytical_rows
from lapsehouse.runs import Run, SCHEDULED_RUN
from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_dedup_reconciliation_law(spark, tables):
    row = clients.dedup_reconciliation(spark, tables).first()
    assert row["staged_rows"] == row["surviving_clients"] + row["archived_rows"]
    assert row["staged_rows"] == read_table(spark, tables, "client_records").count()


def test_client_upsert_is_repeatable(spark, tables):
    records = read_table(spark, tables, "client_records")
    state = read_table(spark, tables, "client_dim_state")
    once = clients.upsert_clients(state, records)
    twice = clients.upsert_clients(once, records)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    old = {r["client_id"]: r["client_key"] for r in state.collect()}
    new = {r["client_id"]: r["client_key"] for r in once.collect()}
    assert all(new[k] == v for k, v in old.items())
    assert len(set(new.values())) == len(new)


def test_known_incomes_never_change(spark, tables):
    dim = clients.client_dimension_from_empty(read_table(spark, tables, "client_records"))
    incoming = clients.incoming_clients(read_table(spark, tables, "client_records"))
    known = {r["client_id"]: r["income"] for r in incoming.filter(F.col("income").isNotNull()).collect()}
    got = {r["client_id"]: r["income"] for r in dim.filter(~F.col("income_imputed")).collect()}
    assert got == known


def test_ingest_client_csv_matches_python_csv(spark, tables):
    lines = read_table(spark, tables, "client_csv_lines").collect()
    headers, expected, rejected = {}, {}, set()
    for r in sorted(lines, key=lambda r: (r["source_file"], r["line_no"])):
        fields = next(csv.reader([r["line"]])) if r["line"] else [""]
        if r["line_no"] == 1:
            headers[r["source_file"]] = [h.strip().lower().replace(" ", "_") for h in fields]
    for r in lines:
        if r["line_no"] == 1:
            continue
        fields = next(csv.reader([r["line"]])) if r["line"] else [""]
        header = headers[r["source_file"]]
        if len(fields) != len(header):
            rejected.add((r["source_file"], r["line_no"]))
            continue
        row = {}
        for col in ("client_id", "name", "income", "province"):
            v = fields[header.index(col)] if col in header else None
            row[col] = None if v is None or v in staging_markers() else v
        expected[(r["source_file"], r["line_no"])] = row
    got = {(r["source_file"], r["line_no"]): r.asDict() for r in staging.client_csv_rows(read_table(spark, tables, "client_csv_lines")).collect()}
    got = {k: {c: v[c] for c in ("client_id", "name", "income", "province")} for k, v in got.items()}
    assert got == expected
    bad = {(r["source_file"], r["line_no"]) for r in staging.rejected_client_csv_lines(spark, tables).collect()}
    assert bad == rejected


def staging_markers():
    from lapsehouse.functions.text import MISSING_MARKERS

    return set(MISSING_MARKERS)


@pytest.fixture()
def fresh_warehouse(spark, tmp_path):
    previous = spark.conf.get("spark.lapsehouse.warehouse.dir", None)
    spark.conf.set("spark.lapsehouse.warehouse.dir", str(tmp_path / "warehouse"))
    yield
    if previous is None:
        spark.conf.unset("spark.lapsehouse.warehouse.dir")
    else:
        spark.conf.set("spark.lapsehouse.warehouse.dir", previous)


def test_append_new_lapse_files_resumes_without_duplicates(spark, tables, fresh_warehouse):
    run = Run("resume-test", SCHEDULED_RUN.run_ts)
    first = facts.append_new_lapse_files(spark, tables, run, max_rows_per_batch=1, max_batches=2)
    assert first.count() == 2
    final = facts.append_new_lapse_files(spark, tables, run, max_rows_per_batch=1)
    again = facts.append_new_lapse_files(spark, tables, run, max_rows_per_batch=1)
    rows = {r["source_file"]: (r["rows"], r["facts"]) for r in final.collect()}
    assert rows == {r["source_file"]: (r["rows"], r["facts"]) for r in again.collect()}
    assert all(n == f for n, f in rows.values())
    lapses = read_table(spark, tables, "lapse_records")
    new_files = lapses.groupBy("source_file").agg(F.min("ingested_at").alias("t")).filter(
        F.col("t") >= F.lit("2025-07-01 00:00:00").cast("timestamp")
    )
    assert set(rows) == {r[0] for r in new_files.collect()}


def test_files_landed_late_get_unused_ids(spark, tables, tmp_path, fresh_warehouse):
    """A file that lands later, yet arrived before others, takes none of their ids."""
    folder = str(tmp_path / "in")
    for name in ("client_records", "client_dim_state", "product_lines", "product_dim_state"):
        read_table(spark, tables, name).write.parquet(f"{folder}/{name}.parquet")
    lapses = read_table(spark, tables, "lapse_records").filter("ingested_at >= '2025-07-01'")
    late = lapses.agg(F.min_by("source_file", "ingested_at")).first()[0]
    for part in (lapses.filter(F.col("source_file") != late), lapses.filter(F.col("source_file") == late)):
        part.write.mode("append").parquet(f"{folder}/lapse_records.parquet")
        facts.append_new_lapse_files(spark, folder, Run("late-test", SCHEDULED_RUN.run_ts))
    stored = Warehouse.for_inputs(spark, folder).read("fct_lapses_incremental")
    assert stored.count() == lapses.count() == stored.select("lapse_id").distinct().count()


def test_log_checks_with_retry_is_repeatable(spark, tables):
    # Each result is read before the next run replaces the run's log partition.
    first = Counter(map(tuple, quality.log_checks_with_retry(spark, tables).collect()))
    second = Counter(map(tuple, quality.log_checks_with_retry(spark, tables).collect()))
    assert first == second
    assert len({row[0] for row in first}) == sum(first.values())
    log = read_table(spark, tables, "check_log")
    retried = quality.retried_run_id(log)
    assert sum(v for row, v in first.items() if row[1] == retried) == 5


def test_approximate_profiles_within_bounds(spark, tables):
    rows = analytical_rows(spark, tables)
    exact = {r["product_code"]: r["n"] for r in rows.groupBy("product_code").agg(F.count_distinct("client_id").alias("n")).collect()}
    for r in analytics.approx_distinct_clients_by_product(spark, tables).collect():
        assert abs(r["approx_clients"] - exact[r["product_code"]]) <= 0.05 * exact[r["product_code"]]
    premiums = {}
    for r in rows.filter(F.col("premium_amount").isNotNull()).select("tier", "premium_amount").collect():
        premiums.setdefault(r["tier"], []).append(r["premium_amount"])
    for r in analytics.approx_premium_quantiles(spark, tables).collect():
        values = sorted(premiums[r["tier"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)
    lapses = read_table(spark, tables, "lapse_records").filter(F.col("client_id").isNotNull())
    counts = Counter(r[0] for r in lapses.select("client_id").collect())
    total = sum(counts.values())
    hitters = {r["client_id"]: r["approx_lapses"] for r in analytics.approx_top_lapsing_clients(spark, tables).collect()}
    assert {c for c, f in counts.items() if f >= 0.001 * total} <= set(hitters)
    assert all(counts[c] >= 0.0005 * total and abs(f - counts[c]) <= 0.0005 * total for c, f in hitters.items())


def test_star_view_plan_has_no_python_and_no_unpartitioned_window(spark, tables):
    view = facts.analytical_lapses(spark, tables)
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_refresh_is_repeatable(spark, tables):
    first = {r[0]: r[1] for r in __import__("lapsehouse.plans.warehouse", fromlist=["x"]).refresh_warehouse(spark, tables).collect()}
    second = {r[0]: r[1] for r in __import__("lapsehouse.plans.warehouse", fromlist=["x"]).refresh_warehouse(spark, tables).collect()}
    assert first == second
    assert first["quality_checks"] == 5 and first["dim_date"] == 1096
    assert spark.table("analytical_lapses").count() == first["analytical_lapses"]
    assert spark.table("quality_summary").count() == 5


def test_summary_and_latest_checks_follow_the_retried_run(spark, tmp_path):
    from datetime import datetime

    from lapsehouse.operators.quality import RUN_CHECKS
    from lapsehouse.schemas import CHECK_LOG

    # Two made-up runs; the second was retried: a partial first attempt, then all five checks.
    rows, check_id = [], 0
    for run, ts, checks in (
        ("run-a", datetime(2026, 1, 1, 6), RUN_CHECKS),
        ("run-b", datetime(2026, 2, 1, 6), RUN_CHECKS[:2]),
        ("run-b", datetime(2026, 2, 1, 7), RUN_CHECKS),
    ):
        for c in checks:
            check_id += 1
            rows.append((check_id, run, c.name, ts, "PASS", 0, c.pass_text))
    spark.createDataFrame(rows, CHECK_LOG).write.parquet(str(tmp_path / "check_log.parquet"))
    summary = quality.quality_summary(spark, str(tmp_path)).collect()
    assert len(summary) == 5 and all(r["check_timestamp"] == datetime(2026, 2, 1, 7) for r in summary)
    assert [r["check_name"] for r in summary] == [c.name for c in reversed(RUN_CHECKS)]
    latest = {r["check_name"]: r["run_id"] for r in quality.latest_run_checks(spark, str(tmp_path)).collect()}
    assert latest == {c.name: "run-b" for c in RUN_CHECKS}
    trend = quality.check_history_trend(spark, str(tmp_path)).filter(F.col("check_name") == RUN_CHECKS[0].name)
    feb = trend.filter(F.month("month") == 2).first()
    assert (feb["entries"], feb["runs"], feb["failures"]) == (2, 1, 0)


def test_reinstatement_rates_match_brute_force(spark):
    from datetime import date

    # Made-up view rows: policy, product, day, status.
    rows = [
        ("P1", "A", date(2025, 1, 5), "Lapsed"), ("P1", "A", date(2025, 2, 1), "Reinstated"),
        ("P2", "A", date(2025, 1, 9), " lapsed "), ("P2", "A", date(2025, 1, 9), "Reinstated"),
        ("P3", "A", date(2025, 1, 20), "LAPSED"), ("P3", "A", date(2025, 1, 2), "Reinstated"),
        ("P4", "B", date(2025, 3, 1), "Pending"), ("P5", "B", date(2025, 3, 3), "Lapsed"),
        ("P5", "B", date(2025, 3, 1), "Lapsed"), (None, "B", date(2025, 3, 3), "Lapsed"),
    ]
    df = spark.createDataFrame(rows, "policy_id string, product_code string, full_date date, lapse_status string")
    got = {(r["year"], r["month_number"], r["product_code"]): (r["lapsed_policies"], r["reinstated_policies"])
           for r in analytics.reinstatement_rates(df).collect()}
    expected = {}
    for policy, product in {(p, c) for p, c, _, _ in rows if p is not None}:
        mine = [(d, s.strip().lower()) for p, c, d, s in rows if (p, c) == (policy, product)]
        lapses = [d for d, s in mine if s == "lapsed"]
        if not lapses:
            continue
        first = min(lapses)
        back = any(s == "reinstated" and d > first for d, s in mine)
        key = (first.year, first.month, product)
        n, r = expected.get(key, (0, 0))
        expected[key] = (n + 1, r + int(back))
    assert got == expected


def test_approx_province_median_rank_within_bound(spark, tables):
    newest = clients.newest_parsed(read_table(spark, tables, "client_records")).filter(F.col("income_outcome") == "valid")
    values = {}
    for r in newest.select("province", "income_value").collect():
        values.setdefault(r["province"], []).append(r["income_value"])
    got = analytics.approx_province_income_median(spark, tables).collect()
    assert {r["province"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["province"]])
        n = len(vals)
        assert r["known_incomes"] == n
        target = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["approx_median"]]
        assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_staged_rows_by_file_accounts_for_every_line(spark, tables):
    per_file = staging.staged_rows_by_file(spark, tables)
    products = per_file.filter(F.col("table_name") == "products").agg(
        F.sum(F.col("rows_staged") + F.col("rows_rejected"))
    ).first()[0]
    lines = read_table(spark, tables, "product_lines").filter(F.col("line_no") != 1).count()
    assert products == lines
    lapses = per_file.filter(F.col("table_name") == "lapses").agg(F.sum("rows_staged")).first()[0]
    assert lapses == read_table(spark, tables, "lapse_records").count()


def test_report_scan_reads_only_the_columns_it_needs(spark, tables):
    plan = analytics.monthly_lapses_by_product(spark, tables)._jdf.queryExecution().executedPlan().toString()
    lapse_scans = [line for line in plan.splitlines() if "lapse_records.parquet" in line]
    assert lapse_scans, plan
    for line in lapse_scans:
        schema = line[line.index("ReadSchema: ") :]
        assert "client_id" in schema and "premium_amount" in schema
        assert "ingested_at" not in schema and "source_file" not in schema and "policy_id" not in schema
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
