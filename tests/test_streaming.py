"""Streaming jobs stopped and restarted from their checkpoints (deliveries made up for the test)."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lapsehouse.schemas import CLIENT_DIM, CLIENT_RECORDS, LAPSE_RECORDS, PRODUCT_DIM
from lapsehouse.streaming import lapses as streams


def _lapse(i, file, t, code="PROD_000001", d=date(2025, 3, 1), client="1"):
    return (client, code, d, f"POL{i}", Decimal("10.00"), "Lapsed", file, i, t)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_distinct_lapses_keep_late_rows_and_restart_without_reemitting(spark, tmp_path):
    landing, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    t1, t2 = datetime(2025, 3, 2, 8), datetime(2025, 3, 30, 8)
    first, late = _lapse(1, "f1", t1), _lapse(4, "f0", t1, d=None)
    for k, rows in enumerate([[first, first, _lapse(2, "f1", t1)], [_lapse(3, "f2", t2)] * 2, [late, late, first]]):
        _land(spark, rows, LAPSE_RECORDS, f"{landing}/d{k}")
        streams.finish(streams.start_distinct_lapses(streams.delivery_stream(spark, f"{landing}/*"), out, chk))
    got = sorted((r["source_file"], r["row_index"]) for r in spark.read.parquet(out).collect())
    assert got == [("f0", 4), ("f1", 1), ("f1", 2), ("f2", 3)]


def test_distinct_lapses_write_one_file_a_day(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    _land(spark, [_lapse(i, "f1", datetime(2025, 3, 1 + i % 3, 8)) for i in range(60)], LAPSE_RECORDS, f"{tmp_path}/in/d1")
    try:
        spark.conf.set(setting, "false")
        landed = streams.delivery_stream(spark, f"{tmp_path}/in/*")
        streams.finish(streams.start_distinct_lapses(landed, f"{tmp_path}/out", f"{tmp_path}/chk"))
    finally:
        spark.conf.set(setting, before)
    files = [f.parent.parent.name for f in (tmp_path / "out").rglob("batch_id=*/part-*.parquet")]
    assert sorted(files) == [f"arrival_day=2025-03-0{n}" for n in (1, 2, 3)]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 60


def test_monthly_counts_accumulate_across_restarts(spark, tmp_path):
    landing, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    _land(spark, [_lapse(1, "f1", datetime(2025, 3, 2)), _lapse(2, "f1", datetime(2025, 3, 2), code=" prod_000001")],
          LAPSE_RECORDS, f"{landing}/d1")
    run = lambda: streams.start_updates(
        streams.monthly_lapse_counts(streams.delivery_stream(spark, f"{landing}/*")), out, chk
    ).awaitTermination()
    run()
    # A very late row for the same month still counts.
    _land(spark, [_lapse(3, "f2", datetime(2026, 9, 1)), _lapse(4, "f2", datetime(2026, 9, 1), d=None)],
          LAPSE_RECORDS, f"{landing}/d2")
    run()
    rows = streams.current_rows(spark, out, ["month", "product_code"], ["lapses", "premium_total"]).collect()
    assert [tuple(r) for r in rows] == [(date(2025, 3, 1), "PROD_000001", 3, Decimal("30.00"))]


def test_client_upserts_keep_newest_even_when_older_rows_arrive_later(spark, tmp_path):
    landing, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    new = ("7", "New Name", "100.0", "Eastvale", "c2.csv", 5, datetime(2025, 6, 1))
    old = ("7", "Old Name", "90.0", "Eastvale", "c1.csv", 9, datetime(2025, 1, 1))
    _land(spark, [new], CLIENT_RECORDS, f"{landing}/d1")
    run = lambda: streams.start_updates(
        streams.newest_client_state(streams.client_stream(spark, f"{landing}/*")), out, chk
    ).awaitTermination()
    run()
    _land(spark, [old], CLIENT_RECORDS, f"{landing}/d2")
    run()
    rows = streams.newest_client_rows(spark, out).collect()
    assert [(r["client_id"], r["name"]) for r in rows] == [("7", "New Name")]


def test_fact_stream_numbers_rows_once_across_restarts(spark, tmp_path):
    landing, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    clients = spark.createDataFrame([(1, "1", "A", Decimal("1.00"), "P", False)], CLIENT_DIM)
    products = spark.createDataFrame([(1, "PROD_000001", "X", "T", True)], PRODUCT_DIM)
    _land(spark, [_lapse(1, "f1", datetime(2025, 3, 2)), _lapse(1, "f1", datetime(2025, 3, 2))], LAPSE_RECORDS,
          f"{landing}/d1")
    run = lambda: streams.start_lapse_facts(
        streams.delivery_stream(spark, f"{landing}/*"), clients, products, out, chk
    ).awaitTermination()
    run()
    _land(spark, [_lapse(2, "f2", datetime(2025, 3, 5), client="9")], LAPSE_RECORDS, f"{landing}/d2")
    run()
    facts = spark.read.parquet(out).orderBy("lapse_id").collect()
    assert len({r["lapse_id"] for r in facts}) == 3
    assert [r["client_key"] for r in facts] == [1, 1, None]
    assert all(r["product_key"] == 1 and r["lapse_date_key"] == 20250301 for r in facts)


def test_ingest_quality_emits_each_day_once_when_it_is_over(spark, tmp_path):
    landing, out, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    products = spark.createDataFrame([(1, "PROD_000001", "X", "T", True)], PRODUCT_DIM)

    def deliver(name, *rows):
        _land(spark, list(rows), LAPSE_RECORDS, f"{landing}/{name}")
        days = streams.ingest_quality(streams.delivery_stream(spark, f"{landing}/*"), products)
        streams.finish(streams.start_append(days, out, chk))
        return sorted((r["window_start"], r["rows"], r["bad_date"], r["no_product"]) for r in spark.read.parquet(out).collect())

    assert deliver("d1", _lapse(1, "f1", datetime(2025, 3, 2, 1)), _lapse(2, "f1", datetime(2025, 3, 2, 23), code="nope")) == []
    assert deliver("d2", _lapse(3, "f2", datetime(2025, 3, 3, 5), d=date(2023, 1, 1))) == []
    done = [(datetime(2025, 3, 2), 2, 0, 1), (datetime(2025, 3, 3), 1, 1, 0)]
    assert deliver("d3", _lapse(4, "f3", datetime(2025, 3, 6))) == done
    with pytest.raises(RuntimeError, match="1 rows arrived after"):
        deliver("d4", _lapse(5, "f4", datetime(2025, 3, 2, 5)))
