"""Jobs across policies and over time, against SQL and on small made-up rows; and joins and medians under skew."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from lapsehouse.operators.dedup import duplicated_rows, losing_rows
from lapsehouse.operators.median import group_medians
from lapsehouse.plans import portfolio, portfolio_sql
from lapsehouse.sources.warehouse import Warehouse


def rows_of(sql, folder):
    con = duckdb.connect()
    for name in ("lapse_records", "client_records", "product_lines", "client_dim_state", "product_dim_state"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def plain(row):
    return tuple(tuple(v) if isinstance(v, list) else round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (portfolio.clients_with_concurrent_lapses, portfolio_sql.CLIENTS_WITH_CONCURRENT_LAPSES),
        (portfolio.lapse_cube, portfolio_sql.LAPSE_CUBE),
        (portfolio.lapse_duration_curve, portfolio_sql.LAPSE_DURATION_CURVE),
    ],
)
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    want = Counter(map(plain, rows_of(sql, tables)))
    assert want and Counter(map(plain, job(spark, tables).collect())) == want


def test_rolling_clients_are_near_the_exact_counts(spark, data_root):
    tables = f"{data_root}/sf0.001"
    exact = {day: counts for day, *counts in rows_of(portfolio_sql.EXACT_ROLLING_CLIENTS, tables)}
    got = portfolio.rolling_lapsing_clients(spark, tables).collect()
    assert {r.full_date for r in got} == set(exact)
    for row in got:
        for estimate, count in zip(row[1:], exact[row.full_date]):
            assert abs(estimate - count) <= 0.05 * count


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_concurrent_lapses(spark):
    spells = [
        ("a", "p1", 0, 10), ("a", "p2", 5, None), ("a", "p3", 9, 12), ("a", "p1", 10, 11),  # three on days 9, 10
        ("b", "p4", 0, 5), ("b", "p5", 5, 9),  # one ends as the other begins
        ("c", "p6", 3, 3), ("c", "p7", 3, None), ("c", "p8", 4, 6),  # the first ends on its first day
    ]
    rows = [(c, p, day(a), None if b is None else day(b)) for c, p, a, b in spells]
    found = portfolio.concurrent_lapses(spark.createDataFrame(rows, "client_id string, policy_id string, lapsed_on date, reinstated_on date"))
    assert sorted(map(plain, found.collect())) == [("a", 3, day(9), ("p1", "p2", "p3")), ("c", 2, day(4), ("p7", "p8"))]


def test_cube_counts_clients_without_repeating_them_for_each_level(spark):
    rows = [
        ("a", "P", "T1", day(0), 2, 5), ("a", "P", "T1", day(31), 1, None), ("a", "P", "T2", day(31), 1, 1),
        ("b", "P", "T1", day(0), 1, 1), ("c", None, None, day(0), 1, None),
    ]
    schema = "client_id string, province string, tier string, month date, lapses bigint, premium_total decimal(24,2)"
    cube = portfolio.client_cube(spark.createDataFrame([(*r[:5], None if r[5] is None else Decimal(r[5])) for r in rows], schema))
    got = {tuple(r[:6]): tuple(r[6:]) for r in cube.collect()}
    assert got[None, None, None, True, True, True] == (6, 3, 7)
    assert got["P", None, None, False, True, True] == (5, 2, 7)
    assert got[None, None, None, False, False, True] == (1, 1, None)
    assert got[None, "T1", None, True, False, True] == (4, 2, 6)
    assert got[None, None, day(31), True, True, False] == (2, 1, 1)
    assert got["P", "T1", day(0), False, False, False] == (3, 2, 6)
    repeated = [x for x in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in x]
    assert repeated and not any("client_id" in x for x in repeated)


def test_deliveries_add_to_the_stored_sketches(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = [(day(0), "a"), (day(0), "b"), (day(1), "a")]
    second = [(day(1), "c"), (day(40), "d")]
    for name, rows in (("1", first), ("2", second), ("2", second)):
        portfolio.add_daily_clients(wh, spark.createDataFrame(rows, "full_date date, client_id string"), name)
    stored = wh.read("daily_clients")
    assert stored.count() == 4
    assert portfolio.distinct_clients(stored, "2024-01-01", "2024-01-02") == 3
    assert portfolio.distinct_clients(stored, "2025-01-01", "2025-01-02") == 0
    by_day = {r.full_date: tuple(r[1:]) for r in portfolio.rolling_clients(stored).collect()}
    assert [by_day[day(n)] for n in (0, 1, 29, 30, 31, 40, 365, 366, 405)] == [
        (2, 2), (3, 3), (3, 3), (2, 3), (0, 3), (1, 4), (0, 3), (0, 1), (0, 0)
    ]


def test_duration_curve(spark):
    spells = [("x", 2, True), ("x", 2, True), ("x", 3, False), ("x", 5, True), ("x", 9, False), (None, 1, True)]
    curve = portfolio.duration_curve(spark.createDataFrame(spells, "tier string, days int, ended boolean"), "tier")
    got = {(r.tier, r.days): (r.at_risk, r.reinstated, round(r.still_lapsed, 9)) for r in curve.collect()}
    assert got == {("x", 2): (5, 2, 0.6), ("x", 5): (2, 1, 0.3), (None, 1): (1, 1, 0)}


def test_medians_read_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(n):
        read.add(1)
        return n

    counted = F.udf(count, "decimal(14,2)").asNondeterministic()  # else a filter may call it once more
    values = spark.range(1000).select((F.col("id") % 3).alias("g"), counted(F.col("id").cast("decimal(14,2)")).alias("v"))
    assert {r.g: float(r.median) for r in group_medians(values, "v", ["g"]).collect()} == {0: 499.5, 1: 499.0, 2: 500.0}
    assert read.value == 1000


@pytest.mark.parametrize(
    "job", [lambda df: duplicated_rows(df, ["k"]), lambda df: losing_rows(df, ["k"], ["n"], ["n"])], ids=["duplicated", "losing"]
)
def test_hot_key_is_split(spark, tmp_path, job):
    rows = spark.range(200_000).select(F.when(F.col("id") % 5 < 2, 0).otherwise(F.col("id") % 50_000).alias("k"), F.col("id").alias("n"))
    rows.withColumn("text", F.sha2(F.col("n").cast("string"), 256)).write.parquet(f"{tmp_path}/rows")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        df = job(spark.read.parquet(f"{tmp_path}/rows"))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
