import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from lapsehouse.operators import median as median_module
from lapsehouse.operators.dedup import copies_by_digest, duplicate_keys, latest_by_key, losing_rows
from lapsehouse.operators.impute import impute_median
from lapsehouse.operators.merge import assign_new_keys, upsert
from lapsehouse.operators.numbering import number_rows, rank_within_groups
from lapsehouse.operators.quality import NULL_INCOMES, check_count
from lapsehouse.plans.facts import exact_duplicate_lapses


def test_latest_by_key_keeps_newest_and_tolerates_copies(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("a", 2, "mid"), ("b", 1, "only")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_by_key(df, ["k"], ["t"]).collect()}
    assert got == {"a": (3, "new"), "b": (1, "only")}


def test_losing_rows_archive_all_but_one_newest_copy(spark):
    rows = [("x", 1, "f", 1), ("x", 2, "f", 2), ("x", 3, "f", 3), ("x", 3, "f", 3), ("y", 1, "f", 9)]
    df = spark.createDataFrame(rows, "id string, t int, file string, line int")
    lost = losing_rows(df, ["id"], ["t", "line"], ["file", "line"])
    got = sorted(tuple(r) for r in lost.collect())
    assert got == [("x", 1, "f", 1), ("x", 2, "f", 2), ("x", 3, "f", 3)]
    assert lost.count() + df.select("id").distinct().count() == df.count()


def test_duplicate_keys_counts_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "k string")
    assert [tuple(r) for r in duplicate_keys(df, ["k"]).collect()] == [("a", 3)]


@pytest.mark.parametrize("parts", [1, 7])
def test_number_rows_is_a_global_order(spark, parts):
    values = [f"id{random.Random(1).randint(0, 10**6) + i * 13}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(parts)
    got = {r["k"]: r["n"] for r in number_rows(df, [F.col("k")], "n", 100).collect()}
    expected = {k: 101 + i for i, k in enumerate(sorted(values))}
    assert got == expected


def test_rank_within_groups_splits_a_hot_group(spark):
    rnd = random.Random(7)
    # One key holds most rows; order values are unique within a key.
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 40}", 10_000 + i) for i in range(400)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t int").repartition(5)
    ranked = rank_within_groups(df, ["k"], [F.col("t").desc()], "rank", "size")
    got = {(r["k"], r["t"]): (r["rank"], r["size"]) for r in ranked.collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        ts = sorted((t for k, t in rows if k == key), reverse=True)
        for i, t in enumerate(ts):
            expected[(key, t)] = (i + 1, len(ts))
    assert got == expected


def test_upsert_overwrites_with_nulls_and_keeps_absent(spark):
    current = spark.createDataFrame(
        [(1, "a", "A", 10), (2, "b", "B", 20), (3, "c", "C", 30)], "key long, id string, name string, v int"
    )
    incoming = spark.createDataFrame([("a", "A2", None), ("d", "D", 40)], "id string, name string, v int")
    merged = upsert(current, incoming, ["id"], ["name", "v"], keep_cols=["key"])
    keyed = assign_new_keys(merged, "key", F.col("_is_new"), [F.col("id")], 3).drop("_is_new")
    got = {r["id"]: (r["key"], r["name"], r["v"]) for r in keyed.collect()}
    assert got == {"a": (1, "A2", None), "b": (2, "B", 20), "c": (3, "C", 30), "d": (4, "D", 40)}


def _median_cents(values):
    m = Decimal(str(statistics.median(values)))
    return m.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_group_medians_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for g, n in (("big", 2001), ("even", 40), ("one", 1), (None, 6)):
        for _ in range(n):
            rows.append((g, Decimal(rnd.randint(-500_000, 9_000_000)) / 100))
    # Extremes force all three counting rounds.
    rows += [("big", Decimal("999999999999.99")), ("big", Decimal("-999999999999.99"))]
    df = spark.createDataFrame(rows, "g string, v decimal(14,2)")
    got = {r["g"]: (r["known"], r["median"]) for r in median_module.group_medians(df, "v", ["g"]).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        vals = [v for k, v in rows if k == g]
        expected[g] = (len(vals), _median_cents(vals))
    assert got == expected
    overall = median_module.overall_median(df, "v").first()
    assert (overall["known"], overall["median"]) == (len(rows), _median_cents([v for _, v in rows]))


def test_half_cent_rounds_away_from_zero(spark):
    df = spark.createDataFrame(
        [("p", Decimal("1.00")), ("p", Decimal("1.01")), ("n", Decimal("-1.00")), ("n", Decimal("-1.01"))],
        "g string, v decimal(14,2)",
    )
    got = {r["g"]: r["median"] for r in median_module.group_medians(df, "v", ["g"]).collect()}
    assert got == {"p": Decimal("1.01"), "n": Decimal("-1.01")}


def test_overall_median_without_values_is_null(spark):
    df = spark.createDataFrame([(None,)], "v decimal(14,2)")
    row = median_module.overall_median(df, "v").first()
    assert row["known"] == 0 and row["median"] is None


def test_impute_threshold_and_null_province(spark):
    rows = [(f"a{i}", "A", Decimal(1000 + i)) for i in range(29)]  # 29 known: national
    rows += [(f"b{i}", "B", Decimal(5000 + i)) for i in range(30)]  # 30 known: own median
    rows += [("a_gap", "A", None), ("b_gap", "B", None), ("n_gap", None, None)]
    df = spark.createDataFrame(rows, "id string, p string, v decimal(14,2)").withColumn("f", F.lit(False))
    out = impute_median(df, "v", "p", F.col("v").isNotNull(), 30, flag_col="f", basis_col="basis")
    got = {r["id"]: (r["v"], r["f"], r["basis"]) for r in out.collect() if r["id"].endswith("gap")}
    national = _median_cents([v for _, _, v in rows if v is not None])
    b_median = _median_cents([Decimal(5000 + i) for i in range(30)])
    assert got == {
        "a_gap": (national, True, "national"),
        "b_gap": (b_median, True, "province"),
        "n_gap": (national, True, "national"),
    }
    known = {r["id"]: r["v"] for r in out.collect() if not r["id"].endswith("gap")}
    assert known == {i: v for i, _, v in rows if v is not None}


def test_impute_with_nothing_known_leaves_null_but_flags(spark):
    df = spark.createDataFrame([("a", "A", None), ("b", None, None)], "id string, p string, v decimal(14,2)")
    out = impute_median(df.withColumn("f", F.lit(False)), "v", "p", F.col("v").isNotNull(), 30, flag_col="f")
    assert sorted((r["id"], r["v"], r["f"]) for r in out.collect()) == [("a", None, True), ("b", None, True)]
    check = check_count(NULL_INCOMES, out.filter(F.col("v").isNull())).first()
    assert check["status"] == "FAIL" and check["description"] == "Found 2 clients with NULL income after imputation"


def test_check_on_empty_input_passes_with_one_row(spark):
    empty = spark.createDataFrame([], "v int")
    rows = check_count(NULL_INCOMES, empty).collect()
    assert [tuple(r) for r in rows] == [
        ("Null incomes post-imputation", "PASS", 0, "All client incomes populated")
    ]


def test_exclude_rows_and_insert_missing(spark):
    from lapsehouse.operators.dedup import exclude_rows
    from lapsehouse.operators.merge import insert_missing

    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    other = spark.createDataFrame([("b",), (None,)], "k string")
    assert sorted(r["k"] for r in exclude_rows(df, other, ["k"]).collect()) == ["a", "c"]
    incoming = spark.createDataFrame([("a", 9), ("d", 4)], "k string, v int")
    merged = {r["k"]: r["v"] for r in insert_missing(df, incoming, ["k"]).collect()}
    assert merged == {"a": 1, "b": 2, "c": 3, "d": 4}


def test_lapse_checks_on_no_facts_pass(spark):
    from lapsehouse.plans.quality import lapse_checks

    empty = spark.createDataFrame([], "client_key bigint, product_key bigint, lapse_date date")
    rows = sorted(tuple(r) for r in lapse_checks(empty).collect())
    assert [r[1] for r in rows] == ["PASS", "PASS", "PASS"]
    assert all(r[2] == 0 for r in rows)


def test_expand_copies_spreads_a_hot_row(spark):
    from lapsehouse.operators.dedup import expand_copies

    df = spark.createDataFrame([("hot", 2501), ("a", 3), ("b", 1)], "k string, n long")
    out = expand_copies(df, "n", chunk=100)
    counts = {r["k"]: r["c"] for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts == {"hot": 2501, "a": 3, "b": 1}
    assert out.columns == ["k"]


def test_number_rows_splits_a_mass_of_identical_copies(spark):
    df = spark.createDataFrame([("same",)] * 4000 + [("other",)], "k string").repartition(4)
    numbered = number_rows(df, [F.col("k")], "n")
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, 4002))
    assert numbered.filter(F.col("k") == "other").first()["n"] == 1


def test_copies_are_counted_by_short_keys(spark):
    """The second and third row differ only in where their NULL is."""
    rows = [("f", 1, "a", "b"), ("f", 1, None, "a"), ("f", 1, "a", None), ("f", 1, "a", "b"), ("g", 2, None, None)]
    copies = copies_by_digest(spark.createDataFrame(rows, "file string, line int, x string, y string"), ["file", "line"])
    assert sorted(map(tuple, copies.collect())) == [("f", 1, 1), ("f", 1, 1), ("f", 1, 2), ("g", 2, 1)]


def test_duplicate_lapses_are_not_grouped_by_whole_rows(spark, data_root):
    plan = exact_duplicate_lapses(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert keys and not any("policy_id" in k for k in keys)
