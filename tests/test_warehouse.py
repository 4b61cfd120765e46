"""Warehouse write patterns: a retried run replaces only its own rows."""

from lapsehouse.sources.warehouse import Warehouse


def test_replace_run_keeps_other_runs(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    schema = "n int"
    wh.replace_run(spark.createDataFrame([(1,), (2,)], schema), "log", "run-a")
    wh.replace_run(spark.createDataFrame([(3,)], schema), "log", "run-b")
    # run-b is retried and now logs different rows.
    wh.replace_run(spark.createDataFrame([(4,), (5,)], schema), "log", "run-b")
    rows = sorted((r["run_id"], r["n"]) for r in wh.read("log").collect())
    assert rows == [("run-a", 1), ("run-a", 2), ("run-b", 4), ("run-b", 5)]


def test_versions_leave_the_previous_version_untouched(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write_version(spark.createDataFrame([(1,)], "k int"), "dim", "v1")
    wh.write_version(spark.createDataFrame([(2,)], "k int"), "dim", "v2")
    wh.write_version(spark.createDataFrame([(3,)], "k int"), "dim", "v2")
    assert [r["k"] for r in wh.read_version("dim", "v1").collect()] == [1]
    assert [r["k"] for r in wh.read_version("dim", "v2").collect()] == [3]


def test_read_or_empty_creates_nothing_but_the_folder(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.read_or_empty("log", "n int, run_id string").count() == 0
    wh.replace_run(spark.createDataFrame([(7,)], "n int"), "log", "run-a")
    assert [tuple(r) for r in wh.read_or_empty("log", "n int, run_id string").collect()] == [(7, "run-a")]
