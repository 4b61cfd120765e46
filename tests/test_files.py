"""Raw file readers round-tripped through files the test writes (contents made up for the test)."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from lapsehouse.sources.files import (
    conform_columns,
    normalize_headers,
    parse_decimal,
    rejected_delimited_lines,
    scan_csv,
    scan_delimited,
    scan_parquet,
)

CLIENT_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ("client_id", "name", "income", "province")])


def test_scan_csv_normalises_headers_and_conforms(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ' Client ID ,Name,Income,Segment\n1,"Doe, Jane",NA,Retail\n2,"The ""Oak"" Fund", 7 ,\n', encoding="utf-8"
    )
    df = scan_csv(spark, str(tmp_path / "a.csv"), CLIENT_TEXT)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", "Doe, Jane", None, None, "a.csv"), ("2", 'The "Oak" Fund', " 7 ", None, "a.csv")]


def test_scan_delimited_skips_each_banner(spark, tmp_path):
    for i in (1, 2):
        (tmp_path / f"p{i}.txt").write_text(f"=== banner {i} ===\nprod_{i}|Plan {i}|Tier {i}|Active\n", encoding="utf-8")
    df = scan_delimited(spark, str(tmp_path), ["product_code", "product_name", "tier", "status"])
    assert sorted(r["product_code"] for r in df.collect()) == ["prod_1", "prod_2"]


def test_scan_delimited_rejects_ragged_lines(spark, tmp_path):
    (tmp_path / "bad.txt").write_text("banner\na|b|c|d|e\n", encoding="utf-8")
    with pytest.raises(Exception):
        scan_delimited(spark, str(tmp_path), ["a", "b", "c", "d"]).collect()


def test_scan_parquet_round_trip(spark, tmp_path):
    src = spark.createDataFrame([("1", "x", "5", "P", 9)], "`Client ID` string, name string, income string, province string, extra int")
    src.write.parquet(str(tmp_path / "p"))
    df = scan_parquet(spark, str(tmp_path / "p"), CLIENT_TEXT)
    assert [tuple(r)[:4] for r in df.collect()] == [("1", "x", "5", "P")]


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, ` a b ` int")
    with pytest.raises(ValueError):
        normalize_headers(df)


def test_conform_adds_missing_and_drops_extra(spark):
    df = spark.createDataFrame([("1", "z")], "client_id string, other string")
    out = conform_columns(df, CLIENT_TEXT)
    assert out.columns == ["client_id", "name", "income", "province"]
    assert tuple(out.first()) == ("1", None, None, None)


def test_parse_decimal_strict_and_lenient(spark):
    df = spark.createDataFrame([("12.345",), ("",), ("1,000",)], "v string")
    lenient = [r["v"] for r in parse_decimal(df, "v", strict=False).collect()]
    assert lenient == [Decimal("12.35"), None, None]
    with pytest.raises(Exception):
        parse_decimal(df, "v", strict=True).collect()


def test_scan_delimited_lenient_drops_ragged_lines(spark, tmp_path):
    (tmp_path / "mixed.txt").write_text("banner\na|b|c|d\nx|y|z\n1|2|3|4|5\n", encoding="utf-8")
    df = scan_delimited(spark, str(tmp_path), ["c1", "c2", "c3", "c4"], strict=False)
    assert [tuple(r)[:4] for r in df.collect()] == [("a", "b", "c", "d")]
    rejected = rejected_delimited_lines(spark, str(tmp_path), ["c1", "c2", "c3", "c4"])
    assert sorted(r.rejected_line for r in rejected.collect()) == ["1|2|3|4|5", "x|y|z"]
    assert rejected.filter("source_file like '%mixed.txt'").count() == 2


def test_scan_csv_refuses_headers_in_another_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text("client_id,name\n1,Ann\n")
    (tmp_path / "2.csv").write_text("name,client_id\nBob,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        scan_csv(spark, str(tmp_path)).collect()


def test_scan_delimited_checks_whole_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("banner|||\na|b|c\na|b\na|b|c|d\n")
    lenient = scan_delimited(spark, str(tmp_path), ["x", "y", "z"], strict=False)
    assert lenient.select("x").count() == len(lenient.collect()) == 1
    with pytest.raises(Exception):
        scan_delimited(spark, str(tmp_path), ["x", "y", "z"]).select("x").collect()
