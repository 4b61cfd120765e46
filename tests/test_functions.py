import csv
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from lapsehouse.functions.csv import csv_fields
from lapsehouse.functions.money import money_outcome_and_value
from lapsehouse.functions.text import MISSING_MARKERS, normalize_header
from lapsehouse.plans.calendar import calendar_days


def test_money_texts(spark):
    cases = {
        "12.345": ("valid", Decimal("12.35")),
        "-12.345": ("valid", Decimal("-12.35")),
        " 7 ": ("valid", Decimal("7.00")),
        "+7": ("valid", Decimal("7.00")),
        "000000000000123.5": ("valid", Decimal("123.50")),
        "999999999999.99": ("valid", Decimal("999999999999.99")),
        "1,000": ("malformed", None),
        "1000000000000": ("malformed", None),
        "12.5.0": ("malformed", None),
        "R45000": ("malformed", None),
        "tbc": ("malformed", None),
        "1e5": ("malformed", None),
        ".5": ("malformed", None),
        None: ("missing", None),
        " NaN ": ("missing", None),
    }
    for marker in MISSING_MARKERS:
        cases[marker] = ("missing", None)
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    outcome, value = money_outcome_and_value(F.col("t"))
    got = {r["t"]: (r["o"], r["v"]) for r in df.select("t", outcome.alias("o"), value.alias("v")).collect()}
    assert got == cases


def test_csv_fields_match_python_csv(spark):
    # Made-up extract lines with quoting, embedded commas and doubled quotes.
    lines = [
        "1,Jane Doe,52000.0,Eastvale",
        '2,"Doe, Jane",52000.0,Eastvale',
        '3,"The ""Cedar"" Fund",,',
        '4,"a,b,c","x ""y"", z", 7 ',
        "",
        "5,,,,",
        '6," padded ",1,2',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r["f"] for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    expected = [next(csv.reader([x])) if x else [""] for x in lines]
    assert got == expected


def test_header_names(spark):
    df = spark.createDataFrame([(" Client ID ",), ("Two  Spaces",), ("PROVINCE",)], "h string")
    got = [r[0] for r in df.select(normalize_header(F.col("h"))).collect()]
    assert got == ["client_id", "two__spaces", "province"]


def test_calendar(spark):
    days = calendar_days(spark)
    assert days.count() == 1096
    assert days.filter("is_weekend").count() == 312
    leap = days.filter(F.col("full_date") == date(2024, 2, 29)).first()
    assert leap["date_key"] == 20240229
    may = days.filter(F.col("full_date") == date(2025, 5, 3)).first()
    assert may["month_name"] == "May      " and may["is_weekend"]
    assert dict(days.dtypes) == {
        "date_key": "int", "full_date": "date", "year": "smallint", "month_number": "smallint",
        "month_name": "string", "is_weekend": "boolean",
    }


def test_csv_fields_with_stray_quotes_and_many_fields(spark):
    many = ",".join(['"a,""b"'] * 20_000)
    lines = ['x,a 5" pipe,b', ',"",', '"a"b,c', many]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").select("i", csv_fields(F.col("line")).alias("f"))
    found = {r.i: r.f for r in rows.collect()}
    assert found[0] == ["x", 'a 5" pipe', "b"] and found[1] == ["", "", ""] and found[2] == ['"a"b', "c"]
    assert found[3] == ['a,"b'] * 20_000


def test_money_with_a_line_end_is_malformed(spark):
    outcome, value = money_outcome_and_value(F.col("t"))
    assert tuple(spark.createDataFrame([("12\n",)], "t string").select(outcome, value).first()) == ("malformed", None)
