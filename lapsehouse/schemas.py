"""Explicit schemas of the raw inputs and of the warehouse outputs."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
#: Sums of money over many rows.
MONEY_TOTAL = T.DecimalType(24, 2)

LAPSE_RECORDS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("lapse_date", T.DateType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("premium_amount", MONEY),
        T.StructField("lapse_status", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CLIENT_RECORDS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("income", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CLIENT_DIM = T.StructType(
    [
        T.StructField("client_key", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("income", MONEY),
        T.StructField("province", T.StringType()),
        T.StructField("income_imputed", T.BooleanType()),
    ]
)

CLIENT_DIM_STATE = T.StructType(
    CLIENT_DIM.fields + [T.StructField("updated_at", T.TimestampType())]
)

PRODUCT_DIM = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

PRODUCT_DIM_STATE = T.StructType(
    PRODUCT_DIM.fields + [T.StructField("updated_at", T.TimestampType())]
)

CHECK_LOG = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("check_timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_affected", T.LongType()),
        T.StructField("description", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.ShortType()),
        T.StructField("month_number", T.ShortType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

FACT_LAPSES = T.StructType(
    [
        T.StructField("lapse_id", T.LongType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("premium_amount", MONEY),
        T.StructField("lapse_status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("lapse_date_key", T.IntegerType()),
        T.StructField("client_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
    ]
)

#: Raw inputs by table name.
INPUTS = {
    "lapse_records": LAPSE_RECORDS,
    "client_records": CLIENT_RECORDS,
    "client_csv_lines": RAW_LINES,
    "product_lines": RAW_LINES,
    "client_dim_state": CLIENT_DIM_STATE,
    "product_dim_state": PRODUCT_DIM_STATE,
    "check_log": CHECK_LOG,
}
