"""Readers for raw feed files: CSV with a header, pipe-delimited exports, Parquet.

Every reader adds ``source_file`` (from the file metadata) so that staged
rows keep where they came from. Text files are read with every column as a
string and no schema inference; typing happens later, column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsehouse.operators.materialize import materialize
from lapsehouse.operators.numbering import rank_within_groups
from lapsehouse.functions.text import MISSING_MARKERS


def normalized_name(name: str) -> str:
    """Header name as a column name: trimmed, lower-cased, each inner space an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalized_name`; two columns may not collide."""
    names = [normalized_name(c) for c in df.columns]
    seen = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def conform_columns(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ("source_file",)) -> DataFrame:
    """Project onto ``schema``: missing columns become typed NULLs, extra columns are dropped.

    Columns named in ``keep`` (such as the arrival position) are kept when present.
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    cols += [F.col(c) for c in keep if c in present and c not in schema.fieldNames()]
    return df.select(*cols)


def nullify_tokens(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Turn the given missing-value tokens into NULL in ``cols``."""
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in cols})


def _with_source(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def scan_lines(spark: SparkSession, path: str, file_name: Column | None = None) -> DataFrame:
    """Read text files as ``(source_file, line_no, line)``, lines numbered from 1 in each file.

    ``file_name`` is what ``source_file`` holds, by default the file's name
    without its folder. A long file is read and numbered by many tasks.
    """
    name = F.col("_metadata.file_name") if file_name is None else file_name
    lines = spark.read.text(path).select(
        name.alias("source_file"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"),
    )
    numbered = rank_within_groups(lines, ["source_file"], [F.col("_block"), F.col("_at")], "line_no")
    return numbered.select("source_file", F.col("line_no").cast("long").alias("line_no"), "line")


def scan_csv(spark: SparkSession, path: str, target: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header line, every field as text.

    Fields may be quoted with ``"`` (a doubled quote inside is one quote).
    Header names are normalised; with ``target`` the columns are matched to
    it by name (missing as NULL, extras dropped). Spaces inside fields are
    kept, and empty fields and missing-value markers become NULL. Files whose
    headers name other columns, or in another order, fail the read; read their
    lines as text and use :func:`lapsehouse.plans.staging.client_csv_rows`.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .csv(path)
    )
    df = nullify_tokens(normalize_headers(raw), normalize_headers(raw).columns)
    df = _with_source(df)
    return conform_columns(df, target) if target is not None else df


def _read_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str, mode: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", "\u0000")
        # Lines are checked whole, however few of their columns are used.
        .option("columnPruning", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("columnNameOfCorruptRecord", "rejected_line")
        .option("mode", mode)
        .csv(path)
    )
    return _with_source(df)


def scan_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = "|", strict: bool = True
) -> DataFrame:
    """Read delimited text without quoting: skip line 1 of each file, name fields by position.

    ``strict`` fails the read on a line with the wrong number of fields;
    otherwise such lines are left to :func:`rejected_delimited_lines`.
    """
    return _read_delimited(spark, path, columns, sep, "FAILFAST" if strict else "DROPMALFORMED")


def rejected_delimited_lines(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "|") -> DataFrame:
    """The lines that :func:`scan_delimited` leaves out when it isn't strict: ``rejected_line`` and ``source_file``."""
    rows = _read_delimited(spark, path, [*columns, "rejected_line"], sep, "PERMISSIVE")
    # Spark refuses to read nothing but rejected lines from text files, so they are stored with their fields first.
    return materialize(rows.filter("rejected_line is not null")).select("rejected_line", "source_file")


def scan_parquet(spark: SparkSession, path: str, target: T.StructType | None = None) -> DataFrame:
    """Read Parquet with its own types; header names normalised, optionally conformed to ``target``."""
    df = _with_source(normalize_headers(spark.read.parquet(path)))
    return conform_columns(df, target) if target is not None else df


def parse_decimal(df: DataFrame, col: str, strict: bool = True, dtype: T.DecimalType = T.DecimalType(14, 2)) -> DataFrame:
    """Type a text column as a decimal: empty text is NULL.

    ``strict`` uses an ANSI cast, so malformed text fails the job; otherwise
    malformed text becomes NULL.
    """
    text = F.nullif(F.col(col), F.lit(""))
    return df.withColumn(col, text.cast(dtype) if strict else text.try_cast(dtype))
