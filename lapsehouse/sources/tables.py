"""Read the raw warehouse inputs by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsehouse.schemas import INPUTS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input ``name`` (one of :data:`lapsehouse.schemas.INPUTS`) with its fixed schema.

    The schema is given, never inferred; Catalyst then prunes columns and
    pushes filters into the Parquet scan of each job.
    """
    return spark.read.schema(INPUTS[name]).parquet(table_path(tables_dir, name))
