"""The warehouse folder: staged tables, dimensions, facts, audit and check logs.

Plain Parquet has no UPDATE, DELETE or MERGE, and overwriting a path
while reading it destroys the data. Every job therefore computes the next
state of a table as a DataFrame from inputs stored elsewhere and writes it
with one of three patterns:

* ``replace``        - the whole table is rewritten (staging, facts).
* ``write_version``  - a new version folder per run; the previous version
                       stays untouched until the new one is complete
                       (dimensions).
* ``replace_run``    - the table is partitioned by ``run_id`` and only the
                       partition of this run is overwritten, so a retried
                       run replaces its own rows and never touches other
                       runs (audit and check logs).

Each write returns the table read back from storage, which also cuts the
lineage of the job that produced it.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsehouse.session import warehouse_root


def _slug(text: str) -> str:
    base = re.sub(r"[^A-Za-z0-9_.-]+", "_", text.rstrip("/").split("/")[-1]) or "root"
    digest = hashlib.sha1(text.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


class Warehouse:
    """Tables of one warehouse, each a Parquet folder under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        """The warehouse fed by the raw tables in ``tables_dir``.

        It lives under :func:`lapsehouse.session.warehouse_root`, in a folder
        named after the input folder, so warehouses fed by different inputs
        never share tables.
        """
        return cls(spark, f"{warehouse_root(spark)}/{_slug(tables_dir)}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- writes ---------------------------------------------------------
    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite the whole table with ``df``."""
        path = self.path(table)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def replace_counted(self, df: DataFrame, table: str) -> tuple[DataFrame, int]:
        """Overwrite the table and return it with the number of rows written.

        The count is observed during the write itself, so the rows are not
        scanned a second time.
        """
        obs = Observation(f"rows_{table}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        path = self.path(table)
        observed.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path), int(obs.get["rows"])

    def write_version(self, df: DataFrame, table: str, version: str) -> DataFrame:
        """Write ``df`` as version ``version`` of the table.

        Other versions, in particular the previous one a job read from, are
        not touched. Rewriting the same version (a retried run) replaces it.
        """
        path = f"{self.path(table)}/version={version}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def replace_run(self, df: DataFrame, table: str, run_id: str) -> DataFrame:
        """Overwrite only this run's partition of a run-partitioned log table."""
        path = self.path(table)
        (
            df.withColumn("run_id", F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(path)
        )
        return self.spark.read.parquet(path).filter(F.col("run_id") == run_id)

    # -- reads ----------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def read_or_empty(self, table: str, schema: str, partition_by: str = "run_id") -> DataFrame:
        """Read a run-partitioned table, creating it empty first if it does not exist.

        Appending zero rows creates the folder and adds no files, so the
        table reads as empty instead of failing on a missing path.
        """
        path = self.path(table)
        self.spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_by).parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def read_version(self, table: str, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(table)}/version={version}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df
