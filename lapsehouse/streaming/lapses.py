"""Structured Streaming jobs over landed lapse and client deliveries.

Deliveries land as Parquet files in a folder; each job reads them with the
file source (whole files per micro-batch, in arrival order), keeps its
progress and state in a checkpoint folder, and writes idempotently per
micro-batch, so a job stopped at any point resumes from its checkpoint
without losing or repeating rows.

Jobs whose result changes as rows arrive (running counts, newest client
record) write each micro-batch's updated rows as a new partition of their
result table; the current result is the newest row per key over all
partitions (see :func:`current_rows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from lapsehouse.functions.calendar import in_calendar, utc_date
from lapsehouse.functions.text import normalize_code
from lapsehouse.operators.joins import small_side
from lapsehouse.operators.merge import max_key
from lapsehouse.operators.numbering import with_unique_ids
from lapsehouse.plans.facts import resolve_lapses
from lapsehouse.schemas import CLIENT_RECORDS, LAPSE_RECORDS

LAPSE_COLUMNS = LAPSE_RECORDS.fieldNames()


def delivery_stream(
    spark: SparkSession, landing: str, schema=LAPSE_RECORDS, files_per_batch: int | None = 1
) -> DataFrame:
    """A stream of the Parquet delivery files under ``landing``, oldest first; ``None`` takes all new files at once."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def client_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of landed client feed files."""
    return delivery_stream(spark, landing, CLIENT_RECORDS, files_per_batch)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def current_rows(spark: SparkSession, path: str, keys: list[str], cols: list[str]) -> DataFrame:
    """Newest row per key over all micro-batch partitions of a result table."""
    table = spark.read.parquet(path)
    newest = F.max(F.struct("batch_id", *cols)).alias("_n")
    return table.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in cols])


# -- facts --------------------------------------------------------------------
def start_lapse_facts(
    lapses: DataFrame,
    clients: DataFrame,
    products: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Resolve streamed lapse rows to facts and append them to ``output``.

    Dimensions are fixed for the life of the stream. Each micro-batch
    gives its rows ids above those of all earlier micro-batches, whose
    highest ids are kept in a table beside ``output``. ``loaded_at`` is the
    processing time. A replayed micro-batch overwrites its own partition.
    """
    spark = lapses.sparkSession
    batches_path = output.rstrip("/") + "_batches"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark.createDataFrame([], "last_id bigint, batch_id bigint").write.mode("append").partitionBy(
            "batch_id"
        ).parquet(batches_path)
        done = spark.read.schema("last_id bigint, batch_id bigint").parquet(batches_path)
        start = max_key(done.filter(F.col("batch_id") < batch_id), "last_id")
        facts = with_unique_ids(resolve_lapses(batch, clients, products), "lapse_id", start).select(
            "lapse_id", "policy_id", "premium_amount", "lapse_status",
            F.current_timestamp().alias("loaded_at"), "lapse_date_key", "client_key", "product_key",
        )
        _write_batch(facts, output, batch_id)
        written = spark.read.schema("lapse_id bigint, batch_id bigint").parquet(output)
        last = max(start, max_key(written.filter(F.col("batch_id") == batch_id), "lapse_id"))
        _write_batch(spark.createDataFrame([(last,)], "last_id bigint"), batches_path, batch_id)

    writer = lapses.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# -- running counts -----------------------------------------------------------
def monthly_lapse_counts(lapses: DataFrame) -> DataFrame:
    """Streaming aggregate: lapses and premium per lapse month and normalised product code.

    No watermark: a row counts however late it arrives. The state holds one
    entry per month and product, not per row.
    """
    dated = lapses.filter(F.col("lapse_date").isNotNull())
    return dated.groupBy(
        F.trunc("lapse_date", "month").alias("month"), normalize_code(F.col("product_code")).alias("product_code")
    ).agg(F.count(F.lit(1)).alias("lapses"), F.sum("premium_amount").alias("premium_total"))


def start_updates(aggregate: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the rows an aggregate updates in each micro-batch as that batch's partition."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: _write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingest_quality(lapses: DataFrame, products: DataFrame, delay: str = "1 day") -> DataFrame:
    """Streaming aggregate: per UTC day of arrival, rows, invalid dates and unresolved products.

    Windows are tumbling days on ``ingested_at``. A day is complete once
    deliveries have moved ``delay`` past its end; in append mode it is then
    emitted, once. Run it through :func:`finish`, which fails if a row came too
    late for its day. The product dimension is a static, size-checked broadcast side.
    """
    known = small_side(products.select(F.col("product_code").alias("_known")).distinct())
    flagged = lapses.withColumn("_code", normalize_code(F.col("product_code"))).join(
        known, F.col("_code") == F.col("_known"), "left"
    )
    windows = flagged.withWatermark("ingested_at", delay).groupBy(F.window("ingested_at", "1 day"))
    agg = windows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~in_calendar(F.col("lapse_date"))).alias("bad_date"),
        F.count_if(F.col("_known").isNull()).alias("no_product"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "rows", "bad_date", "no_product",
    )


def newest_client_state(clients: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest record per client id by (received_at, line_no, source_file).

    The state holds one record per client, so a row that arrives late but
    is older than the stored one never replaces it.
    """
    newest = F.max(F.struct("received_at", "line_no", "source_file", "name", "income", "province")).alias("_n")
    return clients.groupBy("client_id").agg(newest).select(
        "client_id", "_n.name", "_n.income", "_n.province", "_n.received_at",
        F.col("_n.line_no").alias("line_no"), F.col("_n.source_file").alias("source_file"),
    )


def newest_client_rows(spark: SparkSession, output: str) -> DataFrame:
    """Current newest record per client from the upsert stream's result table."""
    table = spark.read.parquet(output)
    newest = F.max(F.struct("received_at", "line_no", "source_file", "name", "income", "province")).alias("_n")
    return table.groupBy("client_id").agg(newest).select(
        "client_id", "_n.name", "_n.income", "_n.province", "_n.received_at"
    )


# -- deduplication ------------------------------------------------------------
def start_distinct_lapses(
    lapses: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each distinct lapse row to ``output`` once, however late its copies arrive.

    Copies carry the same ``ingested_at``, so a micro-batch is compared with the
    stored rows of its own arrival days only: ``output`` is partitioned by
    ``arrival_day``, then ``batch_id``. No state is kept and none expires. A
    replayed micro-batch overwrites its own rows. A day's rows are brought together
    before they are written, else every task would write a file for every day.
    """
    spark = lapses.sparkSession
    stored_schema = StructType(LAPSE_RECORDS.fields + [StructField("arrival_day", DateType()), StructField("batch_id", LongType())])
    # Rows without an arrival time share the first day of the epoch.
    day = F.coalesce(utc_date(F.col("ingested_at")), F.lit("1970-01-01").cast("date"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark.createDataFrame([], stored_schema).write.mode("append").partitionBy("arrival_day", "batch_id").parquet(output)
        # One value per day of arrival reaches the driver.
        days = [r[0] for r in batch.select(day).distinct().collect()]
        stored = spark.read.schema(stored_schema).parquet(output)
        earlier = stored.filter(F.col("arrival_day").isin(days) & (F.col("batch_id") < batch_id)).select(*LAPSE_COLUMNS)
        fresh = batch.select(*LAPSE_COLUMNS).subtract(earlier)
        (
            fresh.withColumn("arrival_day", day).withColumn("batch_id", F.lit(batch_id).cast("long"))
            .hint("rebalance", "arrival_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arrival_day", "batch_id")
            .parquet(output)
        )

    writer = lapses.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def finish(query: StreamingQuery) -> None:
    """Wait for ``query`` to end, and fail if its watermark left out rows that came too late."""
    query.awaitTermination()
    late = sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])
    if late:
        raise RuntimeError(f"{late} rows arrived after their window was closed; allow a longer delay")


def start_append(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with the exactly-once file sink."""
    writer = (
        stream.writeStream.outputMode("append").format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
