"""How likely each client is to lapse soon, learned from past lapses."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize
from lapsehouse.sources.tables import read_table

#: Nothing delivered from this day (UTC) on is used; the risk is that of the days that follow it.
CUT = date(2026, 7, 1)
#: Lapses are counted in periods of 30 days, and predicted for three of them.
PERIOD_DAYS, AHEAD = 30, 3
#: Periods before a day over which a client's lapses are added up.
WINDOWS = (1, 3, 6, 12, 24)
#: The model learns from what followed this many earlier days, each ``AHEAD`` periods apart.
PAST_DAYS = 4


def _lapses_by_period(lapses: DataFrame, cut: date) -> DataFrame:
    """Each client's lapses in each period before ``cut``, the latest first, as ``p0``, ``p1`` and so on."""
    age = F.floor((F.datediff(F.lit(cut), "lapse_date") - 1) / PERIOD_DAYS)
    lapsed = lapses.filter((F.lower(F.trim("lapse_status")) == "lapsed") & (F.col("lapse_date") < F.lit(cut)))
    periods = range(AHEAD * PAST_DAYS + max(WINDOWS))
    return lapsed.groupBy("client_id").agg(*[F.count_if(age == i).alias(f"p{i}") for i in periods])


def _features(start: int) -> list[Column]:
    """The lapses of the windows that end ``start`` periods before the cut, on a log scale."""
    return [F.log1p(sum(F.col(f"p{i}") for i in range(start, start + w))).alias(f"last_{w}") for w in WINDOWS]


def lapse_risk(clients: DataFrame, lapses: DataFrame, cut: date = CUT) -> DataFrame:
    """``(client_id, risk)``: the probability that a client lapses in the 90 days from ``cut``.

    Covers every ``client_id`` delivered before ``cut``. Later deliveries, of
    clients or lapses, change nothing. Without any lapse to learn from, the risk is 0.
    """
    before = F.timestamp_seconds(F.lit((cut - date(1970, 1, 1)).days * 86_400))
    known = clients.filter(F.col("received_at") < before).select("client_id").distinct()
    history = _lapses_by_period(lapses.filter(F.col("ingested_at") < before), cut)
    rows = materialize(known.join(history, "client_id", "left").fillna(0))

    examples = []
    for start in range(AHEAD, AHEAD * PAST_DAYS + 1, AHEAD):
        followed = sum(F.col(f"p{i}") for i in range(start - AHEAD, start)) > 0
        examples.append(F.struct(followed.cast("double").alias("label"), *_features(start)))
    learned = materialize(rows.select(F.explode(F.array(*examples)).alias("e")).select("e.*"))
    if learned.filter("label > 0").isEmpty():
        return rows.select("client_id", F.lit(0.0).alias("risk"))
    vectors = VectorAssembler(inputCols=[f"last_{w}" for w in WINDOWS], outputCol="features")
    model = LogisticRegression(maxIter=50).fit(vectors.transform(learned))
    evidence = sum((f * float(w) for f, w in zip(_features(0), model.coefficients)), F.lit(float(model.intercept)))
    return rows.select("client_id", (1 / (1 + F.exp(-evidence))).alias("risk"))


def client_lapse_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each client is to lapse in the next 90 days, so that retention staff know whom to call."""
    return lapse_risk(read_table(spark, tables_dir, "client_records"), read_table(spark, tables_dir, "lapse_records"))
