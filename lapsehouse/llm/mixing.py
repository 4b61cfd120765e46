"""Mix sources to target weights by repeating documents.

Each source gets a share of a word budget. Its repetition rate is that share over
the words it has: every document comes floor(rate) times, and once more when a
draw seeded by its hash falls below the rate's fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.joins import small_side
from lapsehouse.operators.materialize import materialize
from lapsehouse.operators.numbering import number_rows

#: Weights that the sources take in turn, in the order of their names.
WEIGHTS = (3, 1, 2)
#: Words of the mix, as a multiple of all words there are.
BUDGET = 1.5
#: Times that a source, and so a document, is repeated at most.
MOST = 2.0


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    The budget is shared by weight. A source whose share is over ``most`` times
    its size stops there, and the others share what it leaves. The level (words
    for each unit of weight) only rises, and each step of it is one aggregation.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.array(*map(F.lit, map(float, weights)))
    ranked = number_rows(totals, [F.col("source").asc_nulls_last()], "rank")
    shares = materialize(
        ranked.select(
            "source",
            "source_size",
            F.element_at(turn, ((F.col("rank") - 1) % len(weights) + 1).cast("int")).alias("weight"),
            (F.col("source_size") * float(most)).alias("cap"),
        )
    )
    level = 0.0
    while True:
        open_ = F.col("cap") >= F.col("weight") * level
        words, stopped, weight = shares.agg(
            F.sum("source_size"), F.sum(F.when(~open_, F.col("cap"))), F.sum(F.when(open_, F.col("weight")))
        ).first()
        higher = (budget * (words or 0) - (stopped or 0)) / weight if weight else level
        if higher <= level:
            break
        level = higher
    return shares.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _with_copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``source`` and a ``draw`` from 0 to 1."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    named = small_side(targets.withColumnRenamed("source", "_source"))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return docs.join(named, docs["source"].eqNullSafe(named["_source"])).withColumn("copies", copies).drop("_source")


def _draw() -> Column:
    return F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 52)) / float(1 << 52)


def mix_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST
) -> DataFrame:
    """How many words the mix takes from each row of ``docs(doc_id, text, source, ...)``.

    Returns one row for each input row: ``doc_id``, ``size`` (its words),
    ``source_size`` and ``target`` (words of its source, there and wanted),
    ``taken`` (words taken, repeats counted). A null source is a source of its
    own, after all others. A null or empty text has no words. Rows that agree in
    ``doc_id`` and text are repeated alike.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw().alias("draw")))
    planned = _with_copies(sizes, source_targets(sizes, weights, budget, most))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST
) -> DataFrame:
    """The rows of the mix, each as often as :func:`mix_plan` takes it, with all their columns."""
    targets = source_targets(docs.select("source", word_count(F.col("text")).alias("size")), weights, budget, most)
    rows = docs.select("source", _draw().alias("draw"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return _with_copies(rows, targets).where("copies > 0").select("document", times).select("document.*")
