"""Judge URLs by host and path rules, and the others by boosted trees on how they are written.

The trees learn from the URLs that the rules judge. Everything here is DataFrame
expressions and Spark's own learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize

#: (verdict, host, path): a rule holds for its host and all subdomains where the path starts with its path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Labelled URLs that the trees learn from, at most, drawn by hash.
TRAINING_URLS = 50_000
#: Host endings whose share of blocked URLs is a feature, at most: the most frequent ones.
SUFFIXES = 1000
#: Weight of the overall share in an ending's share.
PRIOR = 20.0
TREES, DEPTH = 10, 4

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host mark."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``, or null."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        here = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        fits = F.when(here, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written."""
    length = F.length(url).cast("double")
    share = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    )
    entropy = F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return {
        "length": length,
        "host_length": F.length(host).cast("double"),
        "labels": _count(host, r"[^.]+"),
        "depth": _count(path, r"[^/]+"),
        "hyphens": _count(host, "-"),
        "digit_ratio": F.when(length > 0, _count(url, "[0-9]") / length).otherwise(0.0),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": _count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "[^&]+"),
    }


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge the URL of every row of ``pages(page_id, url, ...)``.

    Returns one row for each input row: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict`` (``allow`` or ``block``) and
    ``block_score``, the trees' probability (null where a rule decides). A null
    URL, or one without ``://``, has an empty host and path and fits no rule.
    If the rules allow or block everything they fit, so do the trees; if they
    fit nothing, the rest is allowed.
    """
    url = F.coalesce("url", F.lit(""))
    parts = pages.select("page_id", url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = parts.withColumn("r", rule_for(F.col("host"), F.col("path"), rules))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    rows = materialize(
        judged.select(
            "page_id", "host", "path", "r.rule", "r.verdict",
            F.substring_index("host", ".", -1).alias("suffix"),
            F.xxhash64("url", "page_id").alias("draw"),
            *[c.alias(name) for name, c in features.items()],
        )
    )
    label = (F.col("verdict") == "block").cast("double")
    known = rows.where("rule is not null")
    labelled, blocked = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0.0))).first()
    out = ["page_id", "host", "path", "rule"]
    if blocked in (0, labelled):
        same = F.lit("block" if labelled and blocked else "allow")
        return rows.select(*out, F.coalesce("verdict", same).alias("verdict"), F.lit(None).cast("double").alias("block_score"))

    overall = float(blocked / labelled)
    suffixes = known.groupBy("suffix").agg(
        ((F.sum(label) + PRIOR * overall) / (F.count(F.lit(1)) + PRIOR)).alias("suffix_blocked"), F.count(F.lit(1)).alias("n")
    )
    frequent = materialize(suffixes.orderBy(F.desc("n"), "suffix").limit(SUFFIXES).drop("n"))
    rows = rows.join(F.broadcast(frequent), "suffix", "left").fillna({"suffix_blocked": overall})
    assembler = VectorAssembler(inputCols=[*features, "suffix_blocked"], outputCol="features")
    sample = rows.where("rule is not null").orderBy("draw", "page_id").limit(TRAINING_URLS)
    # Both verdicts weigh the same, however many URLs the rules give each.
    weight = F.when(label > 0, labelled / blocked).otherwise(labelled / (labelled - blocked))
    training = materialize(sample.withColumn("label", label).withColumn("weight", weight))
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="weight")
    trees = learner.fit(assembler.transform(training).select("features", "label", "weight"))
    scored = trees.transform(assembler.transform(rows))
    # The trees' margin as a probability; a positive margin is a block.
    score = F.when(F.col("rule").isNull(), F.get(F.from_json(F.col("probability").cast("string"), "array<double>"), F.lit(1)))
    method = F.when(F.col("prediction") > 0, "block").otherwise("allow")
    return scored.select(*out, F.coalesce("verdict", method).alias("verdict"), score.alias("block_score"))
