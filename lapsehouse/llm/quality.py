"""Select documents that read like good text by importance resampling.

Two generative models over hashed n-grams are counted, one from labelled good
texts and one from all texts. A document's log weight is its log likelihood
ratio between the two. Adding Gumbel noise and keeping the k largest keys draws
k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsehouse.llm.words import WORDS_AND_SIGNS, hash_tokens, mixed, text_chunks
from lapsehouse.operators.materialize import materialize

#: Buckets for n-grams. Two more count tokens that repeat the last one, or the one before it.
BUCKETS = 1 << 14
#: Occurrences in either model below which a bucket says little.
PRIOR = 5.0
#: Labelled good texts from which their model is counted, at most.
TARGET_SAMPLE = 20_000
#: Share of the labelled good texts that the number of documents to keep may give up.
LOSS = 0.001
#: Documents are drawn in proportion to their weight to this power, so that noise decides few cases.
SHARPNESS = 4.0
#: Keys are compared in steps of 2**-20, as whole numbers of 48 bits.
_KEY_STEPS, _KEY_BITS = 1 << 20, 48


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, document, bucket)`` of every n-gram, chunk by chunk."""
    for first, last, data, offsets in text_chunks(column):
        tokens = hash_tokens(data, offsets, WORDS_AND_SIGNS, lower=False)
        own, doc = tokens.hashes, np.repeat(np.arange(last - first), np.diff(tokens.offsets))
        pairs = (mixed(own[:-1] * np.uint64(3) + own[1:]) >> np.uint64(50)).astype(np.int64)
        # "very very" and ", ," say the same whatever the token is.
        pairs[own[:-1] == own[1:]] = BUCKETS
        near, skip = doc[:-1] == doc[1:], (doc[:-2] == doc[2:]) & (own[:-2] == own[2:])
        buckets = [(own >> np.uint64(50)).astype(np.int64), pairs[near], np.full(skip.sum(), BUCKETS + 1)]
        yield first, last, np.concatenate([doc, doc[1:][near], doc[2:][skip]]), np.concatenate(buckets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up a task's n-grams by bucket, in all its texts and in the good ones."""
    counts = np.zeros((2, BUCKETS + 2), np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last, doc, bucket in _features(batch.column(0)):
            counts[0] += np.bincount(bucket, minlength=BUCKETS + 2)
            counts[1] += np.bincount(bucket[good[first:last][doc]], minlength=BUCKETS + 2)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, counts[0][used], counts[1][used])], names=["bucket", "n", "good"])


def good_sample(labels: DataFrame) -> DataFrame:
    """``doc_id`` of at most :data:`TARGET_SAMPLE` rows labelled good and not toxic, drawn by hash.

    The model of good texts is counted from those marked ``fit``; the others show how texts it hasn't seen weigh.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
    return good.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_SAMPLE).withColumn(
        "fit", F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(2)) == 0
    )


def fit_log_ratios(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """The log ratio of the good texts' model to the model of all texts, for each bucket."""
    marked = docs.join(F.broadcast(sample), "doc_id", "left")
    counts = marked.select("text", F.coalesce("fit", F.lit(False))).mapInArrow(_count, "bucket long, n long, good long")
    every, good = np.zeros((2, BUCKETS + 2))
    for bucket, n, m in counts.groupBy("bucket").agg(F.sum("n"), F.sum("good")).collect():
        every[bucket], good[bucket] = n, m
    expected = every * (good.sum() / max(every.sum(), 1))
    return np.log((good + PRIOR) / (expected + PRIOR))


def log_weight(text: Column, log_ratios: np.ndarray) -> Column:
    """The log importance weight of each text; null or empty is 0."""

    @F.arrow_udf("double")
    def weigh(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for first, last, doc, bucket in _features(column):
            out[first:last] = np.bincount(doc, log_ratios[bucket], minlength=last - first)
        return pa.array(out)

    return weigh(text)


def _key(weight: Column) -> Column:
    """The weight with Gumbel noise seeded by ``doc_id``, as a whole number of :data:`_KEY_BITS` bits."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = (weight * SHARPNESS - F.log(-F.log(uniform))) * _KEY_STEPS + float(1 << (_KEY_BITS - 1))
    return F.greatest(F.lit(0.0), F.least(key, F.lit(float((1 << _KEY_BITS) - 1)))).cast("long")


def _kth_largest(keys: DataFrame, k: int) -> int:
    """The k-th largest ``key``, found digit by digit from counts of at most 4096 values each."""
    prefix = 0
    for shift in range(_KEY_BITS - 12, -1, -12):
        inside = keys.where(F.shiftright("key", shift + 12) == prefix)
        digits = inside.groupBy(F.shiftright("key", shift).alias("digit")).count().collect()
        for digit, n in sorted(digits, reverse=True):
            prefix = digit
            if k <= n:
                break
            k -= n
    return prefix


def _selection(docs: DataFrame, labels: DataFrame) -> tuple[Column, DataFrame, int]:
    """The weight of a document, the weights and keys of all, and the least key that is selected."""
    sample = materialize(good_sample(labels))
    weight = log_weight(F.col("text"), fit_log_ratios(docs.select("doc_id", "text"), sample))
    keys = materialize(docs.select("doc_id", weight.alias("log_weight")).withColumn("key", _key(F.col("log_weight"))))
    good = keys.join(F.broadcast(sample.where("not fit")), "doc_id")
    floor = good.agg(F.percentile_approx("log_weight", LOSS, 10_000)).first()[0]
    wanted = keys.where(F.col("log_weight") >= floor - 1).count() if floor is not None else 0
    return weight, keys, _kth_largest(keys, wanted) if wanted else 0


def select_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Weigh the rows of ``docs(doc_id, text, ...)`` and select those that resemble the good ones of ``labels``.

    As many are selected as weigh about as much as the labelled good texts do.

    Returns one row for each input row: ``doc_id``, ``log_weight`` and
    ``selected``. Null and empty texts weigh 0 and are treated like others of
    that weight. Repeated rows get the same key and are selected together.
    With next to no labelled good texts, everything is selected.
    """
    _, keys, least = _selection(docs, labels)
    return keys.select("doc_id", "log_weight", (F.col("key") >= least).alias("selected"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`select_good_documents` selects, with all their columns."""
    weight, _, least = _selection(docs, labels)
    return docs.where(_key(weight) >= least)
