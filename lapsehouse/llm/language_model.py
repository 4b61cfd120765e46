"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Every word belongs to an output class: the most frequent words have one each,
all others share one by their last two letters. The model predicts a class from
the one before it; inside a shared class, words go by their smoothed counts. So
every word, unseen ones included, has a normalised probability.

* Spark counts all words and all pairs of neighbouring classes of the training
  texts. The class pairs are everything the training needs, and their number is
  bounded, so the model learns from the whole corpus at any size.
* Training and scoring are products of small matrices in numpy.
* Counts of frequent words go to the tasks with the model; those of all other
  words meet the texts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsehouse.llm.words import hash_tokens, text_chunks
from lapsehouse.operators.materialize import materialize, materialize_observed

#: Classes of single words; of words by their ending; and one more for the end of a text, also what comes before it.
WORD_CLASSES, ENDING_CLASSES = 511, 256
CLASSES = WORD_CLASSES + ENDING_CLASSES + 1
END = CLASSES - 1
#: Words whose counts every task holds, at most; 12 bytes each.
FREQUENT_WORDS = 1 << 17
#: Numbers that describe a class.
DIMENSIONS = 32
#: Noise samples for each word, and steps of the training.
NOISE, STEPS = 10, 300


class Model(NamedTuple):
    """What a task needs to score a text; words are 64-bit hashes."""

    words: np.ndarray  # frequent words, sorted
    counts: np.ndarray  # their training counts
    classes: np.ndarray  # their classes
    log_transitions: np.ndarray  # log10 probability of a class after another
    log_class_size: np.ndarray  # log10 of the words, smoothed, in each shared class


def _words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first, last, offsets, word, shared class)`` of each chunk of texts."""
    for first, last, data, offsets in text_chunks(column):
        tokens = hash_tokens(data, offsets)
        lower = np.where((data >= 65) & (data < 91), data + np.uint8(32), data).astype(np.int64)
        before = np.where(tokens.ends - tokens.starts > 1, lower[tokens.ends - 2], 0)
        ending = (lower[tokens.ends - 1] * 31 + before * 7) % ENDING_CLASSES
        yield first, last, tokens.offsets, tokens.hashes, ending + WORD_CLASSES


def _find(words: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The place of each word in a sorted array, or -1."""
    if not len(among):
        return np.full(len(words), -1)
    place = np.minimum(np.searchsorted(among, words), len(among) - 1)
    return np.where(among[place] == words, place, -1)


def _sequence(offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all texts with their ends, and the offsets of each text's."""
    return np.insert(classes, offsets[1:], END), offsets + np.arange(len(offsets))


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, class, n)`` of every distinct word of ``texts(text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(w, e) for _, _, _, w, e in _words(batch.column(0))]
            if found:
                words, first, n = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_counts=True)
                ending = np.concatenate([e for _, e in found])[first]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words.view(np.int64), ending, n)], names=["word", "class", "n"])

    counted = texts.select("text").mapInArrow(count, "word long, class long, n long")
    return counted.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def count_transitions(texts: DataFrame, top: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class comes after each other one; at most CLASSES**2 counts reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES**2, np.int64)
        for batch in batches:
            for _, _, offsets, words, ending in _words(batch.column(0)):
                place = _find(words, top)
                after, _ = _sequence(offsets, np.where(place >= 0, classes[place] if len(top) else 0, ending))
                before = np.concatenate([[END], after[:-1]])
                pairs += np.bincount(before * CLASSES + after, minlength=CLASSES**2)
        used = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(pairs[used])], names=["pair", "n"])

    rows = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CLASSES**2)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(CLASSES, CLASSES)


def train(transitions: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Fit the log-bilinear model and return the natural log probability of each class after each other.

    A class's score is the product of its own vector and what the context's
    vector predicts, and a bias. Noise-contrastive estimation tells the counted
    pairs from pairs with classes drawn by frequency. Both expectations are
    taken over all pairs at once, so no sampling is needed and reruns agree.
    """
    total = transitions.sum()
    noise = (transitions.sum(0) + 1) / (total + len(transitions))
    real = transitions / max(total, 1)
    fake = real.sum(1, keepdims=True) * noise * NOISE
    rng = np.random.Generator(np.random.PCG64(1))
    size = (len(transitions), DIMENSIONS)
    parts = [rng.normal(0, 0.1, size), np.eye(DIMENSIONS), rng.normal(0, 0.1, size), np.log(noise)]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        context, mix, target, bias = parts
        predicted = context @ mix
        scores = predicted @ target.T + bias
        is_real = 1 / (1 + np.exp(np.clip(np.log(NOISE * noise) - scores, -50, 50)))
        slope = fake * is_real - real * (1 - is_real)
        back = slope @ target
        slopes = [back @ mix.T, context.T @ back, slope.T @ predicted, slope.sum(0)]
        for k, g in enumerate(slopes):
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            rate = 0.05 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            parts[k] = parts[k] - rate * mean[k] / (np.sqrt(spread[k]) + 1e-12)
    context, mix, target, bias = parts
    scores = context @ mix @ target.T + bias
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _partial_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Score each text but for the words whose counts aren't at hand; these are listed."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = np.append(model.classes, 0) < WORD_CLASSES
        log_count = np.append(np.log10(model.counts + 1.0), 0.0)
        for batch in batches:
            for first, last, offsets, words, ending in _words(batch.column(3)):
                place = _find(words, model.words)
                known = place >= 0
                own = known & single[place]
                classes = np.where(own, np.append(model.classes, 0)[place], ending)
                after, ends = _sequence(offsets, classes)
                before = np.concatenate([[END], after[:-1]])
                doc = np.repeat(np.arange(last - first), np.diff(offsets))
                n = last - first
                steps = np.concatenate([[0.0], np.cumsum(model.log_transitions[before, after])])
                inside = np.where(own, 0.0, log_count[place] - model.log_class_size[classes])
                rare = words[~known].view(np.int64)
                cuts = np.concatenate([[0], np.cumsum(np.bincount(doc[~known], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).slice(first, n) for k in range(3)),
                        pa.array(np.diff(ends)),
                        pa.array(np.bincount(doc[known], minlength=n)),
                        pa.array(np.bincount(doc, log_count[place] * known, minlength=n)),
                        pa.array(steps[ends[1:]] - steps[ends[:-1]] + np.bincount(doc, inside, minlength=n)),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(rare)),
                    ],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"],
                )

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>"
    return docs.select("row", "doc_id", "held_out", "text").mapInArrow(score, schema)


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on the rows of ``docs(doc_id, text, ...)`` that aren't held out, and score them all.

    Held out are rows whose ``crc32(doc_id as text)`` leaves 2 when divided by 7.
    Tokens are the words (runs of anything but ASCII white space, A-Z in lower
    case) and one end. Returns one row for each input row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 likelihood under add-one smoothed
    token counts) and ``score`` (log10 probability under the model). A null or
    empty text is only an end. A row without an id is trained on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text"
    )
    training = rows.where("not held_out")
    counts, seen = materialize_observed(count_words(training), F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("n"))
    texts = training.select("row").count()
    ends = int(texts > 0)
    total, distinct = (seen["n"] or 0) + texts, seen["distinct"] + ends

    frequent = counts.orderBy(F.col("n").desc(), "word").limit(FREQUENT_WORDS).toArrow()
    word, most, ending = (frequent[c].to_numpy() for c in ("word", "n", "class"))
    classes = np.concatenate([np.arange(len(word))[:WORD_CLASSES], ending[WORD_CLASSES:]]).astype(np.int64)
    order = np.argsort(word.view(np.uint64))
    words, n, classes = word.view(np.uint64)[order], most[order], classes[order]
    single = classes < WORD_CLASSES

    sizes = np.ones(CLASSES)
    for kind, size in counts.groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        sizes[kind] += size
    np.subtract.at(sizes, ending[:WORD_CLASSES], most[:WORD_CLASSES] + 1)
    log_transitions = train(count_transitions(training, words[single], classes[single])) / np.log(10)

    scored = materialize(_partial_scores(rows, Model(words, n, classes, log_transitions, np.log10(sizes))))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    found = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("gain"))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    end = float(np.log10(texts + 1.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + more + ends).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + gain + end - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + gain).alias("score"),
    )
