"""Near-duplicate documents by one-permutation MinHash, confirmed on their full shingle sets.

1. Every text becomes its set of word shingles, hashed to 64 bits. One hash
   function fills all bins of a signature: a bin holds the least hash that falls
   in it, and an empty bin borrows from another by a fixed probe order, the same
   for all documents (optimal densification).
2. Documents with equal sets are one node from here on, so that masses of copies
   cost nothing more.
3. Signatures are cut into bands. Documents that agree on a band share a bucket,
   and each bucket links its members to one centre: a star, never all pairs.
4. Each link is confirmed on the two documents' full sets.
5. What isn't linked in a bucket of more than two documents is searched in full:
   sets that are alike share several of their rarest shingles, so a passage that
   many documents have in common neither hides a pair nor makes all of them candidates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsehouse.llm.components import connected_components
from lapsehouse.llm.words import hash_tokens, mixed, shingles, text_chunks
from lapsehouse.operators.materialize import materialize

#: Bands of a signature, and bins that must agree in one. Sets of similarity 0.8 share no band once in 300,000 pairs.
BANDS, ROWS = 42, 6
_BINS = BANDS * ROWS
#: Members of a star that one task compares with the centre.
STAR_BLOCK = 1000
#: Rows of the bitmap that sorts out most texts before they are shuffled, 64 bits each.
BITMAP_ROWS = 1 << 20
#: Slots in which shingles are counted, to put rare ones before common ones.
COUNT_SLOTS = 1 << 20
#: Pairs that a task holds before it passes them on.
PAIR_BLOCK = 1 << 18
#: Documents with a shingle in common that one task compares with all others that have it.
SHINGLE_BLOCK = 1 << 14
#: Sets must share one more of their rarest shingles for each so many that they have.
SHINGLES_PER_SHARED = 100

_FIRSTS = ["shingle", "block", "id", "component", "n", "rest", "own"]
_rng = np.random.Generator(np.random.PCG64(7))
_PROBE_FROM = _rng.integers(0, _BINS, _BINS)
_PROBE_STEP = _rng.choice([s for s in range(1, _BINS) if np.gcd(s, _BINS) == 1], _BINS)


def signatures(found: list[np.ndarray]) -> np.ndarray:
    """One row of bins for each sorted, non-empty set of hashes."""
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    hashes = np.concatenate(found)
    bins = ((hashes >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    cells = rows * _BINS + bins
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    own = np.zeros(len(found) * _BINS, np.uint64)
    filled = np.zeros(len(own), bool)
    own[cells[first]], filled[cells[first]] = hashes[first], True
    out = own.copy()
    empty = np.flatnonzero(~filled)
    step = 0
    while len(empty):
        bin_ = empty % _BINS
        source = empty - bin_ + (_PROBE_FROM[bin_] + step * _PROBE_STEP[bin_]) % _BINS
        got = filled[source]
        out[empty[got]] = own[source[got]]
        empty = empty[~got]
        step += 1
    return out.reshape(len(found), _BINS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """Hash each band of each signature together with its position."""
    bands = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys.view(np.int64)


def _sets(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, chunk by chunk."""
    for _, _, data, offsets in text_chunks(column):
        words = hash_tokens(data, offsets)
        hashes, at = shingles(words.hashes, words.offsets, size)
        yield [np.unique(hashes[i:j]) for i, j in zip(at[:-1], at[1:])]


def shingle_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands)`` of each row of ``docs(doc_id, text)``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for found in _sets(batch.column(1), shingle_words):
                full = [x for x in found if len(x)]
                keys = iter(band_keys(signatures(full)) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(found)),
                        pa.array([len(x) for x in found], pa.int64()),
                        pa.array([hashlib.md5(x.tobytes()).digest() for x in found], pa.binary()),
                        pa.array([next(keys) if len(x) else None for x in found], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )
                done += len(found)

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, text)`` of the documents in ``ids(id)``, without a shuffle of all texts.

    A bitmap of hashed ids, of bounded size, is broadcast first. What passes it
    by chance goes in the exact join after it.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * BITMAP_ROWS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    bitmap = (
        ids.withColumn("place", place).groupBy(F.floor(F.col("place") / 64).alias("slot")).agg(F.bit_or(bit).alias("bits"))
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").withColumn("place", place)
    likely = texts.join(F.broadcast(bitmap), F.floor(F.col("place") / 64) == F.col("slot"))
    return likely.where(F.col("bits").bitwiseAND(bit) != 0).select("id", "text").join(ids, "id", "left_semi")


def confirmed_links(texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rows of ``pairs(centre, member)`` whose full sets, from ``texts(id, text)``, reach ``percent`` similarity.

    Each text travels once for each star it belongs to. A star of many members
    is split into blocks, each with its own copy of the centre.
    """
    sizes = pairs.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / STAR_BLOCK).alias("blocks"))
    members = pairs.join(sizes, "centre").select(
        F.col("member").alias("id"), "centre", F.pmod(F.xxhash64("member"), "blocks").alias("block"), F.lit(1).alias("part")
    )
    centres = sizes.select(
        F.col("centre").alias("id"), "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)), F.lit(0)
    )
    placed = texts.join(members.union(centres), "id").repartition("centre", "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star, centre = None, np.empty(0, np.uint64)
        for batch in batches:
            ids, stars, blocks, parts = (batch.column(k).to_pylist() for k in (0, 2, 3, 4))
            kept, at = [], 0
            for found in _sets(batch.column(1), shingle_words):
                for own in found:
                    if parts[at] == 0:
                        star, centre = (stars[at], blocks[at]), own
                    elif star == (stars[at], blocks[at]):
                        shared = len(np.intersect1d(own, centre, assume_unique=True))
                        if 100 * shared >= percent * (len(own) + len(centre) - shared):
                            kept.append((stars[at], ids[at]))
                    at += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in kept], pa.int64()) for k in (0, 1)], names=["a", "b"]
            )

    return placed.sortWithinPartitions("centre", "block", "part").mapInArrow(compare, "a long, b long")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNT_SLOTS)).astype(np.int64)


def shingle_counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many shingles of the sets of ``texts(text)`` fall in each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for found in _sets(batch.column(0), shingle_words):
                slots += np.bincount(_slots(np.concatenate(found)), minlength=COUNT_SLOTS)
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used])], names=["slot", "n"])

    rows = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNT_SLOTS, np.int64)
    out[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return out


def pairs_across(rows: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs from different components that share a shingle and may reach ``percent`` similarity, with their sizes.

    ``rows`` holds shingle, block, id, component, size of the set, ``rest`` and ``own``,
    sorted by shingle and block. Two sets have no more in common than the smaller
    rest. A pair is found in the block of one of its documents only.
    """
    starts = np.flatnonzero(np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(0)]))
    ends = np.append(starts[1:], rows.shape[1])
    several = np.minimum.reduceat(rows[3], starts) != np.maximum.reduceat(rows[3], starts)
    for start, end in zip(starts[several], ends[several]):
        group = rows[2:, start:end]
        group = group[:, (100 + percent) * group[3] >= percent * (group[2] + group[2].min())]
        _, component, sizes = np.unique(group[1], return_inverse=True, return_counts=True)
        if len(sizes) < 2:
            continue
        # The largest component comes last, so its members are never compared with each other.
        ids, _, n, rest, own = group[:, np.lexsort([group[0], component, sizes[component]])]
        bounds = np.cumsum(np.sort(sizes))
        for one in np.flatnonzero(own[: bounds[-2]]):
            other = bounds[np.searchsorted(bounds, one, "right")]
            fits = (100 + percent) * np.minimum(rest[one], rest[other:]) >= percent * (n[one] + n[other:])
            if fits.any():
                found = np.empty((4, np.count_nonzero(fits)), np.int64)
                found[0], found[1], found[2], found[3] = ids[one], ids[other:][fits], n[one], n[other:][fits]
                yield found


def unlinked_pairs(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs ``(centre, member)`` from different components of ``texts(id, text, component)`` that may be alike.

    No pair that reaches ``percent`` similarity is left out. All shingles have one
    order, rare ones first. Sets that are alike share several shingles among the
    first of both, as too few would be left behind these. Counts only set the order:
    where shingles share a slot, there are more pairs to compare but none is lost. A
    shingle that very many documents have is dealt out in blocks.
    """
    counts = shingle_counts(texts, shingle_words)

    def shared(n: np.ndarray) -> np.ndarray:
        """How many of their first shingles two sets must share, by the size of the smaller one."""
        return 1 + n // SHINGLES_PER_SHARED

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, components = (batch.column(k).to_numpy() for k in (0, 2))
            done = 0
            for found in _sets(batch.column(1), shingle_words):
                sizes = np.array([len(x) for x in found])
                firsts = np.minimum(sizes, sizes + percent * sizes // -100 + shared(sizes))
                chosen = [x[np.argsort(counts[_slots(x)], kind="stable")[:k]] for x, k in zip(found, firsts)]
                doc = np.repeat(np.arange(len(found)), firsts)
                passed = np.arange(len(doc)) - np.repeat(np.cumsum(firsts) - firsts, firsts)
                shingle = np.concatenate(chosen)
                blocks = 1 + counts[_slots(shingle)] // SHINGLE_BLOCK
                row = np.repeat(np.arange(len(doc)), blocks)
                block = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                doc, id_ = doc[row], ids[done + doc[row]]
                # Up to shared() - 1 shingles in common can have come before.
                rest = sizes[doc] - passed[row] + shared(sizes[doc]) - 1
                own = mixed(id_.view(np.uint64)) % blocks[row].astype(np.uint64) == block
                columns = [shingle[row].view(np.int64), block, id_, components[done + doc], sizes[doc], rest, own.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_FIRSTS)
                done += len(found)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[np.ndarray]:
            held = np.empty((len(_FIRSTS), 0), np.int64)
            for batch in batches:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
                whole = np.searchsorted(held[0], held[0, -1]) if held.size else 0
                if whole:
                    yield held[:, :whole]
                    held = held[:, whole:]
            if held.size:
                yield held

        def batch_of(pairs: list[np.ndarray]) -> pa.RecordBatch:
            one, other, n, other_n = np.concatenate(pairs, axis=1)
            needed = shared(np.minimum(n, other_n))
            columns = [np.minimum(one, other), np.maximum(one, other), needed]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["centre", "member", "needed"])

        ready, size = [], 0
        for rows in groups():
            for found in pairs_across(rows, percent):
                ready.append(found)
                size += found.shape[1]
                if size >= PAIR_BLOCK:
                    yield batch_of(ready)
                    ready, size = [], 0
        if ready:
            yield batch_of(ready)

    listed = texts.select("id", "text", "component").mapInArrow(first_shingles, ", ".join(f"{c} long" for c in _FIRSTS))
    found = listed.repartition("shingle", "block").sortWithinPartitions("shingle", "block")
    found = found.mapInArrow(pair, "centre long, member long, needed long")
    return found.groupBy("centre", "member", "needed").count().where("count >= needed").select("centre", "member")


def linked_to(links: DataFrame) -> DataFrame:
    """``(node, component)``: for each node of ``links(a, b)``, the least one within two links, itself included."""
    both = links.union(links.select("b", "a"))
    near = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("least"))
    onward = near.select(F.col("node").alias("least"), F.col("least").alias("component"))
    return near.join(onward, "least").select("node", "component")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group the rows of ``docs(doc_id, text, ...)`` whose sets of word shingles are alike.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer than ``shingle_words`` words is one shingle. Two documents
    are linked when their sets' Jaccard similarity is at least ``similarity``,
    to a whole percent.

    Returns one row for each input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (least ``doc_id`` that links lead to, its own
    included) and ``kept`` (it is that least one). A null, empty or blank text
    has no shingles and no links. A row without ``doc_id`` is linked with
    nothing, has no component and is kept. Rows that share a ``doc_id`` are one
    document with several texts. Other columns are ignored.
    """
    percent = round(100 * similarity)
    sketches = materialize(shingle_sketches(docs, shingle_words))
    sets = sketches.where("doc_id is not null and n_shingles > 0")
    nodes = materialize(
        sets.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )
    copies = sets.join(nodes.select("set_key", "id"), "set_key").where("doc_id <> id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))

    entries = nodes.select("id", "n", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("id").alias("centre"), F.min_by("n", "id").alias("centre_n"), F.count(F.lit(1)).alias("members"))
    buckets = materialize(entries.join(shared.where("members > 1"), "bucket"))

    def worth_comparing(pairs: DataFrame) -> DataFrame:
        """Sets of too unequal sizes can't be alike."""
        alike = 100 * F.least("n", "centre_n") >= percent * F.greatest("n", "centre_n")
        return pairs.where(alike & (F.col("id") != F.col("centre"))).select("centre", F.col("id").alias("member")).distinct()

    texts = materialize(texts_of(docs, buckets.select("id").distinct()))
    tried = materialize(worth_comparing(buckets))
    links = materialize(confirmed_links(texts, tried, shingle_words, percent))

    # Any other pair that is alike lies in a bucket whose members aren't all linked yet.
    placed = buckets.where("members > 2").select("bucket", "id").join(linked_to(links).withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("bucket", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    left = materialize(texts.join(placed.join(split, "bucket").select("id", "component").distinct(), "id"))
    tried = tried.select(F.least("centre", "member").alias("centre"), F.greatest("centre", "member").alias("member"))
    pairs = materialize(unlinked_pairs(left, shingle_words, percent).join(tried, ["centre", "member"], "left_anti"))
    links = links.union(materialize(confirmed_links(left.select("id", "text"), pairs, shingle_words, percent)))

    groups = connected_components(links.union(copies))
    return sketches.join(groups, sketches.doc_id == groups.node, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns."""
    dropped = near_duplicates(docs, shingle_words, similarity).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
