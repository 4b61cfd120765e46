"""Ranked search in whole texts with an index that is stratified by document length.

The score of a term depends on its count in the document and on the document's
length normaliser ``m``, a whole number. Documents with equal ``m`` form a stratum.
The index holds, for each stratum of a stretch of documents, its terms' postings
by falling count. So a term's impact is worked out once for each count, and the
first one bounds what the term can add to any document of the stratum.

A search visits strata by falling bounds and passes over a query where its bound is
below the score of its tenth document so far. Terms are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsehouse.llm.words import hash_tokens, text_chunks
from lapsehouse.operators.materialize import materialize, scratch_path

#: Bytes of text that one stretch of the index covers. One longer text is a stretch of its own.
STRETCH_BYTES = 8 << 20
#: Bytes of the index that Spark reads at once. Its rows are long, and by default thousands of them would be.
ROW_GROUP_BYTES = 8 << 20
#: Terms of all queries that are searched for at once; more queries go in several passes.
PASS_TERMS = 1 << 18

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERMS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)

#: Long columns of numbers are stored as bytes, which Spark reads without a level and an offset for each number.
_INDEX = "m long, docs array<long>, terms binary, counts binary, ends binary, postings binary"


def _term_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all terms of each text, with each text's offsets, chunk by chunk."""
    for _, _, data, offsets in text_chunks(column):
        tokens = hash_tokens(data, offsets, TERMS)
        yield tokens.hashes.view(np.int64), tokens.offsets


def _lengths(texts: DataFrame) -> tuple[int, int]:
    """How many of ``texts(text)`` have terms, and how many terms they have together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                inside = TERMS[data] != 0
                starts = inside.copy()
                starts[1:] &= ~inside[:-1]
                edges = offsets[:-1][offsets[:-1] < len(data)]
                starts[edges] = inside[edges]
                terms = np.diff(np.concatenate([[0], np.cumsum(starts)])[offsets])
                found += [np.count_nonzero(terms), terms.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(found[[k]]) for k in (0, 1)], names=["n", "terms"])

    row = texts.select("text").mapInArrow(count, "n long, terms long").agg(F.sum("n"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _stretch(docs: np.ndarray, m: np.ndarray, postings: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Index rows of some documents, given ``(document, term, count)`` of all their terms."""
    doc, term, count = (np.concatenate(x) for x in zip(*postings))
    # Documents are numbered by stratum, so one number gives a posting's stratum and its place there.
    order = np.argsort(m, kind="stable")
    place = np.empty(len(m), np.int64)
    place[order] = np.arange(len(m))
    strata = _starts(m[order])
    stratum = np.repeat(np.arange(len(strata)), np.diff(np.append(strata, len(m))))
    at = place[doc]
    by = np.lexsort([at, -count, term, stratum[at]])
    at, term, count = at[by], term[by], count[by]
    groups = _starts(stratum[at], term, count)
    of_group, firsts = stratum[at[groups]], np.searchsorted(stratum[at], np.arange(len(strata)))
    cuts = np.append(np.searchsorted(of_group, np.arange(len(strata))), len(groups))
    ends = np.append(groups[1:], len(at)) - firsts[of_group]

    def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array([values[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:])], pa.binary())

    columns = [
        pa.array(m[order][strata]),
        pa.ListArray.from_arrays(pa.array(np.append(strata, len(m)), pa.int32()), pa.array(docs[order])),
        packed(term[groups], cuts),
        packed(count[groups].astype(np.int32), cuts),
        packed(ends.astype(np.int32), cuts),
        packed((at - strata[stratum[at]]).astype(np.int32), np.append(firsts, len(at))),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["m", "docs", "terms", "counts", "ends", "postings"])


def length_stratified_index(docs: DataFrame) -> DataFrame:
    """Index all terms of every row of ``docs(doc_id, text, ...)``, and store the index.

    A row covers one stratum of a stretch of documents: their ids ``docs``, and
    groups of postings with equal term and count, by term and falling count. Each
    group ends at ``ends`` in ``postings``, which holds places in ``docs``.

    Texts without terms, null ones among them, aren't in the index and don't
    count for the mean length; nor do rows without ``doc_id``. Rows that share an
    id are documents of their own.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    n_docs, n_terms = _lengths(rows)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = batch.column(0).to_numpy(), 0
            docs, lengths, postings, size = [], [], [], 0
            for _, _, data, offsets in text_chunks(batch.column(1)):
                tokens = hash_tokens(data, offsets, TERMS)
                n = np.diff(tokens.offsets)
                full = np.flatnonzero(n)
                if len(full):
                    terms = tokens.hashes.view(np.int64)
                    own = np.repeat(np.arange(len(full)), n[full])
                    by = np.argsort(terms, kind="stable")
                    terms, own = terms[by], own[by]
                    at = _starts(terms, own)
                    postings.append((own[at] + sum(map(len, docs)), terms[at], np.diff(np.append(at, len(terms)))))
                    docs.append(ids[first + full])
                    lengths.append(n[full])
                first += len(n)
                size += len(data)
                if size >= STRETCH_BYTES and docs:
                    yield _stretch(np.concatenate(docs), normaliser(np.concatenate(lengths)), postings)
                    docs, lengths, postings, size = [], [], [], 0
            if docs:
                yield _stretch(np.concatenate(docs), normaliser(np.concatenate(lengths)), postings)

    def normaliser(lengths: np.ndarray) -> np.ndarray:
        return 10 + 90 * lengths * n_docs // n_terms

    path = scratch_path(docs)
    rows.mapInArrow(index, _INDEX).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path, compression="zstd")
    return docs.sparkSession.read.parquet(path)


def _unpacked(column: pa.Array, kind: type) -> Iterator[np.ndarray]:
    return (np.frombuffer(x.as_buffer(), kind) for x in column)


def _found_in(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` are in ``wanted``, which is sorted, and where there."""
    at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    hits = np.flatnonzero(wanted[at] == terms)
    return hits, at[hits]


def document_frequencies(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted terms ``wanted``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, ends in zip(_unpacked(batch.column(0), np.int64), _unpacked(batch.column(1), np.int32)):
                hits, at = _found_in(terms, wanted)
                held += np.bincount(at, np.diff(ends, prepend=0)[hits], len(wanted)).astype(np.int64)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "n"])

    counted = index.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rows, out = counted.toArrow(), np.zeros(len(wanted), np.int64)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out


class _Best:
    """The highest-scoring documents of each query so far, and the score that a further one needs."""

    def __init__(self, queries: int, top: int):
        self.top, self.needed = top, np.ones(queries, np.int64)
        self.query = self.score = self.doc = np.empty(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.doc, doc)))
        by = np.lexsort([doc, -score, query])
        query, score, doc = query[by], score[by], doc[by]
        starts = _starts(query)
        rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        last = rank == self.top - 1
        self.needed[query[last]] = score[last]
        kept = rank < self.top
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]


class _Queries(NamedTuple):
    """The terms of several queries: pairs of a query and a place in ``wanted``, the sorted terms with their weights."""

    query: np.ndarray
    term: np.ndarray
    wanted: np.ndarray
    weights: np.ndarray


class _Stratum:
    """The postings of the wanted terms in one index row, by groups of equal term and count."""

    def __init__(self, row: tuple[np.ndarray, ...], asked: _Queries):
        m, self.docs, terms, counts, ends, self.postings = row
        hits, self.term = _found_in(terms, asked.wanted)
        self.begins, self.ends = np.where(hits > 0, ends[hits - 1], 0), ends[hits]
        counts = counts[hits].astype(np.int64)
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 8 * m)
        # A term's groups follow each other, the one with the greatest impact first.
        self.firsts = _starts(self.term)

    def bounds(self, asked: _Queries) -> np.ndarray:
        """For each query, a score that none of the documents exceeds."""
        most = np.zeros(len(asked.wanted))
        most[self.term[self.firsts]] = self.impacts[self.firsts]
        return np.bincount(asked.query, (asked.weights * most)[asked.term])

    def scores(self, asked: _Queries, live: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, score, doc)`` of the documents that reach the scores ``needed`` for the queries marked ``live``."""
        begins, ends = np.zeros((2, len(asked.wanted)), np.int64)
        begins[self.term[self.firsts]] = self.begins[self.firsts]
        ends[self.term[self.firsts]] = self.ends[np.append(self.firsts, len(self.term))[1:] - 1]
        impacts = np.zeros(len(self.postings))
        group, where = _ranges(self.begins, self.ends)
        impacts[where] = self.impacts[group]

        pairs = np.flatnonzero(live[asked.query])
        terms = asked.term[pairs]
        pair, where = _ranges(begins[terms], ends[terms])
        cells = asked.query[pairs][pair] * len(self.docs) + self.postings[where]
        cells, cell = np.unique(cells, return_inverse=True)
        # Sums of whole numbers below 2**53 are exact.
        score = np.bincount(cell, asked.weights[terms][pair] * impacts[where], len(cells)).astype(np.int64)
        query = cells // len(self.docs)
        good = score >= needed[query]
        return query[good], score[good], self.docs[cells[good] % len(self.docs)]


def _ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of several ranges, each after the number of its range."""
    sizes = ends - begins
    of_range = np.repeat(np.arange(len(sizes)), sizes)
    return of_range, np.arange(len(of_range)) + (begins - np.cumsum(sizes) + sizes)[of_range]


def _best_of_each_task(index: DataFrame, names: pa.Array, asked: _Queries, top: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(names), top)
        for batch in batches:
            docs, *numbers = (batch.column(k) for k in range(1, 6))
            kinds = (np.int64, np.int32, np.int32, np.int32)
            rows = list(zip(batch.column(0).to_pylist(), (x.values.to_numpy() for x in docs), *map(_unpacked, numbers, kinds)))
            bounds = np.stack([_Stratum(row, asked).bounds(asked) for row in rows])
            for i in np.argsort(-bounds.max(1)):
                live = bounds[i] >= best.needed
                if live.any():
                    best.add(*_Stratum(rows[i], asked).scores(asked, live, best.needed))
        columns = [names.take(pa.array(best.query)), pa.array(best.doc), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def query_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)``: the distinct terms of the rows of ``items(item_id, text)``."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for found, offsets in _term_hashes(batch.column(1)):
                rows = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(found)], names=["item_id", "term"])
                first += len(offsets) - 1

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(terms, "item_id long, term long").distinct()


def search(index: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents in ``index`` for the text of each of ``items(item_id, text, ...)``.

    A term that ``df`` of the ``N`` documents hold weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document's score adds up weight times
    ``10**9 * tf div (1000 * tf + 8 * m)`` over the item's distinct terms.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, highest first and
    then by ``doc_id``. Documents that share no term aren't listed, so an item with a
    null, empty or unknown text has no rows. Rows that share an ``item_id`` are one item
    with the terms of all; rows without one are left out.
    """
    spark = index.sparkSession
    n_docs = index.agg(F.sum(F.size("docs"))).first()[0] or 0
    terms = materialize(query_terms(items.where("item_id is not null")))
    passes = -(-terms.count() // PASS_TERMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(passes):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow()
        if not len(rows):
            continue
        names, query = np.unique(rows["item_id"].to_numpy(), return_inverse=True)
        wanted, term = np.unique(rows["term"].to_numpy(), return_inverse=True)
        held = document_frequencies(index, wanted)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.float64)
        found = found.union(_best_of_each_task(index, pa.array(names), _Queries(query, term, wanted, weights), top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
