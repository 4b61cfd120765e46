"""Document fingerprints that keep every shingle hash below a fixed threshold.

The threshold is a fraction of the hash space, so a fingerprint grows with its
document. That makes fingerprints of very unequal documents comparable, and the
fingerprint of several documents together is the union of theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsehouse.llm.words import hash_tokens, shingles, text_chunks

#: One of so many shingle hashes is kept.
SCALE = 8
SHINGLE_WORDS = 5
_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
#: Documents that a task holds at a time.
_SLICE = 1000


def sketches(column: pa.Array) -> list[np.ndarray]:
    """The kept hashes of each text, distinct and in order; a text without one below the threshold keeps its least."""
    out = []
    for _, _, data, offsets in text_chunks(column):
        words = hash_tokens(data, offsets)
        hashes, at = shingles(words.hashes, words.offsets, SHINGLE_WORDS)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        low = np.flatnonzero(short < 2**32 // SCALE)
        cuts = np.searchsorted(low, at)
        kept = short[low]
        for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])):
            own = kept[i:j] if i < j else short[at[k] : at[k + 1]]
            out.append(np.unique(own) if i < j else own[own == own.min()][:1] if len(own) else own)
    return out


def as_text(sketch: np.ndarray) -> str:
    """Eight hexadecimal digits for each hash, in order."""
    return sketch.astype(">u4").tobytes().hex()


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes; two texts without words are alike."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    every = len(a) + len(b) - shared
    return shared / every if every else 1.0


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text as a string; null is empty."""

    @F.arrow_udf("string")
    def sketch(column: pa.Array) -> pa.Array:
        return pa.array([as_text(x) for x in sketches(column)], pa.string())

    return sketch(text)


def _hashes(fingerprint: Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit("(.{8})"))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of one document's shingles that another has, from their fingerprints."""
    own = _hashes(part)
    return F.when(F.length(part) > 0, F.size(F.array_intersect(own, _hashes(whole))) / F.size(own)).otherwise(1.0)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two documents together."""
    return F.array_join(F.array_sort(F.array_union(_hashes(a), _hashes(b))), "")


def _next_to_each_other(docs: DataFrame) -> DataFrame:
    """Deal documents out by ranges of ``doc_id``, each range in order and followed by the next one's first document.

    ``role`` is 0 for a range's own rows, 1 for what follows them and 2 for rows without an id.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / parts for i in range(1, parts)]
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    low, inner = ids.agg(F.min("doc_id"), F.percentile_approx("doc_id", [0.0, *cuts], 20 * parts)).first()
    firsts = np.array(sorted({low, *(inner or [])} - {None}), np.int64)

    @F.arrow_udf("array<struct<part: int, role: int>>")
    def places(column: pa.Array) -> pa.Array:
        found = column.fill_null(0).to_numpy(zero_copy_only=False)
        part = np.searchsorted(firsts, found, "right") - 1
        leads = np.isin(found, firsts)
        return pa.array(
            [
                [{"part": p, "role": 0}] + [{"part": (p - 1) % len(firsts), "role": 1}] * lead if known else None
                for p, lead, known in zip(part.tolist(), leads.tolist(), column.is_valid().to_pylist())
            ],
            pa.list_(pa.struct([("part", pa.int32()), ("role", pa.int32())])),
        )

    nowhere = F.array(F.struct(F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int").alias("part"), F.lit(2).alias("role")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = rows.select("doc_id", "text", F.explode(F.coalesce(places("doc_id"), nowhere)).alias("place"))
    order = ["part", "role", "doc_id", "text"]
    return placed.select("place.part", "place.role", "doc_id", "text").repartition("part").sortWithinPartitions(*order)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row and its text as edited with the next row's."""
    carried: list[tuple] = []
    pieces = (b.slice(i, _SLICE) for b in batches for i in range(0, b.num_rows, _SLICE))
    for batch in pieces:
        part, role, doc_id, text = (batch.column(k).to_pylist() for k in range(4))
        rows = carried + list(zip(part, role, doc_id, [x or "" for x in text], sketches(batch.column(3))))
        carried = rows[-1:]
        yield _compared(rows[:-1], rows[1:])
    yield _compared(carried, [None] * len(carried))


def _compared(rows: list[tuple], followers: list[tuple | None]) -> pa.RecordBatch:
    out, edited = [], []
    for (part, role, doc_id, text, own), after in zip(rows, followers):
        if role == 1:
            continue
        follows = role == 0 and after is not None and after[0] == part and after[1] < 2
        half = len(text) // 2
        edited.append(text[: len(text) - half] + (after[3][:half] if follows else ""))
        out.append((doc_id, len(text), own, resemblance(own, after[4]) if follows else None))
    changed = sketches(pa.array(edited, pa.string()))
    columns = [
        pa.array([x[0] for x in out], pa.int64()),
        pa.array([x[1] for x in out], pa.int64()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        pa.array([as_text(x[2]) for x in out], pa.string()),
        pa.array([as_text(x) for x in changed], pa.string()),
        pa.array([resemblance(x[2], y) for x, y in zip(out, changed)], pa.float64()),
        pa.array([x[3] for x in out], pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=_COLUMNS)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs(doc_id, text, ...)``, and the text with its second half from the next document.

    The last half of the characters (rounded down) gives way to the first as
    many of the next document by ``doc_id``, or to all it has; after the last
    comes the first. Rows that share an id follow one another by text. A null
    text is empty. A row without an id has no next one: its second half is cut.

    Returns one row for each input row: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    estimated resemblance to the edited text, ``near_edited``, and to the next
    document, ``near_next`` (null without one).
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _next_to_each_other(docs).mapInArrow(_compare, schema)
