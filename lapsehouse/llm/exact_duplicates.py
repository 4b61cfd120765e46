"""Exact duplicates by most-significant-digit radix partitioning of the texts themselves.

Texts are split by their leading bytes, each part by the bytes that follow, and
so on until a part holds one text or its texts have ended. Bytes decide that two
texts are equal; no digest does.

1. Each batch of rows is split on its own, so that of a mass of copies only one
   per batch travels on.
2. Spark deals the remaining texts out by their leading bytes. Where many share
   these, the part is dealt out by more bytes, until parts are small or ended.
3. Each task splits its parts to the end.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsehouse.operators.materialize import materialize

#: Leading bytes by which texts are first dealt out; a part that stays too large takes eight times as many.
FIRST_BYTES = 64
#: Text bytes that one part may hold in a task.
PART_BYTES = 64 << 20

_SPACES = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with each run of ASCII white space as one space; null is empty."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_SPACES)
    while b"  " in data:
        data = data.replace(b"    ", b" ").replace(b"  ", b" ")
    return data


def equal_texts(texts: list[bytes]) -> Iterator[list[int]]:
    """Positions of equal texts, group by group: split by successive bytes until one is left or all have ended."""
    parts = [(list(range(len(texts))), 0, 8)] if texts else []
    while parts:
        members, depth, width = parts.pop()
        split = defaultdict(list)
        for i in members:
            split[texts[i][depth : depth + width]].append(i)
        for digit, found in split.items():
            if len(found) == 1 or len(digit) < width:
                yield found
            else:
                parts.append((found, depth + width, 4 * width))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lead every row by the first of its equals in the batch; only leaders keep their document."""
    for batch in batches:
        row, doc_id, document = (batch.column(k) for k in range(3))
        rows, ids = row.to_pylist(), doc_id.to_pylist()
        texts = [normalised(x) for x in pc.struct_field(document, "text").to_pylist()]
        leader, copies = [0] * len(rows), [0] * len(rows)
        for found in equal_texts(texts):
            first = min(found, key=lambda i: (ids[i] is None, ids[i], rows[i]))
            copies[first] = len(found)
            for i in found:
                leader[i] = rows[first]
        yield pa.RecordBatch.from_arrays(
            [
                row,
                doc_id,
                pa.array(leader, pa.int64()),
                pa.array(copies, pa.int64()),
                pa.array([x[:FIRST_BYTES] if n else None for x, n in zip(texts, copies)], pa.binary()),
                document.take(pa.array([i if n else None for i, n in enumerate(copies)], pa.int64())),
            ],
            names=["row", "doc_id", "leader", "copies", "part", "document"],
        )


def _split_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the leaders of each part, whose rows come one after the other, by equal texts."""
    names = ["leader", "keep_row", "keep_id", "group_size", "text_sha256", "document"]

    def grouped(rows: list[tuple], documents: pa.Array) -> pa.RecordBatch:
        """``rows`` hold (row, doc_id, copies, text)."""
        out, kept = [], []
        for found in equal_texts([x[3] for x in rows]):
            first = min(found, key=lambda i: (rows[i][1] is None, rows[i][1], rows[i][0]))
            size, digest = sum(rows[i][2] for i in found), hashlib.sha256(rows[first][3]).hexdigest()
            out += [(rows[i][0], rows[first][0], rows[first][1], size, digest) for i in found]
            kept += [i if i == first else None for i in found]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = [pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays([*columns, documents.take(pa.array(kept, pa.int64()))], names=names)

    part, rows, documents = None, [], []
    for batch in batches:
        parts, document = batch.column(3).to_pylist(), batch.column(4)
        texts = map(normalised, pc.struct_field(document, "text").to_pylist())
        found = list(zip(*(batch.column(k).to_pylist() for k in range(3)), texts))
        # The last part may go on in the next batch; all before it are complete.
        last = parts.index(parts[-1]) if parts else 0
        for start, end in ((0, last), (last, len(parts))):
            if start < end:
                if rows and parts[start] != part:
                    yield grouped(rows, pa.concat_arrays(documents))
                    rows, documents = [], []
                rows += found[start:end]
                documents.append(document.slice(start, end - start))
                part = parts[end - 1]
    if rows:
        yield grouped(rows, pa.concat_arrays(documents))


def _deal_out(leaders: DataFrame) -> DataFrame:
    """Bring texts with equal leading bytes together, by as many bytes as keep the parts small."""
    text = F.encode(F.regexp_replace(F.coalesce("document.text", F.lit("")), r"[\x20\x09-\x0D]+", " "), "UTF-8")
    size, width, columns = F.octet_length("document.text"), FIRST_BYTES, leaders.columns
    while True:
        # At most one row for each PART_BYTES of text.
        large = leaders.where(F.length("part") == width).groupBy("part").agg(F.sum(size).alias("bytes"))
        large = materialize(large.where(F.col("bytes") > PART_BYTES))
        if large.isEmpty():
            return leaders.repartition("part").sortWithinPartitions("part")
        width *= 8
        longer = F.when(F.col("bytes").isNotNull(), F.substring(text, 1, width)).otherwise(F.col("part"))
        leaders = leaders.join(F.broadcast(large), "part", "left").withColumn("part", longer).select(columns)


def _split(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row with its leader, and every leader with the row that stays for it."""
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), document.alias("document")
    )
    kind = rows.schema["document"].dataType
    schema = StructType.fromDDL("row long, doc_id long, leader long, copies long, part binary").add("document", kind)
    led = materialize(rows.mapInArrow(_split_batches, schema))
    leaders = led.where("copies > 0").select("row", "doc_id", "copies", "part", "document")
    schema = StructType.fromDDL("leader long, keep_row long, keep_id long, group_size long, text_sha256 string")
    return led, _deal_out(leaders).mapInArrow(_split_parts, schema.add("document", kind))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find the rows of ``docs(doc_id, text, ...)`` with equal texts.

    Texts are equal when they are identical after replacing each run of ASCII
    white space by one space; null counts as empty. Of equal texts the row with
    the least ``doc_id`` stays, a null one last; of rows that repeat it, one.

    Returns one row for each input row: ``doc_id``, ``keep_id`` (of the row that
    stays), ``group_size``, ``kept``, ``text_sha256`` (of the normalised text).
    """
    led, groups = _split(docs)
    return led.select("row", "doc_id", "leader").join(groups.drop("document"), "leader").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    return _split(docs)[1].where("document is not null").select("document.*")
