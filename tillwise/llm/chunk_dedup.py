"""Removing repeated substrings by content-defined chunks.

A gear hash rolls over the bytes: each step shifts the hash by one bit and adds
a random number for the next byte, and stops after 16 steps, so it depends on the
last 16 bytes only.  Chunks end at the smallest hash of each 40 places in a row.
Text that is inserted or deleted therefore only changes the chunks next to it, and
the same passage gives the same chunks in every document, but for 15 bytes and at
most 40 more at its start and 40 at its end: any passage of 175 bytes has a run of
80 that matches.  A chunk belongs to the first document that holds it;
later copies are removed where they make up a long enough run, so that common
phrases stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes that a hash depends on, and the most bytes of a chunk; the mean is about half of that.
REACH, MOST = 16, 40
#: Bytes that a run of repeated chunks must have to be removed.
RUN = 80
GEAR = np.random.default_rng(71).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a byte string end."""
    if not data:
        return []
    rolled, size = GEAR[np.frombuffer(data, np.uint8)], 1
    while size < REACH:  # the sum of 2, 4, ... 16 shifted gear numbers
        rolled[size:] = rolled[size:] + (rolled[:-size] << np.uint32(size))
        size *= 2
    # By hash, then by place; the least of each window.
    least, size = (rolled.astype(np.uint64) << np.uint64(32)) | np.arange(len(data), dtype=np.uint64), 1
    while size < MOST <= len(data):
        step = min(size, MOST - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    ends = (np.unique(least & np.uint64(2**32 - 1)).astype(np.int64) + 1).tolist() if len(data) >= MOST else []
    if not ends or ends[-1] < len(data):
        ends.append(len(data))
    return ends


def chunks(data: bytes) -> tuple[list[int], list[int]]:
    """Ends and digests of the chunks."""
    ends = chunk_ends(data)
    return ends, [xxhash.xxh3_64_intdigest(data[a:b]) - 2**63 for a, b in zip([0, *ends], ends)]


def owner(doc_id: Column, text: Column) -> Column:
    """What decides which document is the first: the id, or a hash of the text without one."""
    return F.coalesce(doc_id.cast("long"), F.xxhash64(text))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_bytes, n_removed, n_chunks, n_repeated`` for every row of ``docs``.

    ``text`` is what is left after removing runs of at least 80 bytes of chunks
    that the document with the smallest ``doc_id`` holding them keeps (within one
    document, the first place).  Runs are narrowed to whole characters.  Null
    texts stay null; rows that share a ``doc_id`` count as one document.  Extra
    columns are ignored.
    """
    rows = docs.select("doc_id", "text", owner(docs["doc_id"], docs["text"]).alias("owner"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [sorted({*chunks((t.as_py() or "").encode())[1]}) for t in part.column(1)]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in found])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column(0).to_numpy(), np.diff(ends))),
                     pa.array([d for x in found for d in x], pa.int64())], ["owner", "digest"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                out = [without_runs(t.as_py(), {*(f.as_py() or ())}) for t, f in zip(part.column(1), part.column(2))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([o[0] for o in out], pa.string()),
                     *(pa.array([o[i] for o in out], pa.int64()) for i in range(1, 5))],
                    ["doc_id", "text", "n_bytes", "n_removed", "n_chunks", "n_repeated"])

    held = rows.where("text is not null").select("owner", "text").mapInArrow(digest, "owner long, digest long")
    first = held.groupBy("digest").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).where("first < last")
    foreign = (held.join(first.select("digest", "first"), "digest").where("owner != first")
               .groupBy("owner").agg(F.collect_set("digest").alias("foreign")))
    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("text", T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_chunks", "n_repeated"))])
    return rows.join(foreign, "owner", "left").select("doc_id", "text", "foreign").mapInArrow(remove, schema)


def without_runs(text: str | None, foreign: set[int]) -> tuple[str | None, int, int, int, int]:
    """The text without long runs of chunks that are foreign or came before, and its counts."""
    data = (text or "").encode()
    ends, digests = chunks(data)
    seen: set[int] = set()
    repeated = []
    for d in digests:
        repeated.append(d in foreign or d in seen)
        seen.add(d)
    kept, at, start = [], 0, None
    for begin, end, again in zip([0, *ends], [*ends, len(data)], [*repeated, False]):
        if again:
            start = begin if start is None else start
        elif start is not None:
            low, high = start, begin
            while low < high and data[low] & 0xC0 == 0x80:
                low += 1
            while high > low and high < len(data) and data[high] & 0xC0 == 0x80:
                high -= 1
            if high - low >= RUN:
                kept.append(data[at:low])
                at = high
            start = None
    kept.append(data[at:])
    left = b"".join(kept)
    return (None if text is None else left.decode()), len(data), len(data) - len(left), len(ends), sum(repeated)
