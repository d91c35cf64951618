"""Compression of vectors to codes of a few bytes.

Vectors are scaled to integers and cut into equal consecutive parts.  Each part
has its own codebook, and a vector's code names the nearest entry for each of
its parts.  Codebooks start as the parts of the vectors with the smallest ids and
are refined by rounds of assigning all vectors and averaging: tasks send one sum
for each component of an entry, so the driver only sees numbers in proportion to
the codebooks.  All arithmetic is on integers, so partitioning changes nothing.

The nearest entry is found by Orchard's search.  Every entry has a list of the
others, nearest first.  A search walks along the list of its best entry so far,
jumps to the list of any entry that is better, marks what it has seen, and stops
where neighbours are more than twice as far from the entry as the vector is: by
the triangle inequality, none of them can be nearer to the vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

#: A component of 1 becomes this integer.
SCALE = 1024
#: Scaled components are held within this bound, so that sums of squares fit 64 bits.
LARGEST = 2**26
#: Vectors searched for at a time.
BLOCK = 4096
#: Neighbours in a list that are looked at together.
STRETCH = 32


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, position]``, integers."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all components in order, as decimal text with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The list of each entry, in stretches: the neighbours in each one, how far off it begins (squared), and its marks.

    Within a stretch neighbours are in the order of the codebook.  Marks have one bit for each entry.
    """
    size = len(entries)
    apart = np.stack([squared(entries - e) for e in entries])
    order = np.argsort(apart, axis=1, kind="stable")
    begins = np.take_along_axis(apart, order[:, ::STRETCH], 1)
    order = np.pad(order, ((0, 0), (0, -size % STRETCH)), mode="edge").reshape(size, -1, STRETCH)
    marks = np.zeros((*order.shape[:2], size), bool)
    np.put_along_axis(marks, order, True, axis=2)
    return np.sort(order, axis=2), begins, np.packbits(marks, axis=2)


def nearest(points: np.ndarray, entries: np.ndarray, lists: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of equally near ones) and its squared distance.

    ``lists`` are the :func:`neighbour_lists` of the entries.
    """
    order, begins, marks = lists
    own, theirs = squared(points), squared(entries)
    # Floating-point products are exact, and faster, unless the numbers are very large.
    exact = 4.0 * max(own.max(initial=0), theirs.max()) < 2**53
    work, targets = (x.astype(np.float64 if exact else np.int64) for x in (points, entries))
    # A search begins at an entry whose components add up to about as much as the point's.
    sums = entries.sum(1)
    by_sum = np.argsort(sums, kind="stable")
    best = by_sum[np.searchsorted(sums[by_sum], points.sum(1)).clip(max=len(entries) - 1)]
    distance = squared(points - entries[best])
    seen = np.zeros((len(points), marks.shape[2]), np.uint8)
    place = np.zeros(len(points), np.int64)  # the next stretch of the best entry's list
    searching = np.arange(len(points))
    while len(searching):
        searching = searching[place[searching] < order.shape[1]]
        searching = searching[begins[best[searching], place[searching]] <= 4 * distance[searching]]
        at = best[searching], place[searching]
        place[searching] += 1
        new = (marks[at] & ~seen[searching]).any(1)
        rows, near, found = searching[new], order[at][new], marks[at][new]
        seen[rows] |= found
        products = np.matmul(targets[near], work[rows, :, None])[..., 0].astype(np.int64)
        found = own[rows, None] + theirs[near] - 2 * products
        first = found.argmin(1)[:, None]
        found, near = np.take_along_axis(found, first, 1)[:, 0], np.take_along_axis(near, first, 1)[:, 0]
        better = (found < distance[rows]) | ((found == distance[rows]) & (near < best[rows]))
        rows = rows[better]
        best[rows], distance[rows], place[rows] = near[better], found[better], 0
    return best, distance


def scaled(embeddings: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` integers; zeros follow those of shorter lists."""
    lengths = pc.list_value_length(embeddings).to_numpy(zero_copy_only=False)
    out = np.zeros((len(embeddings), width))
    out[np.arange(width) < lengths[:, None]] = embeddings.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * out).clip(-LARGEST, LARGEST).astype(np.int64)


def blocks(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
    """Pieces of the batches with their points ``[vector, part, position]`` and, by part, the nearest entries."""
    lists = [neighbour_lists(entries) for entries in books]
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            piece = batch.slice(start, BLOCK)
            points = scaled(piece.column("embedding"), books.shape[0] * books.shape[2])
            points = points.reshape(len(piece), books.shape[0], books.shape[2])
            yield piece, points, [nearest(points[:, part], books[part], lists[part]) for part in range(len(books))]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is not null and holds only finite numbers, as doubles."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & whole).withColumn("embedding", F.col("embedding").cast("array<double>"))


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts assigned to them; unused entries stay."""
    parts, size, length = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, length + 1), np.int64)  # the last position counts
        for _, points, found in blocks(batches, books):
            for part, (entry, _) in enumerate(found):
                np.add.at(sums[part, :, :length], entry, points[:, part])
                sums[part, :, length] += np.bincount(entry, minlength=size)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    rows = vectors.select("embedding").mapInArrow(totals, "place long, total long").groupBy("place").agg(
        F.sum("total").alias("total")).toPandas()
    sums = np.zeros(parts * size * (length + 1), np.int64)
    sums[rows["place"].to_numpy(np.int64)] = rows["total"].to_numpy(np.int64)
    sums = sums.reshape(parts, size, length + 1)
    count = sums[..., length:]
    return np.where(count > 0, sums[..., :length] // np.maximum(count, 1), books)


def learn_codebooks(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks of ``size`` entries for each of ``parts`` parts, or None if no row of ``vectors`` is usable.

    With fewer usable vectors than ``size``, there are as many entries as vectors.
    """
    known = usable(vectors).select("vec_id", "embedding")
    longest = known.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // parts)) * parts
    first = known.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(size).collect()
    start = scaled(pa.array([r.embedding for r in first], pa.list_(pa.float64())), width)
    books = start.reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = refined(known, books)
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vec_id, label, code, error`` of every usable row: one byte for each part, and its squared distances in all."""
    books = codebooks.entries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, found in blocks(batches, books):
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [piece.column("vec_id"), piece.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    rows = usable(vectors).select("vec_id", "label", "embedding")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def compress(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every usable row of ``vectors`` (``vec_id, embedding, label``).

    ``code`` is in hexadecimal, ``label_error`` adds up the errors of all rows with
    the same label (null is one label), and the digest tells which codebooks the
    codes belong to.  Rows whose vector is null or holds null or non-finite numbers
    are left out.  Shorter vectors count as if zeros followed, up to the longest.
    Repeated rows are kept, extra columns ignored; an empty table gives no rows.
    """
    codebooks = learn_codebooks(vectors)
    if codebooks is None:
        codebooks = Codebooks(np.zeros((4, 1, 1), np.int64))  # no vector is left to encode
    coded = cut_lineage(encode_vectors(vectors, codebooks))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"))
