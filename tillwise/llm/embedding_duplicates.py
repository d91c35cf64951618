"""Near-duplicate embeddings by randomised-rotation binary codes.

A unit vector is turned by a seeded random rotation (padded with zeros to the
code's length first) and stored as its signs, with one correction factor: how
far the signs' direction agrees with the vector.  The code's inner product with
another vector, divided by the factor, is an unbiased estimate of their cosine,
and its error has a known spread.  A pair is recomputed in double precision only
if the upper bound of its estimate reaches the threshold.

Candidates share all bits of one band of signs from further rotations.  The
number of bits grows with the number of vectors, so that chance rarely joins two
of them, and the number of bands keeps a pair at the threshold from being missed
but once in ten thousand.  Equal vectors are collapsed first.  Large groups of
candidates are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.links import classes, local_classes, star_edges
from tillwise.session import cut_lineage

#: Least bits of a stored code (vectors of more dimensions get as many bits as dimensions).
CODE_BITS = 256
#: Standard errors that the bound of an estimate allows.
ERRORS = 5.0
#: Chance to miss a pair at the threshold.
MISSED = 1e-4
#: Vectors in a block.
BLOCK = 1024
SEED = 20240607


@lru_cache(maxsize=8)
def rotation(rows: int, columns: int, seed: int) -> np.ndarray:
    """``columns`` orthonormal directions in ``rows`` >= ``columns`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng([SEED, seed, columns]).standard_normal((rows, columns)))
    return q * np.sign(np.diag(r))


def band_plan(n: int, threshold: float) -> tuple[int, int]:
    """Bits of a band, and bands."""
    bits = ceil(log2(max(2, n))) + 9
    alike = (1 - acos(threshold) / pi) ** bits
    return bits, ceil(log(MISSED) / log(1 - alike))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs (as booleans) and correction factors of unit vectors."""
    size = max(CODE_BITS, vectors.shape[1])
    turned = vectors @ rotation(size, vectors.shape[1], 0).T
    return turned > 0, np.abs(turned).sum(1) / np.sqrt(size)


def band_keys(vectors: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """One integer for each vector and band."""
    dims = vectors.shape[1]
    turned = np.concatenate([vectors @ rotation(dims, dims, 1 + i) for i in range(ceil(bits * bands / dims))], axis=1)
    signs = (turned[:, :bits * bands] > 0).reshape(-1, bands, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def linked_pairs(a: np.ndarray, code: np.ndarray, factor: np.ndarray, b: np.ndarray, threshold: float,
                 same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places (in a, in b) of pairs with a cosine of at least ``threshold``; each pair once if a and b are the same."""
    size = code.shape[1]
    signs = np.where(code, 1.0, -1.0).astype(np.float32) / np.sqrt(size)
    estimate = signs @ (b @ rotation(size, b.shape[1], 0).T).T.astype(np.float32) / factor[:, None]
    spread = np.sqrt(np.maximum(1 - factor**2, 0)) / factor / np.sqrt(size - 1)
    maybe = estimate >= threshold - 1e-4 - ERRORS * spread[:, None]
    i, j = np.nonzero(np.triu(maybe, 1) if same else maybe)
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 100_000]], b[j[k:k + 100_000]])
                            for k in range(0, len(i), 100_000)] or [np.empty(0)])
    return i[exact >= threshold], j[exact >= threshold]


def unit(vectors: list) -> np.ndarray:
    out = np.array([np.asarray(v, np.float64) for v in vectors])
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of very small or large numbers stay in range
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]


def encode_items(items: DataFrame, bits: int, bands: int) -> DataFrame:
    """Add ``code``, ``factor`` and ``keys`` to ``item, n, embedding``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.array([len(v) for v in batch.column(2)])
            for d in np.unique(dims):
                rows = np.flatnonzero(dims == d)
                for at in range(0, len(rows), 2000):
                    part = batch.take(pa.array(rows[at:at + 2000]))
                    vectors = unit(part.column(2).to_pylist())
                    code, factor = encode(vectors)
                    keys = band_keys(vectors, bits, bands)
                    ends = np.arange(0, keys.size + 1, bands, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array([c.tobytes() for c in np.packbits(code, axis=1)], pa.binary()),
                         pa.array(factor), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1)))],
                        ["item", "n", "embedding", "code", "factor", "keys"])

    return items.mapInArrow(run, "item long, n long, embedding array<double>, code binary, factor double, keys array<long>")


def compare_groups(members: DataFrame, threshold: float) -> DataFrame:
    """``item, links, other``: links of each vector within each ``cell``, and the smallest vector it reaches there."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("item", ignore_index=True)
        low, high = cell["low"][0], cell["high"][0]
        parts = [np.flatnonzero(cell["block"] == low), np.flatnonzero(cell["block"] == high)]
        vectors = unit(cell["embedding"].tolist()) if len(cell) else np.empty((0, 1))
        size = max(CODE_BITS, vectors.shape[1])
        code = np.unpackbits(np.frombuffer(b"".join(cell["code"]), np.uint8).reshape(len(cell), -1), axis=1)[:, :size]
        a, b = parts
        i, j = linked_pairs(vectors[a], code[a].astype(bool), cell["factor"].to_numpy()[a], vectors[b], threshold, low == high)
        i, j, n = a[i], b[j], cell["n"].to_numpy()
        links = np.zeros(len(cell), np.int64)
        np.add.at(links, i, n[j])
        np.add.at(links, j, n[i])
        found = np.flatnonzero(links)
        ids = cell["item"].to_numpy()
        return pd.DataFrame({"item": ids[found], "links": links[found], "other": ids[local_classes(len(cell), i, j)[found]]})

    return members.groupBy("group", "dims", "low", "high").applyInPandas(run, "item long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Two rows link if their cosine is at least ``threshold``; ``n_links`` counts a
    row's links, ``component_id`` is the smallest ``vec_id`` reachable over links,
    itself included, and ``kept`` marks rows that are their own component.
    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing, as do vectors of different lengths.  Repeated rows link
    with each other.  Extra columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "usable", F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    equal = rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("n"))
    equal = cut_lineage(equal.where("item is not null").select("item", "n", "embedding"))
    bits, bands = band_plan(equal.count(), threshold)
    items = cut_lineage(encode_items(equal, bits, bands))
    banded = items.select("item", F.size("embedding").alias("dims"), F.posexplode("keys").alias("band", "key"))
    hubs = banded.groupBy("dims", "band", "key").agg(F.min("item").alias("hub"), F.max("item").alias("last")).where("hub < last")
    near = star_edges(banded.join(hubs, ["dims", "band", "key"]).where("item != hub").select("item", "hub"))
    groups = cut_lineage(classes(near).select(F.col("node").alias("item"), F.col("component").alias("group")))
    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_blocks"))
    every = F.explode(F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda b: F.struct(
        F.least("block", b).alias("low"), F.greatest("block", b).alias("high"))))
    members = (groups.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("item"), "n_blocks"))
               .withColumn("cell", every).select("group", "block", "cell.low", "cell.high", "item")
               .join(items.select("item", "n", "embedding", "code", "factor", F.size("embedding").alias("dims")), "item"))
    found = cut_lineage(compare_groups(members, threshold))
    kin = classes(found.select(F.col("item").alias("src"), F.col("other").alias("dst")))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    known = (equal.join(links, "item", "left").join(kin.withColumnRenamed("node", "item"), "item", "left")
             .select(F.col("embedding").alias("_embedding"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                     F.coalesce("component", "item").alias("component")))
    return (rows.join(known, F.col("usable") & (F.col("embedding") == F.col("_embedding")), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
