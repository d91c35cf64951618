"""Near-duplicate documents by fast similarity sketching.

A document is the set of its five-word shingles.  Its sketch has a fixed number
of coordinates, filled in rounds: in round ``i`` every shingle is hashed into
one coordinate with a value between ``i`` and ``i + 1``, and each coordinate
keeps its smallest value.  Rounds end once all coordinates are filled; after as
many rounds as there are coordinates, round after round fills one more for
sure.  Large sets need one or two rounds, not one hash function per coordinate,
and the share of equal coordinates still estimates Jaccard similarity with
concentration bounds.

Documents that agree in a band of coordinates are candidates.  Bands are chosen
so that a pair at the least similarity is missed less than once in 100,000.
Candidates form groups; each group's full shingle sets are then compared, and
only confirmed pairs link.  Three things keep hot groups from costing all pairs:
copies are collapsed first, a large group is dealt in blocks that all meet one
common member, and blocks only meet each other if that left them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.links import classes, local_classes, star_edges
from tillwise.session import cut_lineage

#: Words of a shingle.
SHINGLE = 5
#: Bands, and the chance that a pair at the least similarity may have to share none.
BANDS, MISSED = 40, 1e-5
#: Shingles that a block of a group holds, about; bounds the memory of a task.
BLOCK_SHINGLES = 400_000
#: Words whose hashes a task remembers.
KEPT_WORDS = 200_000

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """word -> 64-bit hash, for the length of a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, known: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles, A-Z taken as a-z.

    A text of fewer words is one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()  # ASCII case and white space only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * GOLDEN + hashes[k:len(words) - size + 1 + k]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set; empty sets get zeros."""
    n = len(sets)
    filled = np.full(n * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    items = np.concatenate(sets) if n else np.empty(0, np.uint64)
    lows = np.uint64((1 << 48) - 1)
    for turn in range(2 * size):
        if not len(items):
            break
        h = mix(items + np.uint64((turn + 1) * int(GOLDEN) % 2**64))
        at = ((h >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(filled, owner * size + at, np.uint64(turn) << np.uint64(48) | (h * GOLDEN & lows))
        open_ = (filled.reshape(n, size) == np.iinfo(np.uint64).max).any(1)[owner]
        owner, items = owner[open_], items[open_]
    return filled.reshape(n, size)


def band_rows(percent: int) -> int:
    """Coordinates in a band, as many as ``MISSED`` allows: 8 at 85 percent (missed 3 times in a million), 6 at 80."""
    return max(1, int(log(1 - MISSED ** (1 / BANDS)) / log(percent / 100))) if percent < 100 else 8


def sketch_documents(docs: DataFrame, in_band: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, copy_key, bands`` for every row; equal sets have equal copy keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingles(t.as_py(), known) for t in part.column(1)]
                rows = sketches(sets, BANDS * in_band).reshape(-1, BANDS, in_band)
                keys = np.full(rows.shape[:2], 0, np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for k in range(in_band):
                    keys = mix(keys * GOLDEN + rows[:, :, k])
                ends = np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                    ["doc_id", "text_key", "n_shingles", "copy_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, copy_key binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the sets as packed 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([shingles(t.as_py(), known).tobytes() for t in part.column(1)], pa.binary())],
                    ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def confirmed_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) that connect what links of at least ``percent`` Jaccard similarity connect.

    Every set is compared with all sets that are not in its class yet, in one
    pass over their shingles.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    shared, items = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(shared), bool)
    label = np.arange(n)
    links: list[tuple[int, int]] = []
    for i in range(n - 1):
        if (label == label[0]).all():
            break
        own = items[starts[i]:starts[i + 1]]
        marked[own] = True
        apart = (label != label[i]) & (np.arange(n) > i)
        common = np.bincount(owner[starts[i + 1]:][marked[items[starts[i + 1]:]]], minlength=n)
        marked[own] = False
        found = np.flatnonzero(apart & (100 * common >= percent * (sizes[i] + sizes - common)))
        for j in found:
            if label[j] != label[i]:
                links.append((i, j))
                label[label == max(label[i], label[j])] = min(label[i], label[j])
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def link_groups(members: DataFrame, percent: int) -> DataFrame:
    """``src, dst`` for confirmed links within each ``cell`` of ``members`` (``cell, doc_id, shingles``)."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        ids = cell["doc_id"].to_numpy()
        if len(ids) < 2:
            return pd.DataFrame({"src": ids[:0], "dst": ids[:0]})
        a, b = confirmed_links([np.frombuffer(s, np.uint64) for s in cell["shingles"]], percent)
        return pd.DataFrame({"src": ids[a], "dst": ids[b]})

    return members.select("cell", "doc_id", "shingles").groupBy("cell").applyInPandas(run, "src long, dst long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key`` for every row of ``docs``.

    Documents link if their shingle sets have ``100 * common >= percent * all``;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included, and ``kept`` marks the documents that are their own component.
    Null and blank texts have no shingles and link with nothing.  Rows that
    repeat a ``doc_id`` each get a result row; extra columns are ignored.
    """
    seen = cut_lineage(sketch_documents(docs, band_rows(percent)))
    # Equal sets are one item from here on, the smallest id standing for them.
    copies = seen.where("n_shingles > 0").groupBy("copy_key").agg(
        F.min("doc_id").alias("item"), F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
    items = cut_lineage(copies.select("copy_key", "item", "first.n_shingles", "first.bands"))
    banded = items.select("item", F.posexplode("bands").alias("band", "key"))
    hubs = banded.groupBy("band", "key").agg(F.min("item").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = star_edges(banded.join(hubs, ["band", "key"]).where("item != hub").select("item", "hub"))
    groups = classes(near).join(items.select(F.col("item").alias("node"), "n_shingles"), "node")
    groups = cut_lineage(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "n_shingles"))
    blocks = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    placed = groups.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    # The smallest id of a group is in every block.
    everywhere = F.when(F.col("doc_id") == F.col("group"), F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        F.array("block"))
    placed = cut_lineage(placed.select("doc_id", "group", "n_blocks", "block", everywhere.alias("blocks")))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sets = cut_lineage(shingle_sets(texts.join(placed.select("doc_id"), "doc_id", "left_semi")).dropDuplicates(["doc_id"]))
    cell = lambda *parts: F.struct("group", *(p.alias(f"part{i}") for i, p in enumerate(parts)))
    links = cut_lineage(link_groups(
        placed.withColumn("part", F.explode("blocks")).withColumn("cell", cell(F.col("part"))).join(sets, "doc_id"), percent))
    found = classes(links)
    # Blocks that are still apart meet pairwise; a group in one block, or in one piece, is done.
    left = (placed.where("n_blocks > 1").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    split = left.groupBy("group").agg((F.min("component") != F.max("component")).alias("apart")).where("apart")
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1),
                        lambda b: F.struct(F.least("block", b).alias("low"), F.greatest("block", b).alias("high")))
    left = left.join(split, "group").withColumn("pair", F.explode(pairs)).where("pair.low < pair.high").withColumn(
        "cell", cell(F.col("pair.low"), F.col("pair.high")))
    if not split.isEmpty():
        found = classes(links.unionByName(link_groups(left.join(sets, "doc_id"), percent)))
    kin = items.select("copy_key", "item").join(found.withColumnRenamed("node", "item"), "item", "left").select(
        "copy_key", F.coalesce("component", "item").alias("component"))
    return (seen.select("doc_id", "n_shingles", "copy_key", "text_key").join(kin, "copy_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    (F.col("doc_id") == F.coalesce("component", "doc_id")).alias("kept"), "text_key"))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, and one of each set of equal rows.

    Rows without a ``doc_id`` stay, since no group can name them.
    """
    dropped = near_duplicates(docs, percent).where("not kept").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.withColumn("_text_key", F.xxhash64("text"))
    left = rows.join(dropped, (rows["doc_id"] == dropped["_id"]) & (rows["_text_key"] == dropped["_key"]), "left_anti")
    return left.distinct().drop("_text_key")
