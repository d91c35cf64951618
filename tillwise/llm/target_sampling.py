"""Choosing the documents that look most like a target collection.

Features are runs of one to three words, hashed into buckets.  A bucket's gain is
the logarithm of how much more often its features occur in the target than in the
corpus, and a document's weight is the sum of its features' gains.  Random noise of
the right (Gumbel) distribution turns the highest scores into a sample without
replacement, in which documents are as likely as their weights say.

A newline always separates words, so texts fall into lines whose features can be
counted alone.  Lines that many texts share are counted once: equal lines of the
whole corpus are brought together and their counts multiplied by how often they
occur.  Runs of words that reach over a line's end are added for each text.  Weights
are found the same way, with the distinct lines of some thousand texts at a time:
they need no shuffle, as hashing a line again costs less than sending it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import count_strictly_before
from tillwise.session import cut_lineage

BUCKETS = 10_000
#: Words in the longest feature.
LONGEST = 3
#: Least words of a document that may be drawn.
LEAST_WORDS = 20
#: Letters (ASCII ones in lower case), digits, all non-ASCII bytes and newlines stay, the rest becomes spaces.
KEPT_BYTES = bytes(b if b >= 0x80 or b == 0x0A or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def lines_of(text: str) -> list[bytes]:
    return text.encode().translate(KEPT_BYTES).split(b"\n")


def buckets_within(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three of the words; a longer run's checksum goes on from a shorter one's."""
    spaced = [b" " + w for w in words]
    sums = list(map(crc32, words))
    out = sums[:]
    for n in range(1, LONGEST):
        sums = list(map(crc32, spaced[n:], sums))
        out += sums
    return np.array(out, np.int64) % BUCKETS


def buckets_between(lines: Iterable[tuple[list[bytes], list[bytes]]]) -> np.ndarray:
    """The buckets of all runs that reach over a line's end, from the first and the last two words of each line."""
    out = []
    before: list[bytes] = []
    for first, last in lines:
        run = before + first
        for start in range(len(before)):
            value = crc32(run[start])
            for end in range(start + 1, min(start + LONGEST, len(run))):
                value = crc32(b" " + run[end], value)
                if end >= len(before):
                    out.append(value)
        before = (before + last)[1 - LONGEST:]
    return np.array(out, np.int64) % BUCKETS


def ends(words: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    return words[:LONGEST - 1], words[1 - LONGEST:]


def totals(rows: DataFrame, features) -> DataFrame:
    """``bucket, n`` of each task, where ``features(value, n)`` of two columns gives buckets that each count ``n`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, n in zip(batch.column(0), batch.column(1).to_pylist()):
                np.add.at(counts, features(lines_of(text.as_py())), n)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return rows.mapInArrow(run, "bucket long, n long")


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket."""
    texts = texts.where("text is not null").select("text", F.lit(1).alias("n"))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''").groupBy("line").count()
    within = totals(lines, lambda parts: buckets_within(parts[0].split()))
    between = totals(texts.where(F.col("text").contains("\n")),
                     lambda parts: buckets_between(ends(line.split()) for line in parts))
    found = within.unionByName(between).groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, smoothed by one feature a bucket."""
    s, t = (counts.tolist() for counts in (corpus, target))
    everything, wanted = float(sum(s) + BUCKETS), float(sum(t) + BUCKETS)
    return np.array([floor(1000 * log((b + 1) * everything / ((a + 1) * wanted))) for a, b in zip(s, t)], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, weight`` of every row; a null text has no words."""

    def weigh(text: str | None, known: dict) -> tuple[int, int]:
        n, weight, edges = 0, 0, []
        for line in lines_of(text or ""):
            if line not in known:
                words = line.split()
                known[line] = len(words), int(gains[buckets_within(words)].sum()), ends(words)
            n, weight = n + known[line][0], weight + known[line][1]
            edges.append(known[line][2])
        return n, weight + int(gains[buckets_between(edges)].sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict = {}
            found = [weigh(text.as_py(), known) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))],
                ["doc_id", "n_words", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``, of which ``percent`` % are drawn.

    ``rank`` is 1, 2, 3 ... from the highest score (ties go to the smaller
    ``doc_id``) and null for documents that aren't drawn.  Only documents of at
    least 20 words can be drawn, and only they count for the percentage.  Null and
    empty texts have no features and weigh 0.  Repeated rows share a rank, after
    which as many ranks are left out.  Extra columns are ignored; without a target
    text all features gain by being rare in the corpus.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    n_features = sum(F.greatest(F.col("n_words") - n, F.lit(0)) for n in range(LONGEST))
    scored = cut_lineage(document_weights(docs, gains).select(
        "doc_id", n_features.cast("long").alias("n_features"), "weight", score.cast("long").alias("score"),
        (F.col("n_words") >= LEAST_WORDS).alias("able")))
    place = F.when(F.col("able"), F.struct((-F.col("score")).alias("below"), "doc_id"))
    ranked = count_strictly_before(scored.select(place.alias("place")), "place").where(
        F.col("before") < F.floor(F.col("total") * percent / 100)).select(
            F.col("place").alias("drawn"), (F.col("before") + 1).cast("long").alias("rank"))
    return scored.join(ranked, place.eqNullSafe(F.col("drawn")), "left").select("doc_id", "n_features", "weight", "score", "rank")
