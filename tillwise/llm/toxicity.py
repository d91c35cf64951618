"""Toxicity of texts, by logistic regression over hashed runs of words.

A text's features are its words, its pairs of neighbouring words and its pairs with
one word between them, each counted once and hashed to a fixed number of places.
FTRL-proximal training gives every feature its own learning rate and keeps most
weights at exactly zero, so what is left is a few hundred numbers that travel with
each task.  The features it chose are then trained again without the penalty that
chose them, as that also shrinks their weights.

Texts are hashed where they lie.  Only the features of a bounded sample of labelled
texts come together in one task, which trains the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

#: Places that features are hashed to.
PLACES = 2**20
#: Labelled documents, at most, that a model is learned from, picked by a hash of their ids.
LABELLED = 20_000
#: ASCII letters in lower case, digits and all non-ASCII bytes stay, the rest becomes spaces.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


@dataclass(frozen=True)
class Model:
    """The places of the features in use, ascending, their weights, and the weight of every text."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def features(text: str | None) -> np.ndarray:
    """The hashed features of a text, repeated as often as they occur."""
    words = (text or "").lower().encode().translate(WORD_BYTES).split()
    singles = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], singles)
    apart = map(crc32, [b" * " + w for w in words[2:]], singles)
    return np.array([*singles, *pairs, *apart], np.int64) % PLACES


def train(texts: list[np.ndarray], labels: np.ndarray, places: int, rounds: int, rate: float = 1.0,
          l1: float = 0.0, l2: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights of ``places`` features, and the bias, after ``rounds`` passes of FTRL-proximal over ``texts``."""
    z, n = np.zeros(places), np.zeros(places)
    bias = bias_n = 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(rounds):
        for found, label in zip(texts, labels):
            old_z, old_n = z[found], n[found]
            w = weights(old_z, old_n)
            slope = probability(w.sum() + bias) - label
            new_n = old_n + slope**2
            z[found] = old_z + slope - (np.sqrt(new_n) - np.sqrt(old_n)) / rate * w
            n[found] = new_n
            bias_n += slope**2
            bias -= rate * slope / (1 + np.sqrt(bias_n))
    return weights(z, n), float(bias)


def probability(logit: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def fit(texts: list[np.ndarray], labels: np.ndarray) -> Model:
    """Choose features under a penalty on the size of weights, then train those alone without it."""
    weights, _ = train(texts, labels, PLACES, rounds=2, l1=6.0)
    chosen = np.flatnonzero(weights)
    place = np.full(PLACES, -1)
    place[chosen] = np.arange(len(chosen))
    left = [found[found >= 0] for found in (place[text] for text in texts)]
    weights, bias = train(left, labels, len(chosen), rounds=6)
    return Model(chosen, weights, bias)


def picked_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic`` of at most ``LABELLED`` documents; other values than 0 and 1 are no labels."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    # A share that holds somewhat more than enough, so that few rows are sorted however many labels there are.
    share = 1_000_000 * 1.2 * LABELLED / max(1, known.count())
    return known.where(chance <= share).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """A model of ``labels`` (``doc_id, toxic``) from the texts of ``docs``, or None if no text has a label."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))],
                                             ["doc_id", "toxic", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if len(table):
            texts = [f.values.to_numpy() for f in table["features"]]
            model = fit(texts, table["toxic"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.places]), pa.array([model.weights]), pa.array([model.bias])],
                                             ["places", "weights", "bias"])

    known = cut_lineage(picked_labels(labels.select("doc_id", F.col("toxic").cast("long").alias("toxic"))))
    kind = known.schema["doc_id"].dataType.simpleString()
    examples = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").mapInArrow(
        hashed, f"doc_id {kind}, toxic long, features array<long>")
    row = (examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "features")
           .mapInArrow(fitted, "places array<long>, weights array<double>, bias double").first())
    return row and Model(np.array(row.places, np.int64), np.array(row.weights), row.bias)


def score_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; ``score`` is the probability that its text is toxic.

    ``predicted`` is 1 from a score of 0.5 on.  Null and empty texts are scored like
    a text without any known feature.  Without a model all scores are 0.  Repeated
    rows get the same score; extra columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(PLACES)
        weights[model.places] = model.weights
        for batch in batches:
            logits = np.full(len(batch), model.bias)
            for row, text in enumerate(batch.column("text")):
                found = features(text.as_py())
                logits[row] += weights[np.unique(found[weights[found] != 0])].sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probability(logits))], ["doc_id", "score"])

    if model is None:
        scored = docs.select("doc_id", F.lit(0.0).alias("score"))
    else:
        kind = docs.schema["doc_id"].dataType.simpleString()
        scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for judging models and never learned from: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
