"""Language identification by string kernels.

Two texts are as similar as the share of character n-grams (one to three
characters, blended) that both hold, however often: a presence kernel.  From a
bounded sample of labelled texts, some serve as landmarks; similarity to them
gives every text a short feature vector (the Nystroem approximation), on which
one ridge regression for each language against the rest is fitted.  Since the
kernel is a product of presence vectors, landmarks and regressions fold into one
matrix, and texts are scored by a batched product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of an n-gram, at most, and the slots that n-grams are hashed to.
LONGEST, SLOTS = 3, 1 << 14
#: Labelled texts of each language that the model learns from, and landmarks among them.
PER_LANGUAGE, LANDMARKS = 500, 60
RIDGE = 1e-2
#: Characters looked at together; n-grams across the border are kept.
WINDOW = 1 << 20


def presence(text: str, out: np.ndarray) -> None:
    """Set the slots of the text's n-grams in ``out``."""
    for start in range(0, max(1, len(text)), WINDOW):
        part = text[start:start + WINDOW + LONGEST - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST, len(codes))):
            grams = grams[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)
            out[(grams * np.uint32(0x9E3779B1)) >> np.uint32(18)] = 1


def is_lettered(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class Model:
    """``weights`` maps presence vectors to one score for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, seen: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 for rows of presence."""
        seen = seen.astype(np.float32)
        raw = seen @ self.weights[:-1] / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1)) + self.weights[-1]
        return np.clip((raw + 1) / 2, 0, 1)


def fit(seen: np.ndarray, labels: list[str]) -> Model:
    """Kernel ridge regression, one language against the rest, through landmarks."""
    languages = sorted(set(labels))
    which = np.array([languages.index(x) for x in labels])
    unit = seen.astype(np.float64) / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))
    marks = unit[np.concatenate([np.flatnonzero(which == k)[:LANDMARKS] for k in range(len(languages))])]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-8 * values.max()
    to_features = vectors[:, good] / np.sqrt(values[good])
    features = np.column_stack([unit @ marks.T @ to_features, np.ones(len(unit))])
    # Each language has the same say, however many labelled texts it has.
    share = 1 / np.bincount(which)[which]
    wanted = np.where(which[:, None] == np.arange(len(languages)), 1.0, -1.0)
    penalty = RIDGE * np.eye(features.shape[1]) / len(marks)
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ (features * share[:, None]) + penalty, features.T @ (wanted * share[:, None]))
    return Model(languages, np.vstack([marks.T @ to_features @ solved[:-1], solved[-1:]]).astype(np.float32))


def learn(labelled: DataFrame) -> Model | None:
    """Fit a model on ``doc_id, text, lang``; null without any labelled text.

    At most ``PER_LANGUAGE`` texts of each language are used, picked by a hash
    of their id.  The driver only gets their presence vectors, packed to bits.
    """
    order = F.xxhash64("doc_id", F.lit("language"))
    rows = labelled.where("lang is not null and text is not null").select("text", "lang", order.alias("pick"))
    first = Window.partitionBy("lang").orderBy("pick")
    picks = (rows.select("lang", "pick").withColumn("place", F.row_number().over(first))
             .where(F.col("place") <= PER_LANGUAGE).select("lang", "pick").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for text in batch.column(0):
                seen = np.zeros(SLOTS, np.uint8)
                presence(text.as_py(), seen)
                bits.append(np.packbits(seen).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), *batch.columns[1:]], ["seen", "lang", "pick"])

    # The picks are a few hundred rows for each language, so they fit a broadcast.
    chosen = rows.join(F.broadcast(picks), ["lang", "pick"]).select("text", "lang", "pick")
    found = sorted(chosen.mapInArrow(run, "seen binary, lang string, pick long").collect(), key=lambda r: (r.lang, r.pick, r.seen))
    if not found:
        return None
    seen = np.unpackbits(np.frombuffer(b"".join(r.seen for r in found), np.uint8).reshape(len(found), -1), axis=1)
    return fit(seen, [r.lang for r in found])


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if there is no model.  Extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                seen = np.zeros((part.num_rows, SLOTS), np.uint8)
                known = np.zeros(part.num_rows, bool)
                for i, value in enumerate(part.column(1)):
                    text = value.as_py()
                    known[i] = model is not None and is_lettered(text)
                    if known[i]:
                        presence(text, seen[i])
                scores = model.scores(seen) if model else np.zeros((len(seen), 1))
                names = model.languages if model else ["und"]
                best = scores.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                     pa.array(np.where(known, scores[np.arange(len(best)), best], 0.0).astype(np.float64))],
                    ["doc_id", "lang_pred", "score"])

    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, on which the model is judged and never learns."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
