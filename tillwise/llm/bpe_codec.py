"""BPE encoding through an index of pair occurrences, and decoding.

The distinct pieces of many texts are encoded together.  They lie one after
another in a single array of symbols, and an index maps each mergeable pair to
all places where it occurs.  The ranks that are in use are applied in ascending
order: every place of the rank's pair is merged, and the places of the new
pairs that arise beside it join the index.  Because a merge only makes pairs of
later ranks, each piece sees its own merges in the right order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillwise.llm.byte_bpe import END, Vocabulary, vocabulary

#: Encoded parts kept per Python worker before the store starts afresh; bounds memory only.
KEPT_PARTS = 500_000
#: Bytes of new pieces that are merged together.
BLOCK_BYTES = 4_000_000


def merge_pieces(pieces: list[bytes], vocab: Vocabulary) -> list[bytes]:
    """The token ids of each piece (UTF-8), as little-endian 32-bit integers."""
    parts, merged, rank_of = vocab.parts, vocab.merged, vocab.pair_ranks
    # Pieces end in a byte that UTF-8 never has, and no pair holds its symbol.
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    symbols = np.array([*vocab.byte_ids[:255], END], np.int32)[data]
    following = np.arange(1, len(data) + 1, dtype=np.int32)
    previous = following - 2
    places: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def add(at: np.ndarray, ranks: np.ndarray) -> None:
        """Put places into the lists of their pairs; pairs that never merge have rank -1."""
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
            if rank in places:
                places[rank].append(at[start:end])
            else:
                places[rank] = [at[start:end]]
                heappush(active, rank)

    add(previous[1:], rank_of(symbols[:-1], symbols[1:]))
    while active:
        rank = heappop(active)
        (left, right), new = parts[rank], merged[rank]
        found = places.pop(rank)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        then = following[at]
        fits = (symbols[at] == left) & (symbols[then] == right)
        at = at[fits]
        if left == right:  # of overlapping pairs, the first, third, ... merge
            at = np.unique(at)
            in_turn = np.arange(len(at))
            first = np.concatenate([[True], at[1:] != following[at[:-1]]])[:len(at)]
            at = at[(in_turn - np.maximum.accumulate(np.where(first, in_turn, 0))) % 2 == 0]
        if not len(at):
            continue
        then = following[at]
        symbols[at], symbols[then] = new, -1
        after = following[at] = following[then]
        previous[after] = at
        before = previous[at]
        beside = np.concatenate([symbols[before], np.full(len(at), new, np.int32)])
        add(np.concatenate([before, at]), rank_of(beside, np.concatenate([beside[len(at):], symbols[after]])))
    left_over = symbols[symbols >= 0]
    ends = np.flatnonzero(left_over == END) * 4
    ids = left_over.astype("<u4").tobytes()
    return [ids[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())] if pieces else []


class Encoder(dict):
    """piece, or longer part of a text -> its ids as little-endian 32-bit integers."""

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab

    def learn(self, parts: Iterable[str]) -> None:
        """Encode the parts, their new pieces in blocks of bounded size."""
        cut = {part: self.vocab.pieces(part) for part in parts}
        block, size = [], 0
        for piece in {p for pieces in cut.values() for p in pieces if p not in self}:
            block.append(piece)
            size += len(piece)
            if size >= BLOCK_BYTES:
                self.merge(block)
                block, size = [], 0
        self.merge(block)
        for part, pieces in cut.items():
            if len(pieces) > 1:
                self[part] = b"".join(map(self.__getitem__, pieces))

    def merge(self, block: list[str]) -> None:
        self.update(zip(block, merge_pieces([p.encode() for p in block], self.vocab), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        vocab = self.vocab
        if len(self) >= KEPT_PARTS:
            self.clear()
        split = [[section if i % 2 else vocab.words(section) for i, section in enumerate(vocab.sections(text))]
                 for text in texts]
        self.learn({part for sections in split for part in chain.from_iterable(sections[::2]) if part not in self})
        for sections in split:
            yield b"".join(vocab.special[part].to_bytes(4, "little") if i % 2
                           else b"".join(map(self.__getitem__, part)) for i, part in enumerate(sections))


def decode(ids: Iterable[int], vocab: Vocabulary) -> str:
    """The text that the ids stand for; byte runs that are no UTF-8 become replacement characters."""
    return b"".join(map(vocab.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One store of encoded pieces per Python worker."""
    return Encoder(vocabulary(tokenizer_json))


def in_bounded_groups(texts: Iterable[str | None], most_chars: int = 4_000_000) -> Iterator[list[str]]:
    """The texts in order (null as empty), in lists of about so many characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= most_chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids`` (array<int>) for every row of ``docs``; null texts have no ids.

    Repeated rows each get their own result row, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            at = 0
            for texts in in_bounded_groups(v.as_py() for v in batch.column(1)):
                ids = [pa.array(memoryview(x).cast("i"), pa.int32()) if x else pa.array([], pa.int32())
                       for x in encode(texts)]
                ends = pa.array([0, *_running(map(len, ids))], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(ends, pa.concat_arrays(ids))],
                    ["doc_id", "ids"])
                at += len(texts)

    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _running(sizes: Iterable[int]) -> Iterator[int]:
    total = 0
    for n in sizes:
        total += n
        yield total


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for batch in batches:
            texts = [decode(x.as_py() or [], vocab) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    schema = T.StructType([encoded.select("doc_id").schema[0], T.StructField("text", T.StringType())])
    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: what encoding and then decoding gives.

    The ids are hashed as little-endian unsigned 32-bit integers, the decoded
    text as UTF-8, so that two tokenizer versions can be compared without
    storing either.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocab = encoder(shared.value).encode, vocabulary(shared.value)
        for batch in batches:
            sizes, of_ids, of_text = [], [], []
            for texts in in_bounded_groups(v.as_py() for v in batch.column(1)):
                for ids in encode(texts):
                    sizes.append(len(ids) // 4)
                    of_ids.append(hashlib.sha256(ids).hexdigest())
                    of_text.append(hashlib.sha256(decode(memoryview(ids).cast("I"), vocab).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_text, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
