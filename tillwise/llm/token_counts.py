"""Exact token counts at every prefix of a text.

For a byte string, BPE's encoding of each prefix is found by dynamic
programming: the encoding of ``w[:i]`` ends in exactly one token ``t``, the one
that BPE leaves standing next to the last token of ``w[:i - len(t)]``.  So the
count at ``i`` is the count at ``i - len(t)`` plus one.  Words share their
beginnings, so counts at prefixes are stored once for all pieces.
:class:`PrefixCounts` joins the pieces' counts to a table of the whole text and
answers

* how many tokens the text or any prefix of it has,
* how long the longest prefix within a token budget is,

without encoding anything again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillwise.llm.byte_bpe import Vocabulary, vocabulary

#: Tables kept per Python worker before the store starts afresh; bounds memory only.
KEPT_PARTS = 600_000
KEPT_PREFIXES = 800_000
KEPT_PAIRS = 1_000_000
#: Bytes of a piece, at most, whose prefixes are kept for other pieces.
SHARED = 64
TAIL = 4


class PieceTables(dict):
    """part of a text -> token count, from the counts at prefixes that pieces share."""

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab
        #: id -> (its two parts, rank of the merge) for every token that a merge makes.
        self.origin = {new: (parts, rank) for rank, (new, parts)
                       in enumerate(zip(vocab.merged, vocab.parts, strict=True))}
        usable = {*self.origin, *vocab.byte_ids}
        self.ids = {t: i for i, t in vocab.token_bytes.items() if i in usable}
        self.longest = max(map(len, self.ids))
        #: The last bytes of tokens -> size of the longest token that ends so.
        self.reach = {t[-TAIL:]: len(t) for t in sorted(self.ids, key=len) if len(t) >= TAIL}
        self.fits: dict[tuple[int, int], bool] = {}
        #: prefix -> (its token count, its last token)
        self.known: dict[bytes, tuple[int, int]] = {}

    def __missing__(self, part: str) -> int:
        if len(self) >= KEPT_PARTS:
            self.clear()
        if len(self.known) >= KEPT_PREFIXES:
            self.known.clear()
        words = [piece.encode() for piece in self.vocab.pieces(part)]
        count = self[part] = 1 if part in self.vocab.special else sum(
            self.at_end(w)[0] if len(w) <= SHARED else self.prefixes(w)[0][-1] for w in words)
        return count

    def at_end(self, word: bytes) -> tuple[int, int]:
        """Token count and last token of a short byte string, which is kept as a prefix of others."""
        found = self.known.get(word)
        if found is None:
            ids, fits = self.ids, self.fits
            for start in range(max(0, len(word) - self.reach.get(word[-TAIL:], TAIL - 1)), len(word)):
                token = ids.get(word[start:])
                if token is None:
                    continue
                count = 0
                if start:
                    count, last = self.at_end(word[:start])
                    pair = last, token
                    if not (fits[pair] if pair in fits else self.stay_apart(*pair)):
                        continue
                found = self.known[word] = count + 1, token
                break
        return found

    def prefixes(self, word: bytes) -> tuple[list[int], list[int]]:
        """Token count and last token of ``word[:0]``, ``word[:1]``, ... ``word``."""
        ids, fits, longest = self.ids, self.fits, self.longest
        last, counts = [-1], [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                token = ids.get(word[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start], token
                    if not (fits[pair] if pair in fits else self.stay_apart(*pair)):
                        continue
                last.append(token)
                counts.append(counts[start] + 1)
                break
        return counts, last

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE keeps both tokens when their bytes are neighbours.

        Merges are undone on both sides of the border, the latest first (of
        equal ones the right one, which BPE does last).  The tokens stay apart
        if at no time the pair at the border would have merged before the merge
        that was undone last.
        """
        ranks, origin, a, b = self.vocab.ranks, self.origin, left, right
        before, apart = len(ranks), True
        while True:
            if ranks.get((a, b), before) < before:
                apart = False
                break
            a_parts, a_rank = origin.get(a, (None, -1))
            b_parts, b_rank = origin.get(b, (None, -1))
            if a_rank < 0 and b_rank < 0:
                break
            if a_rank > b_rank:
                a, before = a_parts[1], a_rank
            else:
                b, before = b_parts[0], b_rank + 1
        if len(self.fits) >= KEPT_PAIRS:
            self.fits.clear()
        self.fits[left, right] = apart
        return apart

    def leading_bytes(self, part: str, tokens: int) -> int:
        """Bytes that the first ``tokens`` tokens of a part cover."""
        size = 0
        for piece in self.vocab.pieces(part):
            word = piece.encode()
            counts, last = self.prefixes(word)
            end = len(word)
            while counts[end] > tokens:
                end -= len(self.vocab.token_bytes[last[end]])
            size += end
            if end < len(word):
                break
            tokens -= counts[end]
        return size


class PrefixCounts:
    """Token counts at every prefix of one text."""

    def __init__(self, text: str, tables: PieceTables):
        self.tables, self.special, self.parts = tables, tables.vocab.special, []
        for i, section in enumerate(tables.vocab.sections(text)):
            self.parts += [section] if i % 2 else tables.vocab.words(section)
        #: Token counts at the ends of parts, from the empty prefix on.
        self.at_part = [0, *accumulate(map(tables.__getitem__, self.parts))]

    @property
    def total(self) -> int:
        return self.at_part[-1]

    def at(self, n_chars: int) -> int:
        """Tokens of the text's first ``n_chars`` characters."""
        k, start = 0, 0
        while k < len(self.parts) and start + len(self.parts[k]) <= n_chars:
            start += len(self.parts[k])
            k += 1
        rest = self.parts[k][:n_chars - start] if k < len(self.parts) else ""
        # A cut can change the parts next to it: white space splits by what follows it.
        if rest and self.parts[k] in self.special and k:
            k -= 1
            rest = self.parts[k] + rest
        while k and self.parts[k - 1][-1].isspace():
            k -= 1
            rest = self.parts[k] + rest
        return self.at_part[k] + (PrefixCounts(rest, self.tables).total if rest else 0)

    def leading_bytes(self, tokens: int) -> int:
        """UTF-8 bytes that the text's first ``tokens`` tokens cover."""
        k = bisect_right(self.at_part, tokens) - 1
        size = len("".join(self.parts[:k]).encode())
        if k < len(self.parts) and self.parts[k] not in self.special:
            size += self.tables.leading_bytes(self.parts[k], tokens - self.at_part[k])
        return size


@lru_cache(maxsize=2)
def piece_tables(tokenizer_json: str) -> PieceTables:
    """One store of tables per Python worker."""
    return PieceTables(vocabulary(tokenizer_json))


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, bytes_within_limit`` for every row of ``docs``.

    ``tokenizer_json`` is the text of the tokenizer's file.  ``n_tokens`` counts
    the whole text, ``over_limit`` tells whether that is more than ``limit``,
    and ``bytes_within_limit`` is where truncation to ``limit`` tokens cuts.

    Null texts count as empty: 0 bytes, 0 tokens.  Repeated rows each get their
    own result row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = piece_tables(shared.value)
        for batch in batches:
            sizes, totals, cuts = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                counts = PrefixCounts(text, tables)
                sizes.append(len(text.encode()))
                totals.append(counts.total)
                cuts.append(counts.leading_bytes(limit) if counts.total > limit else sizes[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()),
                 pa.array([n > limit for n in totals], pa.bool_()), pa.array(cuts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "bytes_within_limit"])

    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType()),
                           T.StructField("bytes_within_limit", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(count, schema)
