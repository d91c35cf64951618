"""Byte-level BPE vocabularies in the ``tokenizer.json`` layout.

A :class:`Vocabulary` knows the merge list, splits text into the pieces that
merges never cross, and converts ids back to bytes.  The file's text travels to
executors as a broadcast value (a vocabulary has a fixed size of a few MB) and
is parsed once per Python worker.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex

#: A symbol that is no token.
END = 2**31 - 1
# The piece pattern of byte-level BPE: contractions, words, numbers and symbol
# runs with one leading space, then runs of white space.
PIECE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: A space that more white space or the end follows.
LOOSE_SPACE = regex.compile(r" (?:\p{White_Space}|$)").search


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the rest take the code points
    from 256 upwards, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


class Vocabulary:
    """Merges, ids and special strings of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers are supported")
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        self.token_bytes: dict[int, bytes] = {i: bytes(alphabet[c] for c in t) for t, i in ids.items()}
        self.byte_ids = [0] * 256
        for i, t in self.token_bytes.items():
            if len(t) == 1:
                self.byte_ids[t[0]] = i
        #: (left id, right id) -> rank; merged[rank] is the id that the merge makes.
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        self.parts: list[tuple[int, int]] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left], ids[right]] = rank
            self.merged.append(ids[left + right])
            self.parts.append((ids[left], ids[right]))
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        #: All pairs in order, and a last one that no symbols make.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.array([*self.ranks.values()], np.int32)[order], np.int32(-1))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.token_bytes.update({i: t.encode() for t, i in self.special.items()})
        self._special = (regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
                         if self.special else None)
        self._pieces = regex.compile(PIECE_PATTERN).findall

    def pieces(self, text: str) -> list[str]:
        """The text cut where merges never cross."""
        # Most parts are a space and letters, which is one piece.
        return [text] if text[:1] == " " and text[1:].isalpha() else self._pieces(text)

    def words(self, section: str) -> list[str]:
        """The section in parts that are encoded alike wherever they stand.

        A piece always begins at a space before a visible character, so a
        section with no other spaces is cut there, which is far cheaper than
        matching the pattern; others come as pieces.
        """
        if LOOSE_SPACE(section):
            return self.pieces(section)
        first, *others = section.split(" ")
        return [first, *map(" ".__add__, others)] if first else [*map(" ".__add__, others)]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, -1 for pairs that never merge."""
        keys = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self._keys, keys)
        return np.where(self._keys[place] == keys, self._ranks[place], np.int32(-1))

    def sections(self, text: str) -> list[str]:
        """The text cut at special strings; odd places hold the special strings."""
        if self._special is None or not any(s in text for s in self.special):
            return [text]
        return self._special.split(text)


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    """The parsed file, kept for the life of a Python worker."""
    return Vocabulary(tokenizer_json)
