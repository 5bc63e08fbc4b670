"""Byte-level BPE as columns: texts become token ids, and ids become texts again.

Each word is a doubly linked list of symbols. A priority queue holds the merges its neighbours allow, best rank
first; an entry whose symbols have changed since is skipped. Words repeat, so each task keeps those it has merged.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are cut before merging; no merge crosses a cut.
WORDS = regex.compile(
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
KEPT_WORDS = 300_000
"""A task forgets its merged words when it holds so many."""
KEPT_LENGTH = 64
"""Longer words are merged anew each time; they seldom repeat."""


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs(dict):
    """One vocabulary. As a dictionary it maps words to their ids, as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        held = json.loads(Path(vocabulary).read_text(encoding="utf-8"))
        ids, byte_of = held["model"]["vocab"], byte_of_character()
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.first = [ids[c] for c in sorted(byte_of, key=byte_of.get)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in held["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.strings = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, number in ids.items():
            self.strings[number] = bytes(byte_of[c] for c in token)
        for token, number in self.special.items():
            self.strings[number] = token.encode()
        # the longest special token wins where several start
        names = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None

    def __missing__(self, word: str) -> bytes:
        merged = np.array(self.merge(word.encode()), dtype="<u4").tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = merged
        return merged

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: always the merge of lowest rank next, the leftmost of equal ones first."""
        ids = [self.first[b] for b in word]
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        found = self.merges.get
        queue = [(*m, k) for k, pair in enumerate(zip(ids, ids[1:])) if (m := found(pair))]
        heapq.heapify(queue)
        while queue:
            rank, merged, left = heapq.heappop(queue)
            right = after[left]
            if right < 0 or found((ids[left], ids[right])) != (rank, merged):
                continue  # a neighbour was merged since this entry was made
            ids[left], ids[right] = merged, -1
            after[left], after[right] = after[right], -1
            if after[left] >= 0:
                before[after[left]] = left
            for a in (before[left], left):
                if a >= 0 and after[a] >= 0 and (m := found((ids[a], ids[after[a]]))):
                    heapq.heappush(queue, (*m, a))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        if self.marks is None or not self.marks.search(text):
            return b"".join(map(self.__getitem__, WORDS.findall(text)))
        parts = self.marks.split(text)  # every second part is a special token
        parts[::2] = [b"".join(map(self.__getitem__, WORDS.findall(p))) for p in parts[::2]]
        parts[1::2] = [self.special[p].to_bytes(4, "little") for p in parts[1::2]]
        return b"".join(parts)

    def decode(self, tokens: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, np.frombuffer(tokens, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def pairs_of(vocabulary: str) -> BytePairs:
    """A vocabulary, read once in each Python process."""
    return BytePairs(vocabulary)


def encode(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column, as one binary value of little-endian unsigned 32-bit numbers.

    A null text counts as empty and has no ids. A special token's string inside a text becomes its id. Every row is
    encoded by itself, so repeated rows give equal ids. `vocabulary` is the path of a byte-level tokenizer JSON on
    every machine.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        own = pairs_of(vocabulary)
        return pa.array([own.encode(t.as_py() or "") for t in texts], pa.binary())

    # so marked, the ids are worked out once per row even if several columns use them
    return encoded.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def decode(tokens: Column | str, vocabulary: str) -> Column:
    """The texts of token ids as `encode` gives them; null has no ids and gives an empty text.

    The tokens' strings are joined before they are read as UTF-8, as a character may span tokens. Bytes that form no
    character become U+FFFD.
    """

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        own = pairs_of(vocabulary)
        return pa.array([own.decode(t.as_py() or b"") for t in ids], pa.string())

    return decoded(F.col(tokens) if isinstance(tokens, str) else tokens)
