"""Log-probabilities of texts under a backoff automaton whose n-grams are counted in the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.repeats import saved
from tidewater.llm.words import Words, mix, text_slices

END = np.uint64(0x5BD1E995)
"""Stands for the end of a text among the word hashes."""

BLOCK_BYTES = 8_000_000
"""Texts are taken in blocks of up to this size (or one longer text); a task holds one block and the counts of its n-grams."""

STRETCH = 64
"""Texts are walked in stretches of so many tokens, all of a block side by side."""


def coded(values: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def decoded(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def coded_steps(values: np.ndarray) -> bytes:
    """Sorted numbers as their distances, which are small and compress well."""
    return coded(np.diff(values, prepend=values.dtype.type(0)))


def decoded_steps(data: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(decoded(data, np.uint64), dtype=np.uint64)


def text_blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as a sorted vocabulary of word hashes and each token's number in it; every text is closed by the end token."""
    for batch in batches:
        for first, end, _, _ in text_slices(batch["text"], BLOCK_BYTES):
            part = batch.slice(first, end - first)
            words, sizes = [], []
            for _, _, data, offsets in text_slices(part["text"]):
                found = Words(data, offsets)
                words.append(np.insert(found.hash, found.bounds[1:], END))
                sizes.append(np.diff(found.bounds) + 1)
            vocabulary, at = np.unique(np.concatenate(words) >> np.uint64(64 - bits), return_inverse=True)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part[c]) for c in ("id", "teaches")]
            values = (coded(np.concatenate(sizes)), coded_steps(vocabulary), coded(at.astype(np.int64)))
            columns = [*lists, *(pa.array([v], pa.binary()) for v in values)]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "teaches", "sizes", "vocabulary", "words"])


class Grams:
    """The different n-grams of a block, by length.

    key: their sorted hashes; at: which of them ends at each token; end: a token at which each ends.
    An n-gram of k words ends only at tokens whose place in their text is k - 1 or more.
    """

    def __init__(self, block: dict, order: int, bits: int):
        self.size = decoded(block["sizes"], np.int64)
        self.word = decoded(block["words"], np.int64)
        self.place = np.arange(len(self.word)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        vocabulary = decoded_steps(block["vocabulary"])
        end = np.zeros(len(vocabulary), np.int64)
        end[self.word] = np.arange(len(self.word))
        self.key, self.at, self.end = [vocabulary], [self.word], [end]
        word = run = vocabulary[self.word]
        for k in range(1, order):
            run = np.concatenate((word[:1], mix(run[:-1] * np.uint64(0xD6E8FEB86659FD93) + word[1:])))
            held = np.flatnonzero(self.place >= k)
            key, first, at = np.unique(run[held] >> np.uint64(64 - bits), return_index=True, return_inverse=True)
            self.key.append(key)
            self.end.append(held[first])
            self.at.append(np.zeros(len(word), np.int64))
            self.at[k][held] = at


ASKED_SQL = "part bigint, block bigint, size int, keys binary, counts binary"
TOLD_SQL = "part bigint, block bigint, size int, counts binary, total bigint, words bigint"
"""Blocks ask about sorted keys. They are told one count for each, in the same order, so that no key travels back."""


def ask(block: dict, order: int, bits: int, parts: int) -> pa.RecordBatch:
    """How often the teaching texts of a block hold each of its n-grams (0: only others do), a row for each range of keys."""
    grams = Grams(block, order, bits)
    taught = np.repeat(np.array(block["teaches"].as_py()), grams.size)
    edges = np.array([(p << bits) // parts for p in range(1, parts)], np.uint64)
    rows = []
    for k, key in enumerate(grams.key):
        held = grams.place >= k
        counts = np.bincount(grams.at[k][held], taught[held], len(key)).astype(np.int64)
        cuts = np.searchsorted(key, edges)
        for part, (some, n) in enumerate(zip(np.split(key, cuts), np.split(counts, cuts), strict=True)):
            if len(some):
                rows.append((part, block["block"].as_py(), k + 1, coded_steps(some), coded(n)))
    types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["part", "block", "size", "keys", "counts"])


def add_counts(table: pa.Table) -> pa.Table:
    """Corpus counts of n-grams, for each block that asked; with words, one row also has their total and how many differ."""
    keys = [decoded_steps(k) for k in table["keys"]]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate([decoded(n, np.int64) for n in table["counts"]])).astype(np.int64)
    told = [coded(n) for n in np.split(counts[at], np.cumsum([len(k) for k in keys])[:-1])]
    sums = np.zeros((2, len(table)), np.int64)
    if table["size"][0].as_py() == 1:
        sums[:, 0] = counts.sum(), np.count_nonzero(counts)
    columns = [table["part"], table["block"], table["size"], pa.array(told, pa.binary()), *map(pa.array, sums)]
    return pa.table(columns, names=["part", "block", "size", "counts", "total", "words"])


class Automaton:
    """A backoff automaton of the n-grams of a block.

    A state is a known context of up to `order` - 1 words; state 0 is the one without words. An arc leads from a
    context over a known follower to the longest context that ends there, and carries the follower's log10
    probability; state 0 has one for every word of the block. Where a word has no arc, the failure arc leads to the
    context without its first word, and carries the share that the longer context leaves to unknown followers.
    """

    def __init__(self, grams: Grams, counts: list[np.ndarray], divisor: int, strength: float):
        self.vocabulary, self.order = len(grams.key[0]), len(counts)
        chance, listed, suffixes = (counts[0] + 1) / divisor, np.arange(self.vocabulary), np.zeros(np.count_nonzero(counts[0]), np.int64)
        arcs, targets, values = [listed], [], [np.log10(chance)]
        followers, fails, weights = [np.array([self.vocabulary])], [np.zeros(1, np.int64)], [np.zeros(1)]
        states, contexts = 1, np.flatnonzero(counts[0])
        for k in range(1, self.order):
            state = np.zeros(len(counts[k - 1]), np.int64)
            state[contexts] = states + np.arange(len(contexts))
            targets.append(state[listed])
            fails.append(suffixes)
            weights.append(np.log10(strength / (counts[k - 1][contexts] + strength)))
            context, suffix = grams.at[k - 1][grams.end[k] - 1], grams.at[k - 1][grams.end[k]]
            known = np.flatnonzero((counts[k] > 0) & (state[context] > 0) & (state[suffix] > 0))  # a confused hash may lack its parts
            end, context, suffix = grams.end[k][known], context[known], suffix[known]
            longer = np.zeros(len(counts[k]))
            before = counts[k - 1][context]
            longer[known] = (np.minimum(counts[k][known], before) + strength * chance[suffix]) / (before + strength)
            arcs.append(state[context] * self.vocabulary + grams.word[end])
            values.append(np.log10(longer[known]))
            followers.append(np.bincount(state[context] - states, minlength=len(contexts)))
            states, contexts, chance, listed, suffixes = states + len(contexts), known, longer, known, state[suffix]
        order = np.argsort(np.concatenate(arcs))
        self.arcs = np.append(np.concatenate(arcs)[order], -1)  # the last one is never asked for
        self.targets, self.values = np.concatenate((*targets, suffixes))[order], np.concatenate(values)[order]
        self.first = np.cumsum(np.concatenate(([0], *followers)))
        self.fails, self.weights = np.concatenate(fails), np.concatenate(weights)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read a word in each of many states: the next states, and the words' log10 probabilities."""
        state, after, score = state.copy(), np.zeros(len(state), np.int64), np.zeros(len(state))
        left = np.arange(len(state))
        while len(left):
            wanted, first = state[left] * self.vocabulary + word[left], self.first[state[left]]
            arc = np.where(state[left] > 0, first, word[left])
            several = np.flatnonzero((state[left] > 0) & (self.first[state[left] + 1] > first + 1))
            arc[several] = np.searchsorted(self.arcs[:-1], wanted[several])
            found = self.arcs[arc] == wanted
            score[left[found]] += self.values[arc[found]]
            after[left[found]] = self.targets[arc[found]]
            left = left[~found]
            score[left] += self.weights[state[left]]
            state[left] = self.fails[state[left]]
        return after, score

    def walk(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Each token's log10 probability. Texts are read from left to right, in stretches.

        A stretch starts a few words early, after which its state is that of a walk from the text's start.
        """
        begin = np.flatnonzero(place % STRETCH == 0)
        end = np.append(begin[1:], len(word))
        at = begin - np.minimum(place[begin], self.order - 1)
        state, scores = np.zeros(len(at), np.int64), np.zeros(len(word))
        while len(at):
            state, score = self.step(state, word[at])
            own = at >= begin
            scores[at[own]] = score[own]
            at = at + 1
            more = at < end
            at, begin, end, state = at[more], begin[more], end[more], state[more]
        return scores


def score_texts(
    docs: DataFrame, teaches: Column, *, order: int = 3, strength: float = 32.0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every whole text under unigram counts and under a backoff automaton, both learned from the rows that teach.

    Every n-gram of up to `order` words counts, in a corpus of any size. A word's probability after a context is its
    count there plus `strength` times its probability after one word less, over the context's count plus `strength`;
    so the probabilities after each context add up to one. The model is never in one place: n-grams are counted
    by ranges of their hashes, and each block of texts builds the automaton of its own n-grams. Hashes have
    16 bits more than the corpus' size in bytes, so that about one n-gram in 300,000 is taken for another, in any corpus.

    Returns per row: id, teaches, n_tokens (words and one end), n_known (tokens that teaching texts hold),
    train_tokens, base_score (log10, counts plus one) and score (log10, the automaton). Null texts
    count as empty. A row teaches unless the condition is false; repeated rows teach again.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(teaches, F.lit(True)).alias("teaches"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    bits, parts = min(64, max(40, size.bit_length() + 16)), 1 + size // BLOCK_BYTES
    coded_rows = rows.mapInArrow(lambda batches: text_blocks(batches, bits), f"ids array<{kind}>, teaches array<boolean>, sizes binary, vocabulary binary, words binary")
    blocks = saved(coded_rows.withColumn("block", F.monotonically_increasing_id()))

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                yield ask({c: batch[c][k] for c in batch.schema.names}, order, bits, parts)

    counts = saved(blocks.mapInArrow(ask_all, ASKED_SQL).groupBy("part", "size").applyInArrow(add_counts, TOLD_SQL))
    total, distinct = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    divisor = total + distinct + 1

    def score(block: pa.Table, table: pa.Table) -> pa.Table:
        row = {c: block[c][0] for c in block.column_names}
        grams = Grams(row, order, bits)
        table = table.sort_by("part")
        told = [[decoded(n, np.int64) for n in table.filter(pc.equal(table["size"], k + 1))["counts"]] for k in range(order)]
        told = [np.concatenate([np.zeros(0, np.int64), *n]) for n in told]
        count = told[0][grams.word]
        each = ((count > 0).astype(np.int64), np.log10((count + 1) / divisor), Automaton(grams, told, divisor, strength).walk(grams.word, grams.place))
        known, base, scores = (np.add.reduceat(x, np.cumsum(grams.size) - grams.size) for x in each)
        columns = [row["ids"].values, row["teaches"].values, *map(pa.array, (grams.size, known, np.full(len(known), total), base, scores))]
        return pa.table(columns, names=[id_column, "teaches", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.groupBy("block").cogroup(counts.select("part", "block", "size", "counts").groupBy("block")).applyInArrow(
        score, f"`{id_column}` {kind}, teaches boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
