"""Align the tokens that two tokenizers cut from the same texts, and count which tokens meet across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.bpe import pairs_of
from tidewater.llm.packing import WORD_PATTERN
from tidewater.llm.words import text_slices

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
SLICE_BYTES, BLOCK_SLICES = 250_000, 16
"""Texts are aligned in slices of about this size; so many slices of a task form a block."""

ALIGNED = f"doc_id bigint, block bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, groups string, links binary, times binary"


class TwoCuts:
    """A byte-level vocabulary (the first cut) and a sentencepiece model (the second), with their tokens' bytes."""

    def __init__(self, vocabulary: str, pieces: str):
        import sentencepiece
        import tiktoken

        held = pairs_of(vocabulary)
        special = set(held.special.values())
        ranks = {token: i for i, token in enumerate(held.strings) if token and i not in special}
        self.first = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        shown = self.second.id_to_piece(list(range(self.second.get_piece_size())))
        self.bytes_b = [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(shown)
        ]
        self.width_a = np.array([len(t) for t in held.strings])
        self.width_b = np.array([len(t) for t in self.bytes_b])
        self.many = max(len(self.width_a), len(self.width_b))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.many)]

    def cut(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both cuts' ids for a blank and the text; none where the text is empty or the pieces aren't its bytes."""
        b = self.second.encode(text) if text else []
        spaced = f" {text}"
        if not text or b"".join(map(self.bytes_b.__getitem__, b)) != spaced.encode():
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint32)
        return self.first.encode_to_numpy(spaced, disallowed_special=()), np.array(b, dtype=np.uint32)


@lru_cache(maxsize=2)
def cuts_of(vocabulary: str, pieces: str) -> TwoCuts:
    """A pair of tokenizers, read once in each Python process."""
    return TwoCuts(vocabulary, pieces)


def group_numbers(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Number the groups of tokens between offsets at which both cuts end; first those of cut A, then those of B.

    Both cuts cover the same bytes, and tokens are given by their end offsets. Each token points to the overlapping
    token of the other cut that reaches farthest right, or to itself if none reaches farther. All pointers then jump
    to their target's target until none moves, which leaves each at the last token of its group.
    """
    a, b = len(ends_a), len(ends_b)
    if not a:
        return np.zeros(0, dtype=np.int64)
    over_a = np.searchsorted(ends_b, ends_a)  # the other cut's token that holds the last byte
    over_b = np.searchsorted(ends_a, ends_b)
    target = np.concatenate((
        np.where(ends_b[over_a] > ends_a, a + over_a, np.arange(a)),
        over_b,  # where both end together, A's token is the group's last
    ))
    while not np.array_equal(farther := target[target], target):
        target = farther
    last = np.zeros(a + b, dtype=bool)
    last[target] = True
    return (np.cumsum(last) - 1)[target]


def align_slice(cuts: TwoCuts, texts: list[str | None]) -> list[np.ndarray | list]:
    """The columns of `align_texts` from n_a on, for some texts side by side."""
    both = [cuts.cut(t or "") for t in texts]
    sizes = np.array([(len(a), len(b)) for a, b in both]).reshape(-1, 2)
    ids_a, ids_b = (np.concatenate([pair[k] for pair in both]).astype(np.int64) for k in (0, 1))
    ends_a, ends_b = np.cumsum(cuts.width_a[ids_a]), np.cumsum(cuts.width_b[ids_b])
    a, b = len(ids_a), len(ids_b)
    text_a, text_b = (np.repeat(np.arange(len(texts)), sizes[:, k]) for k in (0, 1))

    group = group_numbers(ends_a, ends_b)
    of_a, of_b = group[:a], group[a:]
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (of_a, of_b))
    written = np.empty(a + b, dtype=np.int64)
    written[np.arange(a) + np.searchsorted(of_b, of_a)] = ids_a + last_a * cuts.many
    written[np.arange(b) + np.searchsorted(of_a, of_b, side="right")] = ids_b + last_b * 2 * cuts.many
    bounds = np.concatenate(([0], np.cumsum(sizes.sum(axis=1)))).tolist()
    strings = [cuts.written[k] for k in written.tolist()]
    groups = ["".join(strings[s:e])[:-1] for s, e in zip(bounds, bounds[1:])]

    # each stretch between two ends is one overlap; only a group's last token of B ends where one of A does
    ends = np.sort(np.concatenate((ends_a, ends_b[~last_b])), kind="stable")
    at_a = np.searchsorted(ends_a, ends)
    pair = ids_a[at_a] * len(cuts.width_b) + ids_b[np.searchsorted(ends_b, ends)]
    text = text_a[at_a]
    pair = pair[np.lexsort((pair, text))].astype("<u8")
    new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1]))[: len(pair)])
    times = np.diff(new, append=len(pair)).astype("<u4")
    bounds = np.searchsorted(text[new], np.arange(len(texts) + 1)).tolist()
    links, times = ([x[s:e].tobytes() for s, e in zip(bounds, bounds[1:])] for x in (pair[new], times))
    n_links = np.bincount(text, minlength=len(texts))
    n_groups = np.bincount(text_b[last_b], minlength=len(texts))
    return [sizes[:, 0], sizes[:, 1], n_groups, n_links, groups, links, times]


def align_texts(
    docs: DataFrame, vocabulary: str, pieces: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers line up in each text, one row per row of `docs`.

    Cut A is that of the byte-level BPE vocabulary `vocabulary` over a blank and the text; cut B that of the
    sentencepiece model `pieces`, which adds the blank itself. Special tokens inside texts are plain text. Offsets at
    which both cuts end part the tokens into groups: `groups` lists them as `a1,a2|b1;a3|b2,b3`. Tokens that overlap
    are linked. For `count_links`, `links` holds a sorted 64-bit number for each different pair of linked ids, `times` a
    32-bit one for how often the text has it, and `block` tells which texts were aligned together.

    Null and empty texts, and those whose characters the pieces don't give back exactly, have no tokens. Repeated rows
    are aligned each. Other columns are ignored. Both paths must exist on every machine.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, done = cuts_of(vocabulary, pieces), 0
        kinds = [*[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary()]
        for batch in batches:
            for first, end, _, _ in text_slices(batch[1], SLICE_BYTES):
                found = align_slice(cuts, batch[1].slice(first, end - first).to_pylist())
                columns = [pa.array(c, k) for c, k in zip(found, kinds, strict=True)]
                block = (TaskContext.get().partitionId() << 32) + done // BLOCK_SLICES
                blocks = pa.array(np.full(end - first, block))
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(first, end - first), blocks, *columns],
                    ["doc_id", "block", *COUNTS, "groups", "links", "times"],
                )
                done += 1

    rows = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    return rows.mapInArrow(align, ALIGNED)


def pairs_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block its different pairs, each with the number of texts that hold it."""
    for batch in batches:
        blocks = np.asarray(batch.column("block"))
        for block in np.unique(blocks):
            held = batch.column("links").filter(pa.array(blocks == block)).to_pylist()
            pair, texts = np.unique(np.frombuffer(b"".join(held), dtype="<u8").astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pair), block)), pa.array(pair), pa.array(texts)], ["block", "pair", "texts"]
            )


def count_links(aligned: DataFrame, second_size: int) -> DataFrame:
    """Add to aligned texts how common their links are in all of them; `links`, `times` and `block` go.

    A pair's count is the number of rows that hold it. `count_sum` adds up the counts of a row's links, and `n_best`
    tells how many of its links have the highest count that their A token reaches with any B token. `second_size` is
    the number of ids of cut B.

    `aligned` is read twice, so write it down first. Blocks ask for the counts of their own pairs only: what is joined
    and sent back is one short row per block and different pair. Texts without links get zeros.
    """
    asked = aligned.select("block", "links").mapInArrow(pairs_in_blocks, "block bigint, pair bigint, texts bigint")
    per_token = Window.partitionBy(F.expr(f"pair div {second_size}"))  # at most second_size rows each
    counts = asked.groupBy("pair").agg(F.sum("texts").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(per_token))
    told = asked.select("block", "pair").join(counts, "pair")
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "times", "block")]

    def weigh(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("pair").to_numpy())
        pairs, count, best = (known.column(c).to_numpy()[order] for c in ("pair", "count", "best"))
        held = texts.column("links").to_pylist()
        row = np.repeat(np.arange(len(held)), [len(x) // 8 for x in held])
        at = np.searchsorted(pairs, np.frombuffer(b"".join(held), dtype="<u8").astype(np.int64))
        times = np.frombuffer(b"".join(texts.column("times").to_pylist()), dtype="<u4").astype(np.int64)
        n_best, sums = np.zeros((2, len(texts)), dtype=np.int64)
        np.add.at(n_best, row, times * best[at])
        np.add.at(sums, row, times * count[at])
        out = texts.select([f.name for f in kept])
        return out.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(sums))

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(weigh, f"{names}, n_best bigint, count_sum bigint")
