"""Pack tokenised documents into training sequences of a fixed width."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary expects texts to be cut before merging.
WORD_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"
)


def byte_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """An encoder for a byte-level BPE vocabulary stored as tokenizer JSON."""
    import tiktoken

    held = json.loads(Path(vocabulary).read_text(encoding="utf-8"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {x["content"]: x["id"] for x in held["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in held["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if any(mark in text for mark in special):
            return np.array(encoding.encode(text, allowed_special="all"), dtype="<u4")
        return np.array(encoding.encode_ordinary(text), dtype="<u4")

    return encode


class Packer:
    """Bounded-space packing of one partition: at most `room` windows are open at any time."""

    def __init__(self, width: int, room: int, first_id: int):
        self.width, self.room, self.next_id = width, room, first_id
        self.open: list[tuple[int, list]] = []  # (tokens held, pieces)
        self.done: list[tuple] = []

    def add(self, doc: int, ids: np.ndarray) -> None:
        """Place a document: full windows go out at once, the rest into the window it fits best."""
        start, total = 0, len(ids)
        while total - start >= self.width:
            self.emit([(doc, start, ids[start : start + self.width], total)])
            start += self.width
        while start < total:
            left = total - start
            fits = [k for k, (held, _) in enumerate(self.open) if held + left <= self.width]
            if fits:
                k = max(fits, key=lambda k: self.open[k][0])
            elif len(self.open) < self.room:
                self.open.append((0, []))
                k = len(self.open) - 1
            else:  # the fullest window is filled up with the first part of the document, and goes out
                k = max(range(len(self.open)), key=lambda k: self.open[k][0])
            held, pieces = self.open[k]
            part = ids[start : start + self.width - held]
            pieces.append((doc, start, part, total))
            start += len(part)
            self.open[k] = (held + len(part), pieces)
            if held + len(part) == self.width:
                self.emit(self.open.pop(k)[1])

    def close(self) -> None:
        """Merge what the open windows hold into full windows; at most one stays partly filled."""
        pieces, held = [], 0
        for _, rest in sorted(self.open, key=lambda window: -window[0]):
            for doc, start, ids, total in rest:
                while len(ids):
                    part = ids[: self.width - held]
                    pieces.append((doc, start, part, total))
                    start, ids, held = start + len(part), ids[len(part) :], held + len(part)
                    if held == self.width:
                        self.emit(pieces)
                        pieces, held = [], 0
        if pieces:
            self.emit(pieces)
        self.open = []

    def emit(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        """The pieces of finished windows since the last call."""
        kinds = [*[pa.int64()] * 6, pa.binary()]
        columns = list(zip(*self.done, strict=True)) or [[]] * 7
        self.done = []
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(
    docs: DataFrame, vocabulary: str, *, width: int = 1024, room: int = 32, end_id: int = 0, id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of documents laid into sequences of at most `width` tokens.

    Each partition keeps `room` windows open. A document goes where it leaves the smallest gap; when
    it fits nowhere, its first part completes the fullest window. What stays open at the end of a
    partition is merged, so a partition pads one sequence at most. Nothing is shuffled.

    A document's tokens are those of its text (a null text is empty) and `end_id`, so every document
    has at least one piece. A repeated row is packed again. Other columns are ignored. `tokens` holds
    a piece's ids as little-endian unsigned 32-bit numbers. `vocabulary` is the path of a byte-level
    tokenizer JSON on every machine.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(vocabulary)
        packer = Packer(width, room, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            held = 0
            for doc, text in zip(batch[0], batch[1], strict=True):
                ids = np.concatenate((encode(text.as_py() or ""), end))
                packer.add(doc.as_py(), ids)
                held += len(ids)
                if held > 1_000_000:
                    yield packer.take()
                    held = 0
            yield packer.take()
        packer.close()
        yield packer.take()

    rows = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    return rows.mapInArrow(pack, PIECES)
