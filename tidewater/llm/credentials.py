"""Secrets in texts: exact patterns, and a small convolutional network for what no pattern names."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The kinds of findings in the order they are listed; the patterns' values must have a least length.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # longest runs, as runs of one class can't start in the middle
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

CONTEXT, SHOWN = 12, 40
"""Characters seen on either side of a candidate, and of the candidate itself (its two ends, if it is longer)."""
LENGTH = 2 * CONTEXT + SHOWN

_CLASS = np.full(128, 1)  # 0 pads, 1 is any other character
for _k, _chars in enumerate(
    ("\t\n\r ", "0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "=:", "\"'", "+/_-", ".,;!?"), 2
):
    _CLASS[[ord(c) for c in _chars]] = _k
CLASSES = int(_CLASS.max()) + 1


def known_findings(text: str) -> list[tuple[int, int, int]]:
    """Findings of the patterns as (start, kind number, end), sorted."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def window(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a candidate between its surroundings."""
    value = text[start:end]
    if len(value) > SHOWN:
        value = value[: SHOWN // 2] + value[-SHOWN // 2 :]
    seen = text[max(0, start - CONTEXT) : start].rjust(CONTEXT, "\0") + value.ljust(SHOWN, "\0") + text[end : end + CONTEXT].ljust(CONTEXT, "\0")
    codes = np.frombuffer(seen.encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where(codes == 0, 0, _CLASS[np.minimum(codes, 127)]).astype(np.int8)


@dataclass
class Network:
    """One convolution over character classes, the largest answer of each filter, and a logistic layer."""

    filters: np.ndarray  # (width, classes, filters)
    bias: np.ndarray
    output: np.ndarray
    shift: float
    threshold: float = 0.5
    slope: float = 1.0

    def answers(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest answer over a window, and where it was given."""
        width = len(self.filters)
        steps = windows.shape[1] - width + 1
        total = np.zeros((len(windows), steps, len(self.bias)), dtype=np.float32)
        for k in range(width):
            total += self.filters[k].astype(np.float32)[windows[:, k : k + steps]]
        at = total.argmax(axis=1)
        return np.maximum(np.take_along_axis(total, at[:, None], axis=1)[:, 0] + self.bias, 0), at

    def probability(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.answers(windows[k : k + 2000])[0] @ self.output + self.shift for k in range(0, len(windows), 2000)]
        odds = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(odds * self.slope, -30, 30)))


def train(windows: np.ndarray, labels: np.ndarray, *, recall: float = 0.98, least: float = 0.9, epochs: int = 12, seed: int = 5) -> Network | None:
    """Fit the network on labelled windows; None if fewer than 20 of either label are known.

    A quarter of the windows is kept apart. On it a slope calibrates the probabilities, and the
    threshold becomes the highest one that still finds `recall` of the secrets, but not below `least`,
    so that ordinary words stay.
    """
    if min(labels.sum(), (1 - labels).sum()) < 20:
        return None
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    apart, taught = order[: len(order) // 4], order[len(order) // 4 :]
    net = Network(rng.normal(0, 0.3, (5, CLASSES, 12)), np.zeros(12), rng.normal(0, 0.3, 12), 0.0)
    speed = [np.zeros_like(net.filters), np.zeros(12), np.zeros(12), np.zeros(1)]
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(taught), max(1, len(taught) // 256)):
            seen = windows[part]
            top, at = net.answers(seen)
            odds = np.clip(top @ net.output + net.shift, -30, 30)
            error = (1 / (1 + np.exp(-odds)) - labels[part]) * weight[part] / len(part)
            back = error[:, None] * net.output * (top > 0)
            slopes = [np.zeros_like(net.filters), back.sum(axis=0), top.T @ error, np.array([error.sum()])]
            for k in range(len(net.filters)):
                classes = np.take_along_axis(seen, at + k, axis=1)
                np.add.at(slopes[0][k], (classes, np.arange(12)), back)
            values = [net.filters, net.bias, net.output, np.array([net.shift])]
            for value, slope, held in zip(values, slopes, speed, strict=True):
                held += slope**2
                value -= 0.1 * slope / (np.sqrt(held) + 1e-8)
            net.shift = float(values[3][0])
    seen, truth = net.probability(windows[apart]), labels[apart]
    odds = np.log(np.maximum(seen, 1e-12) / np.maximum(1 - seen, 1e-12))
    slopes = np.geomspace(0.1, 3, 30)  # the likeliest slope on the texts kept apart
    likely = [np.logaddexp(0, np.where(truth == 1, -odds, odds) * s).mean() for s in slopes]
    net.slope = float(slopes[int(np.argmin(likely))])
    found = np.sort(net.probability(windows[apart])[truth == 1])
    net.threshold = max(least, float(found[int((1 - recall) * len(found))]) if len(found) else 1.0)
    return net


def _candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, end, label) of every candidate; those that a pattern finds are secrets."""
    for m in CANDIDATE.finditer(text):
        yield m.start(), m.end(), int(any(start < m.end() and m.start() < end for start, _, end in known))


def labelled_windows(docs: DataFrame, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates of about `documents` documents, chosen by a hash of the id, labelled by the patterns."""
    share = documents / max(docs.count(), 1)
    some = docs.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text in frame["text"].fillna(""):
                rows = [(window(text, start, end).tobytes(), label) for start, end, label in _candidates(text, known_findings(text))]
                yield pd.DataFrame(rows[:: 1 + len(rows) // 100], columns=["seen", "label"])

    found = some.mapInPandas(collect, "seen binary, label int").toPandas().sort_values(["seen", "label"])
    windows = np.frombuffer(b"".join(map(bytes, found["seen"])), dtype=np.int8).reshape(-1, LENGTH)
    return windows, found["label"].to_numpy(dtype=np.int64)


def find_secrets(docs: DataFrame, *, documents: int = 8000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in every whole text: the id and `found`, an array of (kind, start, end) in text order.

    Patterns find assignments of passwords and keys, access key ids and long hexadecimal numbers.
    Every other run of 16 or more key characters is judged by a network that learned, from about
    `documents` documents, to tell the patterns' findings from ordinary words by their characters and
    surroundings; it adds the kind `learned`. Positions count code points; ends are exclusive. A null or
    empty text has no findings. Each row is judged by itself, in one pass without a shuffle.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    network = train(*labelled_windows(rows, documents))
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, asked, windows = [], [], []
            for k, text in enumerate(batch[1]):
                text = text.as_py() or ""
                known = known_findings(text)
                found.append(known)
                for start, end, label in _candidates(text, known) if network else ():
                    if not label:
                        asked.append((k, start, end))
                        windows.append(window(text, start, end))
            if windows:
                sure = network.probability(np.stack(windows)) >= network.threshold
                for k in np.flatnonzero(sure):
                    doc, start, end = asked[k]
                    found[doc].append((start, 3, end))
            rows = [[{"kind": KINDS[kind], "start": s, "end": e} for s, kind, e in sorted(one)] for one in found]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(rows, found_type)], [id_column, "found"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{id_column}` {kind}, found array<struct<kind:string,start:bigint,end:bigint>>")
