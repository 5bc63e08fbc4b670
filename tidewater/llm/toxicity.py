"""Toxicity scores from subword embeddings: misspelt words share character n-grams, and so vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import Words, mix, text_slices

BUCKETS = 1 << 16
GRAMS = (3, 4, 5, 6)
WINDOW = 8
"""Words averaged at a time. A text is as toxic as its worst window, so a long text doesn't dilute an insult."""


def _grams(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams (over bytes, with both word ends marked), and the word of each.

    The words must stand in the order of the text.
    """
    sizes = words.end - words.start + 2
    at = np.concatenate(([0], np.cumsum(sizes)))
    text = np.full(at[-1], 60, dtype=np.uint64)  # every word stands between two marks
    word = np.repeat(np.arange(len(sizes)), sizes)
    inner = np.ones(at[-1], dtype=bool)
    inner[at[:-1]] = inner[at[1:] - 1] = False
    lower = data.astype(np.uint64)
    lower[(data >= 65) & (data <= 90)] += np.uint64(32)
    covered = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(covered, words.start, 1)
    np.add.at(covered, words.end, -1)
    text[inner] = lower[np.cumsum(covered[:-1]) > 0]
    text[at[1:] - 1] = 62
    codes, owners, rolling = [], [], np.zeros(len(text), dtype=np.uint64)
    for size in range(1, max(GRAMS) + 1):
        rolling = rolling[: len(text) - size + 1] * np.uint64(257) + text[size - 1 :]
        if size in GRAMS:
            whole = word[: len(rolling)] == word[size - 1 :]
            codes.append((mix(rolling[whole] + np.uint64(size)) % np.uint64(BUCKETS)).astype(np.int32))
            owners.append(word[: len(rolling)][whole])
    return np.concatenate(codes), np.concatenate(owners)


def _means(values: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(owners, values, size) / np.maximum(np.bincount(owners, minlength=size), 1)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, half a window apart, and each text's bounds among the windows."""
    counts = np.diff(bounds)
    many = np.maximum(-(-counts // (WINDOW // 2)) - 1, counts > 0)
    ends = np.concatenate(([0], np.cumsum(many)))
    return (np.arange(ends[-1]) - np.repeat(ends[:-1], many)) * (WINDOW // 2) + np.repeat(bounds[:-1], many), ends


@dataclass
class Model:
    """weight: what each n-gram bucket adds to the log-odds; slope and shift: calibration of a text's worst window."""

    weight: np.ndarray
    slope: float
    shift: float
    empty: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text of a slice is toxic."""
        words = Words(data, offsets)
        codes, owners = _grams(data, words)
        worst = _worst(_means(self.weight[codes], owners, len(words.start)), words.bounds)[0]
        odds = np.where(np.diff(words.bounds) > 0, worst * self.slope + self.shift, self.empty)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _worst(of_words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text its highest window mean, and that window; then every window's mean and its first word."""
    first, ends = _windows(bounds)
    last = np.minimum(first + WINDOW, np.repeat(bounds[1:], np.diff(ends)))
    sums = np.concatenate(([0.0], np.cumsum(of_words)))
    means = (sums[last] - sums[first]) / np.maximum(last - first, 1)
    order = np.lexsort((means, np.repeat(np.arange(len(bounds) - 1), np.diff(ends))))
    top = order[np.minimum(np.maximum(ends[1:] - 1, 0), max(len(order) - 1, 0))] if len(order) else np.zeros(len(bounds) - 1, int)
    return (means[top] if len(order) else np.zeros(len(top))), top, means, first


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several ranges in a row, and where each range begins among them."""
    begins = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - begins, sizes), begins


class _Sample:
    """Texts as word numbers, and the n-gram buckets of each distinct word, stored word by word."""

    def __init__(self, texts: list[str]):
        hashes, bounds, total = [], [np.zeros(1, int)], 0
        known, codes, sizes = np.zeros(0, np.uint64), [], []
        for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
            words = Words(data, offsets)
            fresh, first = np.unique(words.hash, return_index=True)
            some = words.only(np.sort(first[~np.isin(fresh, known)]))
            code, owner = _grams(data, some)
            codes.append(code[np.argsort(owner, kind="stable")])
            sizes.append(np.bincount(owner, minlength=len(some.start)))
            known = np.concatenate((known, some.hash))
            hashes.append(words.hash)
            bounds.append(words.bounds[1:] + total)
            total += len(words.hash)
        order = np.argsort(known)
        self.bounds = np.concatenate(bounds)
        self.word = order[np.searchsorted(known, np.concatenate(hashes), sorter=order)]
        self.code, self.size = np.concatenate(codes), np.concatenate(sizes)
        self.start = np.cumsum(self.size) - self.size

    def odds(self, weight: np.ndarray) -> tuple[np.ndarray, ...]:
        of_words = np.add.reduceat(weight[self.code], self.start) / self.size
        return _worst(of_words[self.word], self.bounds)


def train(
    texts: list[str], toxic: np.ndarray, share_toxic: float = 0.5, *, dimensions: int = 4, steps: int = 120, seed: int = 7
) -> Model:
    """Fit embeddings and softmax together by gradient descent, on four fifths of the texts.

    A toxic text teaches through its worst window; a clean one through its worst window and a
    different sample of its other windows at each step. The last fifth calibrates the scores, for a
    corpus of which `share_toxic` is toxic.
    """
    taught = np.arange(len(texts)) % 5 > 0
    if len(texts) < 5 or toxic[taught].min() == toxic[taught].max():
        odds = 4.0 if len(texts) and toxic.mean() > 0.5 else -4.0
        return Model(np.zeros(BUCKETS), 1.0, odds, odds)
    rng = np.random.default_rng(seed)
    sample, labels = _Sample([t for t, use in zip(texts, taught, strict=True) if use]), toxic[taught]
    first, ends = _windows(sample.bounds)
    text_of = np.repeat(np.arange(len(labels)), np.diff(ends))
    filled = np.diff(sample.bounds) > 0
    vectors, softmax, bias = rng.normal(0, 0.1, (BUCKETS, dimensions)), rng.normal(0, 0.5, (dimensions, 2)), np.zeros(2)
    sums = [np.zeros_like(x) for x in (vectors, softmax, bias)]
    speeds = [np.zeros_like(x) for x in (vectors, softmax, bias)]
    weight_of = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    some = min(1.0, 20_000 / max(len(first), 1))
    for step in range(1, steps + 1):
        if step % 5 == 1:
            top = sample.odds(vectors @ (softmax[:, 1] - softmax[:, 0]))[1][filled]
        chosen = (rng.random(len(first)) < some) & ((step <= steps // 3) | (labels[text_of] == 0))
        chosen[top] = True  # early on, every window carries its text's label; later only a toxic text's worst
        at = np.flatnonzero(chosen)
        text = text_of[at]
        held = first[at, None] + np.arange(WINDOW)
        inside = held < sample.bounds[text + 1][:, None]
        spread = inside / inside.sum(axis=1, keepdims=True)
        word, place = np.unique(sample.word[np.minimum(held, len(sample.word) - 1)], return_inverse=True)
        place = place.reshape(held.shape)
        grams, begins = _ranges(sample.start[word], sample.size[word])
        code, size = sample.code[grams], sample.size[word]
        means = np.add.reduceat(vectors[code], begins) / size[:, None]
        mean = (means[place] * spread[:, :, None]).sum(axis=1)
        logits = mean @ softmax + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(at)), labels[text]] -= 1
        error *= (weight_of[text] / np.bincount(text, minlength=len(labels))[text])[:, None]
        back, gradient = error @ softmax.T, np.empty_like(vectors)
        for d in range(dimensions):
            to_words = np.bincount(place.ravel(), (back[:, d, None] * spread).ravel(), len(word)) / size
            gradient[:, d] = np.bincount(code, np.repeat(to_words, size), BUCKETS)
        for k, (value, slope) in enumerate(((vectors, gradient), (softmax, mean.T @ error), (bias, error.sum(axis=0)))):
            sums[k] = 0.9 * sums[k] + 0.1 * slope
            speeds[k] = 0.99 * speeds[k] + 0.01 * slope**2
            value -= 0.05 * (sums[k] / (1 - 0.9**step)) / (np.sqrt(speeds[k] / (1 - 0.99**step)) + 1e-9)
    weight = vectors @ (softmax[:, 1] - softmax[:, 0])
    rest = _Sample([t for t, use in zip(texts, taught, strict=True) if not use])
    filled = np.diff(rest.bounds) > 0
    slope, shift = _calibrated(rest.odds(weight)[0][filled], toxic[~taught][filled], share_toxic)
    return Model(weight, slope, shift, np.log(share_toxic / (1 - share_toxic)) - 2)


def _calibrated(odds: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels, the toxic ones weighing `share` together."""
    weight = np.where(labels == 1, share / max(labels.sum(), 1), (1 - share) / max((1 - labels).sum(), 1))
    scale = odds.std() + 1e-9
    x, slope, shift = (odds - odds.mean()) / scale, 1.0, 0.0
    for _ in range(400):
        error = (1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30))) - labels) * weight
        slope -= 4 * ((error * x).sum() + 1e-3 * slope)
        shift -= 4 * error.sum()
    return slope / scale, shift - slope * odds.mean() / scale


def sample_labelled(docs: DataFrame, labels: DataFrame, counts: dict[int, int], per_class: int) -> DataFrame:
    """Texts of about `per_class` documents of either label, chosen by a hash of the id."""
    share = F.when(F.col("toxic") == 1, per_class / max(counts.get(1, 1), 1)).otherwise(per_class / max(counts.get(0, 1), 1))
    some = labels.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))
    return docs.join(F.broadcast(some), "id").select("id", "text", "toxic")  # twice per_class narrow rows


def fit(taught: DataFrame, share: float) -> Model:
    """Train on a sample (id, text, toxic) within one task; only the model comes to the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["id"], row["toxic"], row["text"] or "") for batch in batches for row in batch.to_pylist())
        model = train([text for *_, text in rows], np.array([toxic for _, toxic, _ in rows], dtype=np.int64), share)
        held = [[model.weight.tobytes()], [float(model.slope)], [float(model.shift)], [float(model.empty)]]
        yield pa.RecordBatch.from_pydict(dict(zip(("weight", "slope", "shift", "empty"), held, strict=True)))

    found = taught.repartition(1).mapInArrow(learn, "weight binary, slope double, shift double, empty double").collect()
    weight, *others = found[0]
    return Model(np.frombuffer(weight), *others)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, per_class: int = 1500, id_column: str = "doc_id", text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Documents with a score from 0 to 1, learned from labelled ones (`labels`: id and toxic, 0 or 1).

    The model sees whole texts and nothing else. It is fitted on a sample of about `per_class` documents
    of each label in one task, then applied in one pass without a shuffle. Rows with a null label don't
    teach. A null text counts as empty, and texts without words share one low score. All rows and
    columns stay; a column named like the score is replaced.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    known = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & F.col("id").isNotNull()
    )
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    taught = sample_labelled(rows, known, counts, per_class)
    share = min(max(counts.get(1, 0) / max(sum(counts.values()), 1), 0.01), 0.99)
    model = fit(taught, share)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(data, offsets) for _, _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(score_column, score(F.col(text_column).cast("string")))
