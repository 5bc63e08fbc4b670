"""Repeated passages across documents: runs of sentences, and runs of lines, of which the first copy stays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import Words, sequence_hashes, text_slices
from tidewater.plans.pipeline import checkpoint_root

_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?"]] = True


def saved(rows: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, for use in several places."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def with_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add `_key`, which tells texts apart: the id, or where rows with several texts may share one, a hash of both.

    Such hashes are 2**62 or more, so these rows' copies give way to those of others. Rows without an id have no key.
    """
    number = F.col(id_column).cast("bigint")
    shared = docs.where(number.isNotNull()).groupBy(number.alias("_shared")).count().where("count > 1").select("_shared")
    many = shared.count()  # reads ids alone, and spares the texts a join where all differ
    if not many:
        return docs.withColumn("_key", number)
    marked = docs.join(F.broadcast(shared) if many <= 1_000_000 else shared, number == F.col("_shared"), "left")
    own = F.xxhash64(number, F.col(text_column).cast("string")).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return marked.withColumn("_key", F.when(F.col("_shared").isNull(), number).otherwise(own)).drop("_shared")


def sentences(data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[Words, np.ndarray]:
    """The words of a slice of texts, and the first word of each sentence, closed by the number of words.

    A sentence ends with a word that ends in a full stop, exclamation or question mark, and at a line's end.
    One of `longest` words or more is cut before words with the smallest hash around, so that copies with
    other beginnings are cut alike; parts that are still so long are cut evenly from their start.
    """
    words = Words(data, offsets)
    if not len(words.start):
        return words, np.zeros(1, int)
    ends = _STOP[data[words.end - 1]]
    breaks = np.flatnonzero(data == 10)
    ends[:-1] |= np.searchsorted(breaks, words.end[:-1]) < np.searchsorted(breaks, words.start[1:])
    ends[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    begin = np.concatenate(([0], np.flatnonzero(ends) + 1))
    size = np.repeat(np.diff(begin), np.diff(begin))
    place = np.arange(len(ends)) - np.repeat(begin[:-1], np.diff(begin))
    smallest = size >= longest
    for k in range(1, longest // 4 + 1):  # words outside the sentence make no difference
        smallest[k:] &= (words.hash[k:] < words.hash[:-k]) | (place[k:] < k)
        smallest[:-k] &= (words.hash[:-k] <= words.hash[k:]) | (place[:-k] + k >= size[:-k])
    begin = np.union1d(begin, np.flatnonzero(smallest))
    size = np.repeat(np.diff(begin), np.diff(begin))
    place = np.arange(len(ends)) - np.repeat(begin[:-1], np.diff(begin))
    begin = np.union1d(begin, np.flatnonzero((size >= longest) & (place % max(longest // 2, 1) == 0)))
    return words, begin


def covering_runs(total: np.ndarray, bounds: np.ndarray, several: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest long enough run of units from each unit on, and the one up to each unit: text, first unit, end.

    A long enough run that two texts share is covered by those of these runs that lie within it, so both
    texts list the same ones, whatever stands around it. total: words before each unit; bounds: of the
    texts among the units.
    """
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    unit = np.arange(len(doc))
    end = np.maximum(unit + several, np.searchsorted(total, total[:-1] + least_words))
    start = np.minimum(unit + 1 - several, np.searchsorted(total, total[1:] - least_words, side="right") - 1)
    whole = end <= bounds[doc + 1]
    other = (start >= bounds[doc]) & (end[np.maximum(start, 0)] != unit + 1)
    return tuple(np.concatenate(c) for c in ((doc[whole], doc[other]), (unit[whole], start[other]), (end[whole], unit[other] + 1)))


def stands_above(doc: np.ndarray, a: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Whether the same run begins further up in the same text."""
    order, again = np.lexsort((a, runs, doc)), np.zeros(len(a), dtype=bool)
    again[order[1:]] = (runs[order[1:]] == runs[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
    return again


def later_copies(runs: DataFrame) -> DataFrame:
    """For each id the runs that aren't the first copy (the smallest id, and there the first place): id, cuts."""
    kept = runs.groupBy("run").agg(F.min("id").alias("kept"), F.count("*").alias("copies"))
    again = runs.join(kept.where("copies > 1"), "run").where("again or id != kept")
    return again.groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("cuts"))


def sentence_runs(docs: DataFrame, several: int, least_words: int) -> DataFrame:
    """The shortest long enough runs of sentences from and up to each sentence.

    Returns id, words a to b, the run's hash, and whether the run stands further up in the same text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch[0])
            for first, _, data, offsets in text_slices(batch[1]):
                words, begin = sentences(data, offsets, least_words)
                doc, a, b = covering_runs(begin, np.searchsorted(begin[:-1], words.bounds), several, least_words)
                a, b, base = begin[a], begin[b], words.bounds[doc]
                runs = words.spans(a, b)
                columns = (ids[first + doc], (a - base).astype("i4"), (b - base).astype("i4"), runs.view("i8"), stands_above(doc, a, runs))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "a", "b", "run", "again"])

    return docs.where(F.col("id").isNotNull()).mapInArrow(read, "id bigint, a int, b int, run bigint, again boolean")


def remove_repeated_sentences(
    docs: DataFrame, *, several: int = 2, least_words: int = 15, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Texts without the sentences that any non-first copy of a run of sentences covers.

    The shortest runs of at least `several` sentences and `least_words` words from and up to every sentence
    are hashed (case and white space make no difference). Of each run, the copy with the smallest id, and
    there the first, stays; sentences in other copies go, with the white space behind them. A sentence of
    `least_words` or more counts as several: it is cut into parts, which can go by themselves.

    Returns id, text, and `removed` (the number of words taken out) for every row. Null texts become
    empty. Rows without an id stay whole. Of rows that share an id, those with equal texts count as one
    document and the others as documents of their own. Other columns are ignored. Ids must be whole numbers.
    """
    narrow = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = with_keys(narrow, "id", "text")
    cuts = later_copies(sentence_runs(rows.select(F.col("_key").alias("id"), "text"), several, least_words))
    joined = rows.join(cuts.withColumnRenamed("id", "_key"), "_key", "left").select("id", "text", F.col("cuts.a").alias("a"), F.col("cuts.b").alias("b"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, a, b in zip(*batch.columns[1:], strict=True):
                text = text.as_py()
                gone = 0
                if a.is_valid:
                    data = text.encode()
                    starts = Words(np.frombuffer(data, np.uint8), np.array([0, len(data)])).start
                    marks = np.zeros(len(starts) + 1, int)
                    np.add.at(marks, a.values.to_numpy(), 1)
                    np.add.at(marks, b.values.to_numpy(), -1)
                    out = np.cumsum(marks[:-1]) > 0
                    edges = np.flatnonzero(np.diff(out, prepend=False, append=False))
                    at = np.append(starts, len(data))[edges]
                    left = zip([0, *at[1::2]], [*at[::2], len(data)], strict=True)
                    text, gone = b"".join(data[x:y] for x, y in left).decode(), int(out.sum())
                texts.append(text)
                removed.append(gone)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(texts, pa.string()), pa.array(removed, pa.int64())], [id_column, "text", "removed"])

    return joined.mapInArrow(cut, f"`{id_column}` bigint, text string, removed bigint")


def remove_repeated_lines(
    docs: DataFrame, *, least_words: int = 12, id_column: str = "doc_id", text_column: str = "text", removed_column: str = "removed"
) -> DataFrame:
    """Documents without later copies of runs of lines that hold `least_words` words or more together.

    Lines are compared without the white space around them. The shortest long enough runs from and up to
    every line are hashed; of each, the copy with the smallest id, and there the first, stays, and the lines
    of all others go. So a line goes if any long enough run around it has an earlier copy, and of every line
    at least one copy stays.

    All columns stay, and `removed_column` (lines taken out) is added or replaced. Null texts stay null, and rows
    without an id stay whole. Of rows that share an id, those with equal texts count as one document and the others
    as documents of their own. Ids must be whole numbers.
    """
    text = F.col(text_column).cast("string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch[0])
            for first, end, _, _ in text_slices(batch[1]):
                texts = [text.as_py().split("\n") for text in batch[1][first:end]]
                lines = [line.strip() for text in texts for line in text]
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
                total = np.cumsum([0, *(len(line.split()) for line in lines)])
                bounds = np.cumsum([0, *map(len, texts)])
                doc, a, b = covering_runs(total, bounds, 1, least_words)
                runs = sequence_hashes(hashes, a, b)
                columns = (ids[first + doc], (a - bounds[doc]).astype("i4"), (b - bounds[doc]).astype("i4"), runs.view("i8"), stands_above(doc, a, runs))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "a", "b", "run", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = []
            for a, b in zip(*batch.columns[1:], strict=True):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                marks = np.bincount(a, minlength=b.max() + 1) - np.bincount(b, minlength=b.max() + 1)
                gone.append(np.flatnonzero(np.cumsum(marks)).astype("i4"))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(gone, pa.list_(pa.int32()))], ["_cut_id", "_cut"])

    keyed = with_keys(docs, id_column, text_column)
    rows = keyed.select(F.col("_key").alias("id"), text.alias("text")).dropna()
    cuts = later_copies(rows.mapInArrow(read, "id bigint, a int, b int, run bigint, again boolean"))
    gone = cuts.select("id", "cuts.a", "cuts.b").mapInArrow(merge, "_cut_id bigint, _cut array<int>")
    joined = keyed.join(gone, F.col("_key") == F.col("_cut_id"), "left")
    changed = {text_column: without(text, F.col("_cut")), removed_column: F.coalesce(F.size("_cut"), F.lit(0))}
    return joined.withColumns(changed).drop("_cut_id", "_cut", "_key")


def without(text: Column, lines: Column) -> Column:
    """A text without the lines of these numbers."""
    left = F.filter(F.split(text, "\n"), lambda _, k: ~F.array_contains(lines, k))
    return F.when(F.size(lines) > 0, F.array_join(left, "\n")).otherwise(text)
