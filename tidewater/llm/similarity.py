"""Documents whose sets of word n-grams overlap, joined by a threshold on their Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.repeats import saved
from tidewater.llm.words import Words, mix, text_slices

ORDERS = 2
"""The token orders: codes from 0 upwards, and codes from 2**31 upwards and round to 0."""

TILE = 2048
"""Sets that are compared with one another in one go; larger groups are cut into tiles."""


BROADCAST_ROWS = 1_000_000
"""Rows of four numbers that are sent to every executor at most."""


def listed(ids: DataFrame) -> DataFrame:
    """A list of single ids for a join, sent to every executor if it is short enough: the other side then stays in place."""
    ids = saved(ids)
    return F.broadcast(ids) if ids.count() <= 4 * BROADCAST_ROWS else ids


def without_copies(sets: DataFrame, firsts: DataFrame) -> DataFrame:
    """The sets of the given ids. The shorter list decides: these ids, or all others."""
    firsts = saved(firsts.distinct())
    others = saved(sets.select("id").distinct().join(firsts, "id", "left_anti"))
    if others.count() < firsts.count():
        return sets.join(listed(others), "id", "left_anti")
    return sets.join(listed(firsts), "id", "left_semi")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Each text's set of n-grams: id, n, a 128-bit digest of the set, and its sorted 32-bit codes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch[1]):
                runs, bounds = Words(data, offsets).runs(size)
                sets = [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                sizes, every = np.array([len(s) for s in sets]), np.concatenate(sets)
                ends = np.cumsum(sizes)
                sums = [np.append(np.zeros(1, np.uint64), np.cumsum(mix(every + np.uint64(k)))) for k in (1, 2)]
                digests = [(x[ends] - x[ends - sizes]).view(np.int64) for x in sums]
                codes = (every >> np.uint64(32)).astype(np.uint32).tobytes()
                codes = [codes[4 * a : 4 * b] for a, b in zip(ends - sizes, ends, strict=True)]
                columns = [pa.array(sizes, pa.int64()), *map(pa.array, digests), pa.array(codes, pa.binary())]
                yield pa.RecordBatch.from_arrays([batch[0][first:end], *columns], ["id", "n", "one", "two", "codes"])

    return docs.mapInArrow(read, "id bigint, n bigint, one bigint, two bigint, codes binary")


def _dealt(parts: int, codes: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packed rows of codes and values, one for each of so many equal ranges of codes."""
    order = np.argsort(codes, kind="stable")
    codes, values = codes[order], values[order]
    cuts = np.searchsorted(codes, (np.arange(1, parts, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts))
    cuts = [0, *cuts.tolist(), len(codes)]
    packed = [[x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for x in (codes, values)]
    yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *[pa.array(p, pa.binary()) for p in packed]], ["part", "codes", "vals"])


def _unpacked(column: pa.ChunkedArray, dtype: str | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def frequent_codes(sets: DataFrame, parts: int, limit: int, most: int = 8_000_000) -> tuple[np.ndarray, int]:
    """Codes in more than `limit` sets, counted over all sets; the limit doubles until at most `most` are left."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for codes in batch[0]:
                held.append(np.frombuffer(codes.as_buffer(), np.uint32))
                size += len(held[-1])
                if size > 4_000_000:
                    codes, counts = np.unique(np.concatenate(held), return_counts=True)
                    yield from _dealt(parts, codes, np.minimum(counts, 255).astype(np.uint8))
                    held, size = [], 0
        if held:
            codes, counts = np.unique(np.concatenate(held), return_counts=True)
            yield from _dealt(parts, codes, np.minimum(counts, 255).astype(np.uint8))

    def total(table: pa.Table) -> pa.Table:
        codes, place = np.unique(_unpacked(table["codes"], "u4"), return_inverse=True)
        counts = np.bincount(place, _unpacked(table["vals"], "u1"), len(codes)).astype(np.int64)
        return pa.table({"code": codes[counts > limit].view(np.int32), "n": counts[counts > limit]})

    counted = sets.select("codes").mapInArrow(count, "part int, codes binary, vals binary")
    counted = saved(counted.groupBy("part").applyInArrow(total, "code int, n bigint"))
    while counted.where(F.col("n") > limit).count() > most:
        limit *= 2
    found = counted.where(F.col("n") > limit).select("code").toPandas()["code"].to_numpy(np.int32)
    return np.sort(found.view(np.uint32)), limit


def held_in(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which codes stand in a sorted list."""
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes if len(known) else np.zeros(len(codes), bool)


def prefix(codes: np.ndarray, common: np.ndarray, share: float, order: int) -> np.ndarray:
    """The first codes of a set under an order: rare ones first, then those marked as common.

    Two sets that are similar enough share one of these under every order.
    """
    size = len(codes) - int(np.ceil(share * len(codes) - 1e-9)) + 1
    rare = codes[~common]
    if len(rare) > size:
        return rare[np.argpartition(rare + np.uint32(order << 31), size - 1)[:size]]
    rest = codes[common]
    return np.concatenate((rare, rest[np.argsort(rest + np.uint32(order << 31))][: size - len(rare)]))


#: What is known of a set beside one of its codes: its size, the order, and whether it lacks rare codes.
_MARK = np.dtype([("id", "i8"), ("mark", "u4")])


def candidates(sets: DataFrame, frequent: np.ndarray, parts: int, share: float) -> DataFrame:
    """Pairs of ids that connect all sets that must be compared.

    Such sets have sizes that allow the similarity, and share first codes under every order. Rare codes
    give pairs. Sets that consist nearly wholly of frequent codes are tied to the smallest id with the same
    first code and a size in reach instead, so a large group gives no more links than it has members.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            ids, codes = batch[0].to_numpy(), [np.frombuffer(c.as_buffer(), np.uint32) for c in batch[1]]
            common = np.split(held_in(np.concatenate(codes), frequent), np.cumsum([len(c) for c in codes])[:-1]) if codes else []
            for doc, mine, shared in zip(ids, codes, common, strict=True):
                for order in range(ORDERS):
                    first = prefix(mine, shared, share, order)
                    values = np.empty(len(first), dtype=_MARK)
                    lacking = len(mine) - int(np.count_nonzero(shared)) < len(first)
                    values["id"], values["mark"] = doc, len(mine) << 2 | order << 1 | lacking
                    held.append((first, values))
                    size += len(first)
            if size > 1_000_000:
                yield from _dealt(parts, *(np.concatenate(x) for x in zip(*held, strict=True)))
                held, size = [], 0
        if held:
            yield from _dealt(parts, *(np.concatenate(x) for x in zip(*held, strict=True)))

    def pair(table: pa.Table) -> pa.Table:
        codes, values = _unpacked(table["codes"], "u4"), _unpacked(table["vals"], _MARK)
        everywhere, found = (1 << ORDERS) - 1, []
        for order in range(ORDERS):
            mine = np.flatnonzero(values["mark"] >> 1 & 1 == order)
            mine = mine[np.lexsort((values["id"][mine], values["mark"][mine] >> 2, codes[mine]))]
            code, doc, size = codes[mine], values["id"][mine], values["mark"][mine] >> 2
            lacking, common = values["mark"][mine] & 1 == 1, held_in(code, frequent)
            if order == 0 and common.any():
                breaks = (code[1:] != code[:-1]) | (size[:-1] < share * size[1:] - 1e-9)
                begin = np.flatnonzero(np.append(True, breaks))
                hub = np.repeat(np.minimum.reduceat(doc, begin), np.diff(np.append(begin, len(doc))))
                found.append((doc[common], hub[common], np.full(common.sum(), everywhere)))
            for step in range(1, len(code)):
                same = np.flatnonzero((code[step:] == code[:-step]) & (size[:-step] >= share * size[step:] - 1e-9) & ~common[step:])
                if not len(same):
                    break
                both = lacking[same] & lacking[same + step]  # may share only frequent codes under another order
                found.append((doc[same], doc[same + step], np.where(both, everywhere, 1 << order)))
        a, b, orders = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
        keys, place = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0, return_inverse=True)
        seen = np.zeros(len(keys), np.int64)
        np.bitwise_or.at(seen, place.ravel(), orders)
        return pa.table({"a": keys[:, 0], "b": keys[:, 1], "orders": seen})

    dealt = sets.select("id", "codes").mapInArrow(deal, "part int, codes binary, vals binary")
    pairs = dealt.groupBy("part").applyInArrow(pair, "a bigint, b bigint, orders bigint").where("a != b")
    agreed = pairs.groupBy("a", "b").agg(F.bit_or("orders").alias("orders"))
    return agreed.where(F.col("orders") == (1 << ORDERS) - 1).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id it reaches: id, component.

    Every round ties the neighbours of each id to the smallest of them, until nothing changes.
    """
    links, before = saved(links.select("a", "b").distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        tied = both.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = saved(tied.where("a != b").distinct())


def similar_in_tile(ids: np.ndarray, sizes: np.ndarray, codes: list[np.ndarray], share: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between similar sets, thinned out: each id with the smallest id that it reaches in this tile."""
    owner = np.repeat(np.arange(len(ids)), [len(c) for c in codes])
    found, place, counts = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1  # codes of one set alone don't matter
    shared = counts[place] > 1
    place, owner = number[place[shared]], owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(ids), len(ids)), dtype=np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, 2048):
        a, b = np.searchsorted(place, (first, first + 2048))
        held = np.zeros((len(ids), 2048), dtype=np.float32)
        held[owner[a:b], place[a:b] - first] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = common >= share * union - 1e-6
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        least = np.where(linked, label[None, :], len(ids)).min(axis=1)
        if np.array_equal(least, label):
            return ids, ids[label]
        label = least


def similar_documents(
    docs: DataFrame, *, size: int = 5, share: float = 0.8, limit: int = 16, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of documents that links join; two link when their sets' intersection is `share` of the union or more.

    A set holds the distinct runs of `size` words, without case; a shorter text is one run. Equal sets
    are first reduced to their smallest id. The others are compared only if they share first tokens under
    several token orders, in which rare tokens come before those of more than `limit` sets; what remains
    to be compared is gathered by its connections and compared exactly, in tiles of bounded size.

    Returns id, n_shingles and component_id (the smallest id reachable, itself included), one row per
    document row. Texts that are null or have no words have no set and link with nothing. Rows without an
    id are their own group (null). Ids must be whole numbers; rows that share one count as one document.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    every = saved(shingle_sets(rows, size))
    narrow = every.select("id", "n", "one", "two")
    equal = narrow.where("n > 0 and id is not null").groupBy("n", "one", "two").agg(F.min("id").alias("first"))
    sets = every.where("n > 0 and id is not null").select("id", "n", "codes")
    sets = without_copies(sets, equal.select(F.col("first").alias("id")))
    frequent, _ = frequent_codes(sets, parts, limit)
    groups = components(candidates(sets, frequent, parts, share))
    groups = saved(groups.union(groups.select(F.col("component").alias("id"), "component").distinct()))
    counts = groups.groupBy("component").agg(F.ceil(F.count("*") / (TILE // 2)).alias("cuts"), F.count("*").alias("members"))
    mine = F.pmod(F.xxhash64("id"), F.col("cuts"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("cuts") - 1))
    tiles = groups.join(counts.where("members > 1"), "component").select("id", "component", mine.alias("mine"), other.alias("other"))
    tiles = saved(tiles.select("id", "component", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y")))
    if tiles.count() <= BROADCAST_ROWS:
        tiles = F.broadcast(tiles)
    else:  # both sides are shuffled, but no set that stands alone
        sets = sets.join(listed(groups.select("id").distinct()), "id", "left_semi")

    def compare(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(c, np.uint32) for c in table["codes"].to_pylist()]
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        ids, sizes = table["id"].to_numpy()[order], table["n"].to_numpy()[order]
        a, b = similar_in_tile(ids, sizes, [codes[k] for k in order], share)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    links = sets.join(tiles, "id").groupBy("component", "x", "y").applyInArrow(compare, "a bigint, b bigint")
    joined = components(links)
    result = every.select("id", "n", "one", "two").join(equal, ["n", "one", "two"], "left")
    result = result.join(joined.select(F.col("id").alias("first"), "component"), "first", "left")
    return result.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
