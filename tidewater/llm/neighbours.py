"""Exact nearest neighbours by inner product: quantised block products first, double precision for what is left."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint, score double"


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack (tile, id, vector) rows into rows of one tile, one vector length, up to `size` ids and their matrix."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], tuple[list, list]] = {}

        def row(key: tuple[int, int]) -> pa.RecordBatch:
            ids, rows = (np.concatenate(parts) for parts in held.pop(key))
            values = zip([key[0], key[1], ids.tobytes(), rows.tobytes()], [pa.int64(), pa.int32(), pa.binary(), pa.binary()], strict=True)
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in values], ["tile", "width", "ids", "matrix"])

        for batch in batches:
            tiles, ids = np.asarray(batch[0]), np.asarray(batch[1])
            widths = np.asarray(pc.list_value_length(batch[2]))
            flat, ends = np.asarray(batch[2].flatten(), dtype=np.float64), np.cumsum(widths)
            for tile, width in sorted(set(zip(tiles.tolist(), widths.tolist(), strict=True))):
                of = np.flatnonzero((tiles == tile) & (widths == width))
                for k in range(0, len(of), size):
                    some = of[k : k + size]
                    ids_held, rows_held = held.setdefault((tile, width), ([], []))
                    ids_held.append(ids[some])
                    rows_held.append(flat[(ends[some] - width)[:, None] + np.arange(width)])
                    if sum(map(len, ids_held)) >= size:
                        yield row((tile, width))
        for key in list(held):
            yield row(key)

    return vectors.select("tile", "id", "vector").mapInArrow(gather, "tile bigint, width int, ids binary, matrix binary")


def _quantised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as whole numbers from -127 to 127, each row's scale, and each row's rounding error (its norm)."""
    scale = np.abs(matrix).max(axis=1) / 127
    codes = np.rint(matrix / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(matrix - codes * scale[:, None], axis=1)


def _tile(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int) -> Iterator[tuple]:
    """The k nearest rows of one candidate block for each query of one query block."""
    order = np.argsort(ids, kind="stable")
    ids, matrix = ids[order], matrix[order]
    # Of equal vectors only the k + 1 smallest ids can be among any query's k nearest.
    kind = np.unique(matrix, axis=0, return_inverse=True)[1].ravel()
    by_kind = np.argsort(kind, kind="stable")
    first = np.searchsorted(kind[by_kind], kind[by_kind])
    kept = np.sort(by_kind[np.arange(len(ids)) - first <= k])
    ids, matrix = ids[kept], matrix[kept]
    codes, scale, error = _quantised(matrix)
    q_codes, q_scale, q_error = _quantised(asked)
    norm, q_norm = np.linalg.norm(matrix, axis=1), np.linalg.norm(asked, axis=1)
    wide = codes.astype(np.float32).T  # products of whole numbers up to 127 are exact in single precision
    for at in range(0, len(queries), 256):
        part = slice(at, at + 256)
        about = (q_codes[part].astype(np.float32) @ wide) * (q_scale[part, None] * scale)
        slack = q_error[part, None] * norm + (q_norm[part, None] + q_error[part, None]) * error
        slack = slack * (1 + 1e-9) + 1e-12 * q_norm[part, None] * norm
        lowest = about - slack
        lowest[queries[part, None] == ids] = -np.inf
        if len(ids) > k:
            bar = np.partition(lowest, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            bar = np.full(len(lowest), -np.inf)
        near = (about + slack >= bar[:, None]) & (queries[part, None] != ids)
        found = []
        for row, query in enumerate(queries[part]):
            some = np.flatnonzero(near[row])
            exact = (matrix[some] * asked[at + row]).sum(axis=1)
            best = np.lexsort((ids[some], -exact))[:k]
            found.append((np.full(len(best), query), ids[some[best]], exact[best]))
        yield tuple(np.concatenate(column) for column in zip(*found, strict=True))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, *, id_column: str = "vec_id", vector_column: str = "embedding",
    query_block: int = 2048, block: int = 4096,
) -> DataFrame:
    """The k rows with the largest inner product for each query row: query_id, rank, vec_id, score.

    Rows are packed into blocks, and each query block meets each candidate block once. Products of
    8-bit codes, with a bound on their rounding error, rule out most pairs of a tile; the others are
    computed in double precision, so results are exact. Each tile returns k rows a query at most, and
    those are merged with a heap per query.

    A query is no neighbour of itself. Ties go to the smaller id, fewer than k candidates are all
    returned, and vectors meet only vectors of their own length. Vectors that are null, empty or zero,
    or hold a null or non-finite number, take no part; neither do null ids. Other columns are ignored.
    """
    number = F.col("vector")
    usable = (
        F.col("id").isNotNull()
        & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists(number, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where(usable)
    slices = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = 1 + rows.where("asks").count() // query_block
    salts = -(-slices // tiles)  # few query blocks are copied, so that every task has a tile to work on
    asked = _blocks(rows.where("asks").withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles))).repartition("tile"), query_block)
    asked = asked.select(
        "tile", "width", F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
    )
    held = _blocks(rows.withColumn("tile", F.lit(0).cast("bigint")), block).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(tiles - 1).cast("bigint"))).alias("tile"), "width", "ids", "matrix",
        F.pmod(F.hash("ids"), F.lit(salts)).alias("salt"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, *parts in zip(*batch.columns, strict=True):
                q_ids, q_matrix, ids, matrix = (np.frombuffer(x.as_buffer(), dtype) for x, dtype in zip(parts, ("i8", "f8") * 2, strict=True))
                shape = (-1, width.as_py())
                for found in _tile(q_ids, q_matrix.reshape(shape), ids, matrix.reshape(shape), k):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for query, found in groupby(rows, key=itemgetter(0)):
            best = heapq.nsmallest(k, ((-score, vec) for _, vec, score in found))
            columns = [[query] * len(best), range(1, len(best) + 1), [vec for _, vec in best], [-score for score, _ in best]]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "rank", "vec_id", "score"])

    pairs = held.join(asked, ["tile", "salt", "width"]).select("width", "q_ids", "q_matrix", "ids", "matrix")
    found = pairs.mapInArrow(compare, FOUND).repartition("query_id").sortWithinPartitions("query_id")
    return found.mapInArrow(merge, "query_id bigint, rank int, vec_id bigint, score double")
