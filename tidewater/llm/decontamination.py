"""Benchmark passages in training documents, found with spaced seeds so that changed words don't hide them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word positions that count in a window; the others may differ. Each mask misses other positions.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 8), (0, 1, 2, 5, 7, 8), (0, 1, 2, 4, 5, 6))
SPAN = 9
SEEDS_AT_ONCE = 2_000_000
"""Benchmark seeds that are broadcast together (tens of megabytes); a larger benchmark takes several passes."""


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, without case and punctuation."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.transform(F.filter(F.split(plain, " "), lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, name: str) -> DataFrame:
    """A row for each window and mask: `name`, the window's first word `at`, the mask's number and the hash.

    `words` holds word hashes. It stays in the generated loop: no row with it is written.
    """
    starts = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    windows = rows.select("words", name, F.explode(starts).alias("at"))
    hashes = [F.xxhash64(F.lit(k), *[F.get("words", F.col("at") + o) for o in mask]) for k, mask in enumerate(MASKS)]
    return windows.select(name, "at", F.posexplode(F.array(*hashes)).alias("mask", "seed"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, *, enough: int = 12, share: float = 0.6, id_column: str = "doc_id",
    text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    Windows of nine words match when the words under one of four masks do. Matches that lay the
    document beside the item in the same way are put together; it holds a passage if `enough` words
    agree within them, or `share` of a shorter item. Returns the ids, `at` (the document's word where the item begins or would
    begin), `matching` (words that agree) and `item_words`: one row per pair, at its best position.

    Nulls count as empty texts. Documents and items of fewer than nine words match nothing. Rows with
    the same id count as one document. Everything runs as built-in column functions.
    """
    items = benchmark.select(F.col(item_column).alias("item"), word_hashes(F.col(item_text)).alias("words"))
    items = items.where(F.col("item").isNotNull())
    size = items.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = 1 + size * len(MASKS) // SEEDS_AT_ONCE
    texts = _seeds(docs.select(F.col(id_column).alias("id"), word_hashes(F.col(text_column)).alias("words")), "id")
    found = []
    for part in range(parts):
        seeds = _seeds(items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part), "item")
        seeds = seeds.select("seed", "item", F.col("at").alias("item_at"))
        found.append(texts.join(F.broadcast(seeds), "seed").select("id", "item", "at", "item_at", "mask"))
    hits = reduce(DataFrame.unionByName, found)
    beside = hits.groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("start")).agg(
        F.collect_set(F.struct("item_at", "mask")).alias("hits")  # at most one per mask and word of the item
    )
    masks = F.array(*[F.array(*map(F.lit, mask)) for mask in MASKS])
    agreeing = F.flatten(F.transform("hits", lambda hit: F.transform(masks[hit["mask"]], lambda o: hit["item_at"] + o)))
    beside = beside.select("id", "item", "start", F.size(F.array_distinct(agreeing)).alias("matching"))
    best = beside.groupBy("id", "item").agg(F.max("matching").alias("matching"), F.max_by("start", "matching").alias("at"))
    sizes = items.groupBy("item").agg(F.max(F.size("words")).alias("item_words"))
    held = best.join(sizes, "item").where(F.col("matching") >= F.least(F.lit(enough), F.ceil(F.col("item_words") * share)))
    return held.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "at", "matching", "item_words")
