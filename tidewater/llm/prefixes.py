"""The tree of shared conversation beginnings, with totals over every subtree.

A node is a sequence of first turns; the conversations that begin with it are its members. Totals over subtrees come
from a centroid decomposition of the tree's parent edges: a large component is split at the node below which just
over half of it hangs, what hangs there is totalled, and the total is added along the path from that node to the
component's top. The parts are split again until each fits in a task, however deep or lopsided the tree is.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.plans.pipeline import scratch_folder

WORD = r"[^\x20\x09-\x0D]+"
SLICE = 1000
"""Long conversations are ordered in slices of so many turn numbers."""


def written(frame: DataFrame, label: str) -> DataFrame:
    """The same rows, read from a new folder under the shared checkpoint folder."""
    folder = scratch_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns as conv_id, slice, depth (from 1), length (turns of the conversation), role and text.

    They are ordered by turn number (null first), then role, then text; null roles and texts are empty. A conversation
    is ordered slice by slice, so a very long one is no single task's work. Repeated rows are turns of their own.
    """
    rows = turns.select(
        "conv_id", F.expr(f"turn div {SLICE}").alias("slice"), "turn",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    conversation = Window.partitionBy("conv_id")
    sizes = rows.groupBy("conv_id", "slice").count().select(
        F.col("conv_id").alias("_conv"),
        F.col("slice").alias("_slice"),
        (F.sum("count").over(conversation.orderBy("slice")) - F.col("count")).alias("before"),
        F.sum("count").over(conversation).alias("length"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "text"))
    same = (F.col("conv_id") == F.col("_conv")) & F.col("slice").eqNullSafe(F.col("_slice"))
    numbered = rows.withColumn("place", place).join(sizes, same)
    return numbered.select("conv_id", "slice", (F.col("before") + F.col("place")).alias("depth"), "length", "role", "text")


def key_of(a: Column | str, b: Column | str) -> Column:
    """Two 64-bit hashes as one value of 16 bytes."""
    return F.unhex(F.concat(*[F.lpad(F.hex(x), 16, "0") for x in (a, b)]))


def trace_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's way down the tree: one row per turn, and one for the root.

    `a` and `b` name the node of the turns so far: they combine a hash of each turn and its place by exclusive or, so
    slices of one conversation are hashed side by side. `up_a` and `up_b` name the node above.
    """
    place = [F.col("depth"), F.col("role")]
    hashed = written(
        number_turns(turns).select(
            "conv_id", "slice", "depth", "length", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
            F.xxhash64(*place, "text").alias("own_a"), F.xxhash64(F.md5(F.col("text").cast("binary")), *place).alias("own_b"),
        ),
        "turns",
    )
    order, within = Window.partitionBy("_conv").orderBy("_slice"), Window.partitionBy("conv_id", "slice").orderBy("depth")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    slices = hashed.groupBy(F.col("conv_id").alias("_conv"), F.col("slice").alias("_slice"))
    slices = slices.agg(*[F.bit_xor(f"own_{k}").alias(k) for k in "ab"]).select(
        "_conv", "_slice", *[F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in "ab"]
    )
    same = (F.col("conv_id") == F.col("_conv")) & F.col("slice").eqNullSafe(F.col("_slice"))
    so_far = hashed.select("*", *[F.bit_xor(f"own_{k}").over(within).alias(k) for k in "ab"]).join(slices, same)
    for k in "ab":
        so_far = so_far.withColumn(k, F.col(k).bitwiseXOR(F.col(f"before_{k}")))
        so_far = so_far.withColumn(f"up_{k}", F.col(k).bitwiseXOR(F.col(f"own_{k}")))
    names = ["conv_id", "depth", "length", "words", "a", "b", "up_a", "up_b"]
    lengths = hashed.where("depth = 1").select("conv_id", "length")
    known = conversations.select("conv_id").union(lengths.select("conv_id")).distinct().join(lengths, "conv_id", "left")
    zero = F.lit(0).cast("bigint")
    root = known.select(
        "conv_id", zero.alias("depth"), F.coalesce("length", zero).alias("length"), *[zero.alias(c) for c in names[3:]]
    )
    return so_far.select(names).union(root)


def digest_ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node: their ids in ascending order, joined by commas.

    Ids are first joined in short stretches. A digest must read its input in order, so a node's stretches pass through
    one task, but as a stream that holds one batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield rows_of(done)
        if state:
            yield rows_of([(node, state.hexdigest())])

    def rows_of(done: list) -> pa.RecordBatch:
        columns = [pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["key", "ends_sha256"])

    ends = paths.where("depth = length").groupBy("a", "b", F.expr("conv_id div 1000").alias("stretch"))
    joined = ends.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    keyed = joined.select(key_of("a", "b").alias("key"), "stretch", "ids")
    return keyed.repartition("key").sortWithinPartitions("key", "stretch").select("key", "ids").mapInArrow(
        digest, "key binary, ends_sha256 string"
    )


def sum_subtrees(nodes: DataFrame, paths: DataFrame, values: list[str], limit: int) -> DataFrame:
    """Replace each value of every node by its sum over the node's subtree.

    `nodes` has key, parent (null for the root), depth, conv_id (any member), below and `values`. `below` is any weight
    that sums positive weights over the subtree. `paths` tells for every conversation and depth the node it passes.
    Components heavier than `limit` are split at their centroid, each round at least halving them; lighter ones are
    summed within tasks. Each round is written to the shared folder and touches only what is still to be split.
    """
    steps = paths.select(
        F.col("conv_id").alias("_conv"), (F.col("depth") - 1).alias("_depth"),
        key_of("up_a", "up_b").alias("_up"), key_of("a", "b").alias("child"),
    )
    names = nodes.columns
    sums = [F.lit(0).cast("bigint").alias(f"sum_{v}") for v in values]
    tops = nodes.where("parent IS NULL").select("key").first()
    split = written(nodes.select("*", F.lit(tops and tops[0]).alias("top"), *sums), "split")
    done, ready = [], []
    while True:
        weighed = split.join(split.groupBy("top").agg(F.max("below").alias("total")), "top")
        ready.append(weighed.where(F.col("total") <= limit).drop("total"))
        large = weighed.where(F.col("total") > limit)
        # the nodes with more than half of the component below them are the path from its top to its centroid
        on_path = F.col("below") * 2 > F.col("total")
        cuts = large.where(on_path).groupBy("top").agg(F.max(F.struct("depth", "key", "below")).alias("cut"))
        if cuts.isEmpty():
            break
        reached = (F.col("conv_id") == F.col("_conv")) & (F.col("cut.depth") == F.col("_depth")) & (F.col("cut.key") == F.col("_up"))
        sides = large.join(cuts, "top").join(steps, reached & (F.col("depth") > F.col("_depth")), "left")
        sides = written(sides.withColumn("on_path", on_path).drop("_conv", "_depth", "_up", "total"), "sides")
        is_cut = F.col("key") == F.col("cut.key")
        hanging = sides.where(is_cut | F.col("child").isNotNull())
        totals = hanging.groupBy("top").agg(*[F.sum(v).alias(f"hanging_{v}") for v in values])
        added = sides.join(totals, "top")
        for v in values:
            more = F.when(F.col("on_path"), F.col(f"hanging_{v}")).otherwise(0)
            added = added.withColumn(f"sum_{v}", F.col(f"sum_{v}") + more)
        above = F.col("on_path") & ~is_cut
        added = added.withColumn("below", F.col("below") - F.when(above, F.col("cut.below")).otherwise(0))
        added = written(added.withColumn("top", F.coalesce("child", "top")).withColumn("is_cut", is_cut), "split")
        kept = [*names, "top", *[f"sum_{v}" for v in values]]
        done.append(added.where("is_cut").select(kept))
        split = added.where("NOT is_cut").select(kept)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, waiting = None, defaultdict(lambda: [0] * len(values))
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("top", "key", "parent", *values)]
            found = []
            for mine, key, parent, *own in zip(*columns):
                if mine != top:
                    top = mine
                    waiting.clear()  # what the last component's top passed up
                total = [x + y for x, y in zip(own, waiting.pop(key, own and [0] * len(own)))]
                found.append(total)
                waiting[parent] = [x + y for x, y in zip(waiting[parent], total)]
            for k, v in enumerate(values):
                batch = batch.set_column(batch.schema.get_field_index(v), v, pa.array([f[k] for f in found], pa.int64()))
            yield batch

    small = ready[0]
    for more in ready[1:]:
        small = small.unionByName(more)
    small = small.select(split.columns)
    # deeper nodes come first, so a node's children have passed up their sums when its turn comes
    small = small.repartition("top").sortWithinPartitions("top", F.desc("depth")).mapInArrow(add_up, small.schema)
    result = small.select(*[c for c in names if c not in values], *[(F.col(v) + F.col(f"sum_{v}")).alias(v) for v in values])
    for cut in done:
        result = result.unionByName(cut.select(*[c for c in names if c not in values], *[F.col(f"sum_{v}").alias(v) for v in values]))
    return result


def prefix_tree(turns: DataFrame, conversations: DataFrame, *, limit: int = 20_000) -> DataFrame:
    """One row per different beginning of conversations, from the empty one (depth 0) to whole conversations.

    `turns` has conv_id, turn, role and text, ordered as `number_turns` says; `conversations` lists the ids, those
    without turns included. Other columns are ignored. A node's `conv_id` is its smallest member, which with `depth`
    names it; `parent_conv_id` is the parent's. `n_convs` counts members, `n_children` children, `n_leaves` the childless
    nodes of its subtree. `saved_tokens` adds up over the subtree how many words of each node's last turn all members but
    one need not process again. `ends_sha256` is a digest of the members that end here (see `digest_ends`). Without
    conversations the result is empty.
    """
    paths = written(trace_paths(turns, conversations), "paths")
    grouped = paths.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"), F.sum(F.expr("length - depth + 1")).alias("below"),
    )
    nodes = written(
        grouped.select(
            "depth", "conv_id", "n_convs", "below", key_of("a", "b").alias("key"),
            F.when(F.col("depth") > 0, key_of("up_a", "up_b")).alias("parent"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "nodes",
    )
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(children, "key", "left").join(parents, "parent", "left").fillna(0, "n_children")
    linked = linked.withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint"))
    summed = sum_subtrees(linked, paths, ["n_leaves", "saved_tokens"], limit)
    return summed.join(digest_ends(paths), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
