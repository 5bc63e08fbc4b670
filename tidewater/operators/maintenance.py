"""Table maintenance: compaction, clustering and removal of unreferenced files.

Compaction and clustering rewrite whole partitions through a staged copy: the rows are first
written to a staging folder, then the table partitions are overwritten from that copy, and the
copy is removed only after the overwrite succeeded, so a failure never loses rows. Vacuum lists
the table's folders on executors. Readers see every file of a table but those whose name, or a
folder's name, starts with `_` or `.`; only such leftovers, older than the retention period, go.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import math
import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from tidewater.functions.times import ntz_from_micros, ntz_literal, utc_now
from tidewater.io import mounted
from tidewater.plans.pipeline import scratch_folder
from tidewater.sources.tables import ParquetTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


SMALL = 0.4
"""A file below this share of the target size is small. Rewritten files are larger, unless a partition has only one."""


def file_stats(table: ParquetTable) -> DataFrame:
    """Per data file of the table: its partition values, path and size, from a listing of its folders."""
    types = {f.name: f.dataType for f in table.schema.fields}
    inside = F.substring("path", F.lit(len(mounted(table.location).rstrip("/")) + 1), F.length("path"))

    def value(column: str) -> Column:
        found = F.regexp_extract(inside, f"/{re.escape(column)}=([^/]*)/", 1)
        found = F.when(found != "__HIVE_DEFAULT_PARTITION__", F.url_decode(F.regexp_replace(found, r"\+", "%2B")))
        return found.cast(types[column]).alias(column)

    files = list_files(table).where(~F.col("leftover") & ~F.col("path").endswith(".crc"))
    return files.select(*[value(c) for c in table.partition_by], "path", F.col("size_bytes").alias("size"))


def move_files(moves: DataFrame) -> None:
    """Rename files (source, target) in tasks; one that an earlier attempt has moved is passed over."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, target in zip(*(column.to_pylist() for column in batch.columns)):
                if os.path.exists(source):
                    os.makedirs(os.path.dirname(target), exist_ok=True)
                    os.replace(source, target)
            yield batch

    moves.mapInArrow(move, moves.schema).count()


def _staged_rewrite(table: ParquetTable, rows: DataFrame, shape, order: Sequence[Column] = ()) -> None:
    """Rewrite partitions from a staged copy of their rows, sorted by `order` within files.

    Overwriting a table without partitions deletes its whole folder. Leftovers in it may belong to a write that isn't
    over, and only vacuum decides on them, so they stand beside the table in the meantime.
    """
    spark, beside = table.spark, os.path.dirname(table.location.rstrip("/"))
    staging = os.path.join(beside, f"_staging-{uuid.uuid4().hex}")
    rows.write.parquet(staging)
    try:
        with contextlib.nullcontext() if table.partition_by else leftovers_aside(table):
            table.replace_partitions(shape(spark.read.parquet(staging)), order)
    except Exception as error:
        raise RuntimeError(f"rewriting {table.location} failed; its rows are kept in {staging}") from error
    shutil.rmtree(mounted(staging), ignore_errors=True)


@contextlib.contextmanager
def leftovers_aside(table: ParquetTable) -> Iterator[None]:
    """Keep a table's leftovers beside it in the meantime."""
    aside = os.path.join(os.path.dirname(table.location.rstrip("/")), f"_aside-{uuid.uuid4().hex}")
    inside = F.substring("path", F.lit(len(mounted(table.location).rstrip("/")) + 1), F.length("path"))
    left = list_files(table).where("leftover")
    left.select(F.col("path").alias("source"), F.concat(F.lit(f"{mounted(aside)}/files"), inside).alias("target")).write.parquet(f"{aside}/list")
    moves = table.spark.read.parquet(f"{aside}/list")
    move_files(moves)
    try:
        yield
    finally:
        move_files(moves.select(F.col("target").alias("source"), F.col("source").alias("target")))
        shutil.rmtree(mounted(aside), ignore_errors=True)


def compact(table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite every partition that holds two or more small files as ceil(bytes / target) files.

    Rows are spread over a partition's files by a hash of the whole row, and each file is written by a
    task of its own, so they come out alike and the next run finds nothing to do. Returns the number of
    partitions rewritten.
    """
    parts = list(table.partition_by)
    stats = file_stats(table).groupBy(*parts).agg(
        F.count_if(F.col("size") < SMALL * target_bytes).alias("small"), F.sum("size").alias("bytes")
    )
    slots = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int")
    listed = [F.col(c).alias(f"_part_{k}") for k, c in enumerate(parts)]
    fragmented = stats.where("small >= 2").select(*listed, slots.alias("_slots"))
    n, most = fragmented.agg(F.count("*"), F.max("_slots")).first()
    if n == 0:
        return 0
    same = [F.col(c).eqNullSafe(F.col(f"_part_{k}")) for k, c in enumerate(parts)]
    rows = table.read().join(fragmented, same or F.lit(True)).select(*table.columns, "_slots")
    tasks = max(most, int(table.spark.conf.get("spark.sql.shuffle.partitions")))

    def shape(staged: DataFrame) -> DataFrame:
        slot = F.pmod(F.hash(*[c for c in table.columns if c not in parts]), F.col("_slots"))
        start = F.hash(*parts) if parts else F.lit(0)  # the first task writes a file even without rows
        return staged.repartitionById(tasks, F.pmod(start + slot, F.lit(tasks)).cast("int"))

    _staged_rewrite(table, rows, shape)
    return n


def cluster(table: ParquetTable, by: list[str], files: int | None = None) -> None:
    """Rewrite the table clustered by `by` within each partition, so that filters skip most files.

    By one column the files have disjoint ranges. By several, rows are ordered along a space-filling curve, which keeps
    every column's range within a file narrow: a filter on any one of them skips files. `files` sets how many files an
    unpartitioned table gets; by default the number follows from its size.
    """
    parts = list(table.partition_by)
    if files is None and not parts:
        size = file_stats(table).agg(F.sum("size")).first()[0] or 0
        files = max(1, math.ceil(size / TARGET_FILE_BYTES))
    rows = table.read()
    key = [F.col(c) for c in by]
    if len(by) > 1:
        bits = max(4, math.ceil(math.log2(64 * (files or 64)) / len(by)))
        key = [curve_position(rank_columns(rows, by, bits), bits)]
    order = [*map(F.col, parts), *key]

    def shape(staged: DataFrame) -> DataFrame:
        return staged.repartitionByRange(files, *order) if files else staged.repartitionByRange(*order)

    _staged_rewrite(table, rows, shape, key)


def sortable_number(rows: DataFrame, column: str) -> Column:
    """A number that orders a column's values; of texts it takes the first seven bytes."""
    kind = rows.schema[column].dataType
    if isinstance(kind, StringType):
        return F.conv(F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("double")
    if isinstance(kind, DateType):
        return F.unix_date(column).cast("double")
    return F.col(column).cast("timestamp" if isinstance(kind, TimestampNTZType) else kind).cast("double")


def values_up_to(value: Column, bounds: list[float], inclusive: bool = True) -> Column:
    """How many of the ascending bounds are at most (or below) the value, by binary search; 0 for null."""
    held = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<double>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))] or [F.lit(0)])

    def advance(found: Column, step: Column) -> Column:
        bound = F.get(held, found + step - 1)
        return found + F.when(bound <= value if inclusive else bound < value, step).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)


def rank_columns(rows: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """Each column's approximate rank in as many steps as the bits can count, from one pass over the rows."""
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    numbers = [sortable_number(rows, c) for c in columns]
    cuts = rows.agg(*[F.percentile_approx(n, shares, max(10_000, 4 << bits)).alias(f"_{k}") for k, n in enumerate(numbers)]).first()
    return [values_up_to(n, sorted(found or [])) for n, found in zip(numbers, cuts)]


def curve_position(ranks: list[Column], bits: int) -> Column:
    """The ranks' bits interleaved, highest first: near positions are near in every column."""
    many = len(ranks)
    single = [
        F.shiftleft(F.shiftright(rank.cast("bigint"), bit).bitwiseAND(F.lit(1)), bit * many + k)
        for k, rank in enumerate(ranks)
        for bit in range(bits)
    ]
    return reduce(Column.__add__, single)


def files_read(table: ParquetTable, column: str) -> DataFrame:
    """For each value of a column: its rows, the table's data files, and those whose range of values holds it."""
    rows = table.read()
    number = F.col(column).cast("double")
    ranges = rows.groupBy(F.col("_metadata.file_path")).agg(F.min(number).alias("low"), F.max(number).alias("high")).collect()
    lows, highs = (sorted(r[c] for r in ranges if r[c] is not None) for c in ("low", "high"))
    found = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    value = F.col("value").cast("double")
    read = values_up_to(value, lows) - values_up_to(value, highs, inclusive=False)
    return found.select("value", "rows", F.lit(len(ranges)).cast("bigint").alias("files"), read.cast("bigint").alias("files_read"))


LISTED = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("mtime_us", LongType()),
        StructField("leftover", BooleanType()),
    ]
)
LISTED_ARROW = pa.schema(
    [("path", pa.string()), ("size_bytes", pa.int64()), ("mtime_us", pa.int64()), ("leftover", pa.bool_())]
)


def is_leftover(root: str, path: str) -> bool:
    """Whether readers of the table at `root` skip this file; a checksum belongs to its data file."""
    *folders, name = os.path.relpath(path, root).split(os.sep)
    if any(part.startswith(("_", ".")) for part in folders):
        return True
    if name.startswith(".") and name.endswith(".crc"):
        return not os.path.exists(os.path.join(os.path.dirname(path), name[1:-4]))
    return name.startswith(("_", "."))


def list_files(table: ParquetTable) -> DataFrame:
    """Every file under the table's location, hidden and temporary ones included, listed by
    executors one top-level folder per task: path, size_bytes, leftover, modified_at (UTC)."""
    spark = table.spark
    root = mounted(table.location)

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            names = iter(os.listdir(root) if os.path.isdir(root) else [])
            while some := [os.path.join(root, name) for name in islice(names, 10_000)]:
                yield pa.RecordBatch.from_pydict({"path": some})

    folders = spark.range(1, numPartitions=1).mapInArrow(top, "path string")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os as _os

        for batch in batches:
            out = {"path": [], "size_bytes": [], "mtime_us": [], "leftover": []}
            for top in batch.column(0).to_pylist():
                entries = [top] if _os.path.isfile(top) else []
                for base, _dirs, names in _os.walk(top):
                    entries.extend(_os.path.join(base, x) for x in names)
                for p in entries:
                    st = _os.stat(p)
                    out["path"].append(p)
                    out["size_bytes"].append(st.st_size)
                    out["mtime_us"].append(st.st_mtime_ns // 1000)
                    out["leftover"].append(is_leftover(root, p))
            yield pa.RecordBatch.from_pydict(out, schema=LISTED_ARROW)

    tasks = spark.sparkContext.defaultParallelism * 2  # without a number, paths are too few bytes for more than one task
    listed = folders.repartition(tasks, "path").mapInArrow(walk, LISTED)
    return listed.select("path", "size_bytes", "leftover", ntz_from_micros(F.col("mtime_us")).alias("modified_at"))


def vacuum(
    table: ParquetTable,
    retention_hours: float = 168.0,
    dry_run: bool = True,
    now: dt.datetime | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Leftover files older than the retention period; deleted unless `dry_run`.

    A file that readers of the table see is never one of them. Returns the candidates (path, size_bytes, modified_at),
    written to `folder` (by default a new one for working files) before any deletion, so that the files reported are
    exactly the files removed.
    """
    cutoff = (now or utc_now()) - dt.timedelta(hours=retention_hours)
    candidates = list_files(table).where(F.col("leftover") & (F.col("modified_at") < ntz_literal(cutoff))).drop("leftover")
    folder = folder or scratch_folder(table.spark, "vacuum")
    candidates.write.parquet(folder)
    chosen = table.spark.read.parquet(folder)
    if not dry_run:

        def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path in batch.column(0).to_pylist():
                    with contextlib.suppress(FileNotFoundError):  # an earlier attempt has deleted it
                        os.remove(path)
                yield batch

        chosen.select("path").mapInArrow(delete, "path string").count()
    return chosen


def maintain(table: ParquetTable, retention_hours: float = 168.0, now: dt.datetime | None = None) -> tuple[int, int]:
    """Vacuum, then compact: the maintenance a pipeline run applies before loading.

    Returns the numbers of files deleted and of partitions rewritten; a second run finds nothing to do.
    """
    folder = scratch_folder(table.spark, "vacuum")
    deleted = vacuum(table, retention_hours, dry_run=False, now=now, folder=folder).count()
    shutil.rmtree(mounted(folder), ignore_errors=True)
    return deleted, compact(table)


def partition_layout(table: ParquetTable) -> DataFrame:
    """Per partition of a table: rows and the number of data files holding them."""
    parts = list(table.partition_by)
    return table.read().groupBy(*parts).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).cast("bigint").alias("files"),
    )


def overlapping_file_pairs(table: ParquetTable, key: str) -> DataFrame:
    """Per partition: rows, and pairs of data files whose [min, max] key ranges overlap.

    Counted without forming pairs: overlapping = all pairs minus the pairs where one file ends
    strictly before the other starts, found by a sweep over the files' range ends and starts.
    """
    parts = list(table.partition_by)
    files = (
        table.read()
        .groupBy(*parts, F.col("_metadata.file_path").alias("path"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("lo"), F.max(key).alias("hi"))
    )
    ends = [F.struct(F.col(c).alias("v"), F.lit(k).alias("is_end")) for k, c in enumerate(("lo", "hi"))]
    events = files.select(*parts, "rows", F.inline(F.array(*ends)))
    sweep = Window.partitionBy(*parts).orderBy("v", "is_end").rowsBetween(Window.unboundedPreceding, -1)
    starts = events.withColumn("ends_before", F.coalesce(F.sum("is_end").over(sweep), F.lit(0))).where("is_end = 0")
    n, disjoint = F.count("*"), F.sum("ends_before")
    return starts.groupBy(*parts).agg(
        F.sum("rows").cast("bigint").alias("rows"), (n * (n - 1) / 2 - disjoint).cast("bigint").alias("overlaps")
    )
