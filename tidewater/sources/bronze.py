"""The bronze store: raw files landed gzipped under `<root>/<pipeline>/<object name>`.

Object names are escaped as `f-<name>.gz`, with every byte outside `A-Za-z0-9._-` written as
`~XX`. The beginning of a long name becomes folders, whose names start with `+`. Every landed file is then visible to Spark's own file listing (no leading '.' or '_', no
':'), and the logical name is recovered exactly. Landing and reading run inside Spark tasks, one
file per row, so no payload passes through the driver.

The bronze root must be a folder every executor can reach under the same path (a shared mount).
A file's version is its modification time, which landing sets to the delivery's own modification
time when one is given.
"""

from __future__ import annotations

import gzip
import os
import shutil
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tidewater.functions import csv_bytes
from tidewater.functions.times import micros_of, ntz_from_instant
from tidewater.io import mounted

# Contents handed back to Spark are cut into Arrow batches of about this many bytes, so a task
# holds a bounded slice of its files at a time whatever the number of files it reads.
OUTPUT_BATCH_BYTES = 16 << 20
# Files too large to hold are unpacked in pieces of about this many bytes.
PIECE_BYTES = 4 << 20

SAFE = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._-")
PREFIX = "f-"
SUFFIX = ".gz"
LONGEST = 200
"""Characters of an escaped name in one path component; file systems allow 255."""

LANDING_SCHEMA = StructType(
    [
        StructField("pipeline_name", StringType()),
        StructField("file_name", StringType()),
        StructField("object_path", StringType()),
        StructField("status", StringType()),
        StructField("n_bytes", LongType()),
    ]
)
CONTENT_SCHEMA = StructType(
    [
        StructField("object_path", StringType()),
        StructField("content", BinaryType()),
        StructField("error", StringType()),
    ]
)


def escape(name: str) -> str:
    """The escaped form of a name: safe bytes kept, every other byte written as ~XX."""
    return "".join(chr(b) if b in SAFE else f"~{b:02X}" for b in name.encode("utf-8"))


def object_name(file_name: str) -> str:
    """The bronze object name of a file name, below its pipeline's folder."""
    name = escape(file_name)
    parts = [name[k : k + LONGEST] for k in range(0, len(name), LONGEST)] or [""]
    return "/".join([*("+" + part for part in parts[:-1]), PREFIX + parts[-1] + SUFFIX])


def folder_of(root: str, pipeline: str) -> str:
    return os.path.join(mounted(root), escape(pipeline))


def unescape_column(escaped: Column) -> Column:
    """Recover a name from its escaped form (the inverse of `escape`), as a column expression."""
    return F.url_decode(F.regexp_replace(escaped, "~", "%"))


def fault(path: str, content: bytes) -> str | None:
    """What is wrong with the landed copy of a file: 'missing', 'unreadable' or 'different'; null if nothing is."""
    try:
        with open(path, "rb") as held:
            stored = held.read()
        found = gzip.decompress(stored)
    except FileNotFoundError:
        return "missing"
    except (OSError, EOFError, zlib.error):
        return "unreadable"
    return "unreadable" if not stored else None if found == content else "different"


def faults(files: DataFrame, root: str) -> DataFrame:
    """Files (pipeline_name, file_name, content) whose landed copy isn't sound: their names and the finding."""
    root_path = mounted(root)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [fault(os.path.join(folder_of(root_path, r["pipeline_name"]), object_name(r["file_name"])), r["content"] or b"") for r in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string())], ["pipeline_name", "file_name", "finding"])

    rows = files.select("pipeline_name", "file_name", "content")
    return rows.mapInArrow(compare, "pipeline_name string, file_name string, finding string").where("finding is not null")


def land(files: DataFrame, root: str, force: bool = False) -> dict[str, int]:
    """Write each (pipeline_name, file_name, content[, modified_at]) row as a gzip object.

    An object whose decompressed bytes already equal the content is left alone (its modification
    time stays) unless `force`. New bytes go to a hidden temporary file in the same folder and are
    renamed over the object, so a reader never sees a partial file. When modified_at is given the
    object's modification time is set to it. Files are spread over tasks by name, so packing them doesn't
    wait for the few tasks that read them. Returns counts per status ('written', 'unchanged').
    """
    root_path = mounted(root)
    has_mtime = "modified_at" in files.columns
    cols = ["pipeline_name", "file_name", "content"] + (["modified_at"] if has_mtime else [])
    rows = files.select(*cols).repartition("pipeline_name", "file_name")
    if has_mtime:
        rows = rows.withColumn("modified_at", micros_of(F.col("modified_at")))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os as _os

        for batch in batches:
            out = {k: [] for k in ("pipeline_name", "file_name", "object_path", "status", "n_bytes")}
            d = batch.drop_columns("content").to_pydict()
            for i, pipeline in enumerate(d["pipeline_name"]):
                name = d["file_name"][i]
                data = batch["content"][i].as_py() or b""  # one file's bytes at a time are copied
                path = _os.path.join(folder_of(root_path, pipeline), object_name(name))
                folder = _os.path.dirname(path)
                status = "written" if force or fault(path, data) else "unchanged"
                if status == "written":
                    _os.makedirs(folder, exist_ok=True)
                    tmp = _os.path.join(folder, f".tmp-{uuid.uuid4().hex}")
                    with open(tmp, "wb") as fh:
                        fh.write(gzip.compress(data, mtime=0))
                    if has_mtime and d["modified_at"][i] is not None:
                        ns = int(d["modified_at"][i]) * 1000
                        _os.utime(tmp, ns=(ns, ns))
                    _os.replace(tmp, path)
                out["pipeline_name"].append(pipeline)
                out["file_name"].append(name)
                out["object_path"].append(path)
                out["status"].append(status)
                out["n_bytes"].append(len(data))
            yield pa.RecordBatch.from_pydict(out, schema=LANDING_SCHEMA_ARROW)

    report = rows.mapInArrow(write_batches, LANDING_SCHEMA).groupBy("status").count().collect()
    counts = {"written": 0, "unchanged": 0}
    counts.update({r["status"]: r["count"] for r in report})
    return counts


LANDING_SCHEMA_ARROW = pa.schema(
    [
        ("pipeline_name", pa.string()),
        ("file_name", pa.string()),
        ("object_path", pa.string()),
        ("status", pa.string()),
        ("n_bytes", pa.int64()),
    ]
)


def listing(spark: SparkSession, root: str, pipeline: str | None = None) -> DataFrame:
    """The landed objects under the root, or in one pipeline's folder alone: pipeline_name, file_name, object_path, size_bytes,
    modified_at (UTC, zone-less) and is_dir (always false), without reading any content."""
    local = mounted(root) if pipeline is None else folder_of(root, pipeline)
    schema = "path string, modificationTime timestamp, length bigint"
    if not os.path.isdir(local) or not any(os.scandir(local)):
        return spark.createDataFrame([], schema).select(*_listing_columns())
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", PREFIX + "*" + SUFFIX)
        .option("recursiveFileLookup", "true")
        .load(local)
        .select("path", "modificationTime", "length")
    )
    return raw.select(*_listing_columns())


def _listing_columns() -> list[Column]:
    form = rf"/([^/+][^/]*)/((?:\+[^/]*/)*){PREFIX}([^/]*)\{SUFFIX}$"  # pipeline, beginning and end of the name
    folder = F.regexp_extract("path", form, 1)
    beginning = F.regexp_replace(F.regexp_extract("path", form, 2), "[+/]", "")
    escaped_name = F.concat(beginning, F.regexp_extract("path", form, 3))
    return [
        unescape_column(folder).alias("pipeline_name"),
        unescape_column(escaped_name).alias("file_name"),
        F.regexp_replace(F.col("path"), "^file:", "").alias("object_path"),
        F.col("length").alias("size_bytes"),
        ntz_from_instant(F.col("modificationTime")).alias("modified_at"),
        F.lit(False).alias("is_dir"),
    ]


def read_objects(objects: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Gunzip the objects named by `object_path` on executors, keeping the other columns: adds
    content (null on error) and error. Rows are spread over as many tasks as shuffles use (or
    `parallelism`) by path first, since one gzip file is one unit of work; contents are never shuffled."""
    spark = objects.sparkSession
    n = parallelism or max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = objects.repartition(n, "object_path")
    schema = StructType(list(objects.schema.fields) + list(CONTENT_SCHEMA.fields[1:]))

    limit = OUTPUT_BATCH_BYTES

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(batch, start, datas, errors):
            part = batch.slice(start, len(datas))
            return part.append_column("content", pa.array(datas, pa.binary())).append_column(
                "error", pa.array(errors, pa.string())
            )

        for batch in batches:
            paths = batch.column(batch.schema.get_field_index("object_path")).to_pylist()
            start, datas, errors, held = 0, [], [], 0
            for path in paths:
                try:
                    with open(path, "rb") as fh:
                        data, err = gzip.decompress(fh.read()), None
                except (OSError, EOFError, zlib.error) as exc:
                    data, err = None, f"{type(exc).__name__}: {exc}"
                datas.append(data)
                errors.append(err)
                held += len(data) if data else 0
                if held >= limit:
                    yield emit(batch, start, datas, errors)
                    start, datas, errors, held = start + len(datas), [], [], 0
            if datas:
                yield emit(batch, start, datas, errors)

    return spread.mapInArrow(read_batches, schema)


def read_pieces(objects: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Landed CSV files in pieces of whole records, each under the file's header, keeping the other columns.

    Adds content, error and records_before (data records in earlier pieces). A file is unpacked by one task that holds
    about one piece at a time. A file that can't be unpacked, or whose quote isn't closed, ends with a piece that has
    an error instead of content. An empty file is one empty piece.
    """
    schema = StructType([*objects.schema.fields, *CONTENT_SCHEMA.fields[1:], StructField("records_before", LongType())])
    tasks = int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pieces_of(path: str) -> Iterator[tuple[bytes | None, str | None, int]]:
        header, before = None, 0
        try:
            with gzip.open(path, "rb") as held:
                for piece in csv_bytes.whole_records(iter(lambda: held.read(piece_bytes), b"")):
                    many = sum(1 for _ in csv_bytes.records(piece))
                    if header is None:
                        header = next(csv_bytes.records(piece))
                        yield piece, None, before
                        before = many - 1
                    else:
                        yield header + piece, None, before
                        before += many
            if header is None:
                yield b"", None, 0
        except (OSError, EOFError, zlib.error, ValueError) as error:
            yield None, f"{type(error).__name__}: {error}", before

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, path in enumerate(batch.column("object_path").to_pylist()):
                for content, error, before in pieces_of(path):
                    added = [pa.array([content], pa.binary()), pa.array([error], pa.string()), pa.array([before], pa.int64())]
                    yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns, *added], schema.names)

    return objects.repartition(tasks, "object_path").mapInArrow(read, schema)


def land_paths(files: DataFrame, root: str) -> None:
    """Land files given by their path at the source (pipeline_name, file_name, source_path), block by block.

    For files of any size. A copy with the same bytes is left alone; the landed file takes the source's modification time.
    """
    root_path = mounted(root)

    def same(source: str, landed: str) -> bool:
        try:
            with open(source, "rb") as new, gzip.open(landed, "rb") as old:
                while block := new.read(PIECE_BYTES):
                    if old.read(len(block)) != block:
                        return False
                return not old.read(1)
        except (OSError, EOFError, zlib.error):  # missing or damaged
            return False

    def land_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pipeline, name, source in zip(*(column.to_pylist() for column in batch.columns)):
                path = os.path.join(folder_of(root_path, pipeline), object_name(name))
                if same(source, path):
                    continue
                os.makedirs(os.path.dirname(path), exist_ok=True)
                unfinished = os.path.join(os.path.dirname(path), f".tmp-{uuid.uuid4().hex}")
                with open(source, "rb") as held, open(unfinished, "wb") as new:
                    with gzip.GzipFile("", "wb", compresslevel=6, fileobj=new, mtime=0) as packed:
                        shutil.copyfileobj(held, packed, PIECE_BYTES)
                stamp = os.stat(source).st_mtime_ns
                os.utime(unfinished, ns=(stamp, stamp))
                os.replace(unfinished, path)
            yield batch

    rows = files.select("pipeline_name", "file_name", "source_path")
    tasks = rows.sparkSession.sparkContext.defaultParallelism * 2  # without a number, few paths would make a single task
    rows.repartition(tasks, "source_path").mapInArrow(land_each, rows.schema).count()
