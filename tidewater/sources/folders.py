"""Plain source folders: one folder per pipeline holding files under their exact names.

Spark's binary file source skips names starting with '.' or '_', skips empty files and cannot
read a name containing ':', so source folders are listed and read by executors instead: the
driver only names the folders, each task lists and reads the files of its folders.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

WRITTEN = StructType([StructField("path", StringType())])
WRITTEN_ARROW = pa.schema([("path", pa.string())])
READ = StructType(
    [
        StructField("pipeline_name", StringType()),
        StructField("file_name", StringType()),
        StructField("content", BinaryType()),
    ]
)
LISTED = StructType(
    [
        StructField("pipeline_name", StringType()),
        StructField("file_name", StringType()),
        StructField("path", StringType()),
    ]
)
LISTED_ARROW = pa.schema([("pipeline_name", pa.string()), ("file_name", pa.string()), ("path", pa.string())])
# A listing is handed back in batches of at most this many names; contents in batches of about
# this many bytes.
LISTED_ROWS = 100_000
OUTPUT_BATCH_BYTES = 16 << 20
READ_ARROW = pa.schema([("pipeline_name", pa.string()), ("file_name", pa.string()), ("content", pa.binary())])


def write_folders(files: DataFrame, root: str) -> int:
    """Write each (pipeline_name, file_name, content) row as `<root>/<pipeline>/<file_name>`.

    Unfinished files stand directly under the root, where no reader looks for files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os as _os
        import uuid

        for batch in batches:
            paths = []
            for pipeline, name, data in zip(*batch.columns):  # one file's bytes at a time are copied
                pipeline, name, data = pipeline.as_py(), name.as_py(), data.as_py()
                folder = _os.path.join(root, pipeline)
                _os.makedirs(folder, exist_ok=True)
                tmp = _os.path.join(root, f".unfinished-{uuid.uuid4().hex}")
                with open(tmp, "wb") as fh:
                    fh.write(data or b"")
                path = _os.path.join(folder, name)
                _os.replace(tmp, path)
                paths.append(path)
            yield pa.RecordBatch.from_pydict({"path": paths}, schema=WRITTEN_ARROW)

    return files.select("pipeline_name", "file_name", "content").mapInArrow(write, WRITTEN).count()


def read_folders(spark: SparkSession, root: str, pipelines: list[str] | None = None) -> DataFrame:
    """Every file of every pipeline folder under `root`, whatever its name, and those that links
    lead to (sub-folders are skipped): pipeline_name, file_name and content.

    Tasks first list the folders (names only), then the listed paths are spread over tasks by
    path and read there, so a folder holding most of the files is still read by many tasks.
    """
    names = pipelines if pipelines is not None else sorted(
        e.name for e in os.scandir(root) if e.is_dir()
    ) if os.path.isdir(root) else []
    folders = spark.createDataFrame([(n,) for n in names], "pipeline_name string")
    listed_rows = LISTED_ROWS
    limit = OUTPUT_BATCH_BYTES

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os as _os

        def emit(out):
            return pa.RecordBatch.from_pydict(out, schema=LISTED_ARROW)

        for batch in batches:
            out = {"pipeline_name": [], "file_name": [], "path": []}
            for pipeline in batch.column(0).to_pylist():
                folder = _os.path.join(root, pipeline)
                if not _os.path.isdir(folder):
                    continue
                for entry in _os.scandir(folder):
                    if not entry.is_file():
                        continue
                    out["pipeline_name"].append(pipeline)
                    out["file_name"].append(entry.name)
                    out["path"].append(entry.path)
                    if len(out["path"]) >= listed_rows:
                        yield emit(out)
                        out = {"pipeline_name": [], "file_name": [], "path": []}
            if out["path"]:
                yield emit(out)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(out):
            return pa.RecordBatch.from_pydict(out, schema=READ_ARROW)

        for batch in batches:
            d = batch.to_pydict()
            out, held = {"pipeline_name": [], "file_name": [], "content": []}, 0
            for pipeline, name, path in zip(d["pipeline_name"], d["file_name"], d["path"]):
                with open(path, "rb") as fh:
                    data = fh.read()
                out["pipeline_name"].append(pipeline)
                out["file_name"].append(name)
                out["content"].append(data)
                held += len(data)
                if held >= limit:
                    yield emit(out)
                    out, held = {"pipeline_name": [], "file_name": [], "content": []}, 0
            if out["content"]:
                yield emit(out)

    n = max(1, min(len(names), spark.sparkContext.defaultParallelism))
    listed = folders.repartition(n).mapInArrow(list_files, LISTED)
    tasks = max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = listed.repartition(tasks, "path")
    return spread.mapInArrow(read_files, READ)


def file_digests(files: DataFrame) -> DataFrame:
    """pipeline_name, file_name, n_bytes and lower-case hex MD5 of each file's bytes."""
    return files.select(
        "pipeline_name",
        "file_name",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.md5("content").alias("md5"),
    )
