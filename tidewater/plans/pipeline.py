"""Pipelines: land source files in bronze, then load new and changed files into silver tables.

A run handles all pending files of a pipeline in one batch:

1. list the pipeline's bronze folder and anti-join it with the ledger (unknown or strictly newer
   versions are pending), and write that list down, so the versions recorded later are the ones
   seen before reading;
2. read, parse and judge every pending file in one pass and write the result to a staging table
   in the run's folder (this cuts the lineage; a lost executor recomputes from durable files);
3. replace the table partitions of the valid files and clear the partitions
   of valid files that have no rows;
4. upsert the ledger rows of the loaded files, last, so an interrupted run heals on retry.

Invalid files change nothing: they keep their rows and ledger entry, stay pending, and are
reported by name and reason after the valid files are loaded.
"""

from __future__ import annotations

import contextlib
import logging
import os
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from tidewater.functions.times import truncate_to_millis, utc_now_column
from tidewater.operators import ledger as lg
from tidewater.operators import parsing
from tidewater.operators.contract import AS_TEXT, CUSTOMER, LINEAGE_COLUMN, UNCONVERTED, Contract
from tidewater.io import mounted
from tidewater.sources import bronze
from tidewater.sources.tables import ParquetTable, replace_files

LEDGER_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False, {"description": "Name of a landed file whose rows the tables hold."}),
        StructField("pipeline_name", StringType(), False, {"description": "Pipeline whose run loaded the file."}),
        StructField(
            "file_version",
            TimestampNTZType(),
            False,
            {"description": "Modification time (UTC) of the landed copy that was loaded."},
        ),
        StructField(
            "processed_at",
            TimestampNTZType(),
            False,
            {"description": "Time (UTC) at which the load of the file was recorded."},
        ),
    ]
)
LEDGER_DESCRIPTION = "The last version loaded of every file, by which later runs know what is new."
LEDGER_NAME = "loaded_files"
KEYS = ["pipeline_name", "file_name"]
READER_ROWS = 5000
"""How many rows of a `read_file` hook are converted together."""

Transform = Callable[[DataFrame], Sequence[DataFrame]]
FileReader = Callable[[str, bytes], Sequence[Iterable[dict]]]

log = logging.getLogger(__name__)


@contextlib.contextmanager
def _step(name: str):
    start = time.perf_counter()
    yield
    log.info("%s took %.2fs", name, time.perf_counter() - start)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (spark.checkpoint.dir).

    A cluster must name one that every executor reaches. Only a local-mode session without one
    gets a new temporary folder, since there the driver's disk is the executors' disk.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        found = spark.sparkContext.getCheckpointDir()
    return found[len("file:") :] if found.startswith("file:") else found


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one job's working files."""
    return os.path.join(checkpoint_root(spark), "tidewater", f"{label}-{uuid.uuid4().hex[:12]}")


@dataclass
class Lake:
    """The bronze store, the silver tables and the ledger under one root folder."""

    spark: SparkSession
    root: str

    @property
    def bronze_root(self) -> str:
        return os.path.join(self.root, "bronze")

    @property
    def silver_root(self) -> str:
        return os.path.join(self.root, "silver")

    def run_folder(self) -> str:
        """A new folder for one run's durable intermediates, under spark.checkpoint.dir."""
        return scratch_folder(self.spark, "run")

    def ledger(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            os.path.join(self.silver_root, LEDGER_NAME),
            LEDGER_SCHEMA,
            ("pipeline_name",),
            LEDGER_DESCRIPTION,
        )

    def table(self, contract: Contract) -> ParquetTable:
        return ParquetTable(
            self.spark,
            os.path.join(self.silver_root, contract.name),
            contract.table_schema(),
            (LINEAGE_COLUMN,),
            contract.description,
        )

    def listing(self, pipeline: str | None = None) -> DataFrame:
        return bronze.listing(self.spark, self.bronze_root, pipeline)


def default_transform(contract: Contract) -> Transform:
    """One output frame: the contract's typed columns plus the lineage column."""
    return lambda recs: [parsing.typed_rows(recs, contract)]


@dataclass
class Pipeline:
    """A named source of files, the contract its files must pass and the tables it loads.

    The name scopes the pipeline's bronze folder and ledger rows. `transform` turns the records of
    the valid files into one frame per output contract, each keeping the lineage column.
    For other formats than CSV, `read_file` gets each file's name and bytes on an executor and returns
    the rows of every output as dictionaries (of large files best by generators, which need less memory);
    an exception rejects that file alone. What either hook
    returns is converted to the output's declared types (text too) and checked against its contract
    before any table is written; a value that doesn't convert rejects its file alone.
    `extract` fetches the source's current files as (pipeline_name, file_name, content).
    CSV files whose landed copy exceeds `large_file_bytes` are read and judged piece by piece, so a file may be far
    larger than a task's memory; `read_file` gets every file whole.
    `write` gets the lake and each output's rows with their file's version, in place of replacing the
    file's rows in the output's table; it must give the same result when it is repeated.
    """

    name: str
    contract: Contract = CUSTOMER
    outputs: tuple[Contract, ...] = (CUSTOMER,)
    transform: Transform | None = None
    read_file: FileReader | None = None
    extract: Callable[[SparkSession], DataFrame] | None = None
    large_file_bytes: int = 32 << 20
    write: Callable[[Lake, DataFrame], None] | None = None

    def frames(self, recs: DataFrame) -> list[DataFrame]:
        fn = self.transform or default_transform(self.contract)
        frames = list(fn(recs))
        if len(frames) != len(self.outputs):
            raise ValueError(
                f"transform of {self.name} returned {len(frames)} frames for {len(self.outputs)} outputs"
            )
        return [c.select_declared(f) for c, f in zip(self.outputs, frames)]


@dataclass
class LoadReport:
    pipeline: str
    pending: int = 0
    loaded: int = 0
    written_partitions: int = 0
    cleared_partitions: int = 0
    ledger_rows_written: int = 0
    rejected: list[tuple[str, str]] = field(default_factory=list)
    verdicts: DataFrame | None = None


class RejectedFiles(Exception):
    """Raised after a load when some pending files failed their contract."""

    def __init__(self, reports: list[LoadReport]):
        self.reports = reports
        names = [f"{r.pipeline}/{n} ({why})" for r in reports for n, why in r.rejected]
        more = f" and {len(names) - 20} more" if len(names) > 20 else ""
        super().__init__("files rejected: " + ", ".join(names[:20]) + more)


def init_tables(lake: Lake, pipeline: Pipeline) -> None:
    """Create the ledger and the pipeline's tables if absent (existing data is kept)."""
    lake.ledger().create(exists_ok=True)
    for c in pipeline.outputs if pipeline.write is None else ():
        lake.table(c).create(exists_ok=True)


def judged_records(files: DataFrame, contract: Contract, *others: str) -> DataFrame:
    """The records of files (or pieces of files) that are read: one row for each one of a valid file, one for any other."""
    judged = parsing.with_checks(parsing.parse_files(files, contract), contract)
    judged = judged.withColumns(
        {"valid": F.col("valid") & F.col("error").isNull(), "reason": F.coalesce(unreadable(), "reason")}
    )
    positions = [c for c in judged.columns if c.startswith("_pos_")]
    return judged.select(
        *KEYS,
        "file_version",
        "valid",
        "reason",
        "header",
        *positions,
        *others,
        F.posexplode_outer(F.when(F.col("valid"), F.col("rows"))).alias("_pos", "tokens"),
    ).withColumn("record_no", (F.col("_pos") + 1).cast("bigint")).drop("_pos")


def stage(lake: Lake, pipeline: Pipeline, pending: DataFrame, folder: str) -> DataFrame:
    """Read, parse and judge the pending files once; write verdicts and valid records to `folder`.

    One row per record of a valid file, and one row without a record for every other file (and
    for a valid file with no records), each carrying the file's verdict.
    """
    large = F.col("size_bytes") > pipeline.large_file_bytes
    judged_records(bronze.read_objects(pending.where(~large)), pipeline.contract).write.parquet(f"{folder}/whole")
    staged = lake.spark.read.parquet(f"{folder}/whole")
    if pending.where(large).isEmpty():
        return staged
    return staged.unionByName(stage_in_pieces(pipeline, pending.where(large), f"{folder}/pieces"))


def stage_in_pieces(pipeline: Pipeline, pending: DataFrame, folder: str) -> DataFrame:
    """The same rows as `stage` gives, for files that don't fit in a task's memory.

    One task unpacks a file and hands on pieces of whole records, each under the file's header. All tasks share the
    pieces, judging each as a file of its own. The file's reason is the first one by order of the rules in any piece.
    Reasons are written down once, one row for each broken file, and go to the records, as a file's records must not
    meet in one task.
    """
    spark = pending.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = bronze.read_pieces(pending).repartition(tasks, "object_path", "records_before")
    judged_records(pieces, pipeline.contract, "records_before").write.parquet(f"{folder}/records")
    rows = spark.read.parquet(f"{folder}/records")
    order = F.array_position(F.array(*map(F.lit, parsing.RULE_ORDER)), F.col("reason"))  # 0: the file can't be read
    broken = rows.where(F.col("reason").isNotNull()).groupBy(*KEYS).agg(F.min(F.struct(order, "reason"))["reason"].alias("reason"))
    broken.write.parquet(f"{folder}/broken")
    broken = spark.read.parquet(f"{folder}/broken")
    joined = rows.drop("valid", "reason").join(F.broadcast(broken), KEYS, "left").withColumn("valid", F.col("reason").isNull())
    return joined.withColumn("record_no", F.col("records_before") + F.col("record_no")).drop("records_before")


def unreadable() -> Column:
    """The reason for a landed copy that can't be read, with the error; null for a sound one."""
    return F.concat(F.lit("unreadable: "), F.col("error"))


def one_value(rows: Iterable[dict], kind: pa.ListType) -> pa.Array:
    """An array whose one value holds all rows. Only some rows at a time exist as dictionaries, which are many times larger."""
    rows, parts = iter(rows), [pa.array([], kind.value_type)]
    while some := list(islice(rows, READER_ROWS)):
        parts.append(pa.array(some, kind.value_type))
    values = pa.concat_arrays(parts)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values, type=kind)


def stage_with_reader(lake: Lake, pipeline: Pipeline, pending: DataFrame, folder: str) -> DataFrame:
    """Give each pending file to the pipeline's `read_file` once and write the answers to `folder`.

    One row per file: its verdict, and an array of rows for every output.
    """
    read_file, count = pipeline.read_file, len(pipeline.outputs)
    rows, spare = [], []  # a typed column has a second one, for values that the reader gives as text
    for output in pipeline.outputs:
        typed = [c.name for c in output.columns if c.dtype != "string"]
        fields = [StructField(c.name, c.spark_type) for c in output.columns]
        rows.append(ArrayType(StructType([*fields, *(StructField(AS_TEXT + name, StringType()) for name in typed)])))
        spare.append(typed)
    kinds = [to_arrow_type(kind) for kind in rows]

    def divided(row: dict, typed: list[str]) -> dict:
        text = {name: row[name] for name in typed if isinstance(row.get(name), str)}
        return row | dict.fromkeys(text) | {AS_TEXT + name: value for name, value in text.items()} if text else row

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                file = {name: batch[name][k].as_py() for name in ("file_name", "content", "reason")}
                reason, found = file["reason"], [None] * count
                if reason is None:
                    try:
                        given = read_file(file["file_name"], file["content"])
                        found = [one_value((divided(row, typed) for row in rows), kind) for rows, typed, kind in zip(given, spare, kinds, strict=True)]
                    except Exception as error:  # whatever a reader raises concerns this file alone
                        reason = f"unparsable: {type(error).__name__}: {error}"[:500]
                found = [pa.array([None], kind) if x is None or reason else x for x, kind in zip(found, kinds, strict=True)]
                about = batch.slice(k, 1).select([*KEYS, "file_version"])
                names = [*KEYS, "file_version", "reason", *(f"output_{n}" for n in range(count))]
                yield pa.RecordBatch.from_arrays([*about.columns, pa.array([reason], pa.string()), *found], names)

    files = bronze.read_objects(pending).select(*KEYS, "file_version", "content", unreadable().alias("reason"))
    schema = StructType([*files.drop("content").schema.fields, *(StructField(f"output_{n}", kind) for n, kind in enumerate(rows))])
    files.mapInArrow(read, schema).withColumn("valid", F.col("reason").isNull()).write.parquet(folder)
    return lake.spark.read.parquet(folder)


def check_outputs(
    lake: Lake, pipeline: Pipeline, frames: list[DataFrame], verdicts: DataFrame, folder: str
) -> tuple[list[DataFrame], DataFrame]:
    """Hold the output frames of a hook against their contracts: the rows of sound files, and all verdicts.

    Every frame is written to `folder` once, so the hook runs once and the tables get what was checked.
    """
    spark, held = lake.spark, []
    for k, frame in enumerate(frames):
        frame.write.parquet(os.path.join(folder, f"output-{k}"))
        held.append(spark.read.parquet(os.path.join(folder, f"output-{k}")))
    broken = reduce(DataFrame.unionByName, [c.broken_files(f) for c, f in zip(pipeline.outputs, held, strict=True)])
    broken = broken.groupBy(LINEAGE_COLUMN).agg(F.min("reason").alias("broken"))
    judged = verdicts.join(broken, LINEAGE_COLUMN, "left").withColumns(
        {"valid": F.col("valid") & F.col("broken").isNull(), "reason": F.coalesce("reason", "broken")}
    )
    judged.drop("broken").write.parquet(os.path.join(folder, "judged"))
    verdicts = spark.read.parquet(os.path.join(folder, "judged"))
    sound = verdicts.where("valid").select(LINEAGE_COLUMN)
    return [frame.drop(UNCONVERTED).join(sound, LINEAGE_COLUMN, "left_semi") for frame in held], verdicts


def in_partitions(rows: DataFrame, partitions: DataFrame, parts: list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose partition is listed (or isn't, with left_anti); the null partition counts as one.

    The list goes to the rows, so a large partition's rows stay with the tasks that read them.
    """
    listed = partitions.select(*[F.col(c).alias(f"_part_{k}") for k, c in enumerate(parts)])
    same = [F.col(c).eqNullSafe(F.col(f"_part_{k}")) for k, c in enumerate(parts)]
    return rows.join(F.broadcast(listed), same, how)


def merge_upsert(
    table: ParquetTable,
    source: DataFrame,
    keys: list[str],
    cluster_by: list[str] | None = None,
    keys_unique: bool = False,
) -> int:
    """Merge `source` into `table` on `keys`: a match takes all source values, a new key is
    inserted, other rows stay. A source with a repeated key is rejected (the check is skipped
    when the caller guarantees `keys_unique`); null keys never match.

    Only partitions that receive source rows or hold a matched row are rewritten, so a match
    whose partition value changes leaves its old partition without the row (a partition left
    empty is cleared). Of a table without partitions only the files that hold a matched row are
    rewritten. Returns the number of source rows.
    """
    if not keys_unique and source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count():
        raise ValueError(f"merge source repeats a key of {keys}")
    target = table.read()
    parts = list(table.partition_by)
    source = source.select(*table.columns)
    if parts and set(parts) <= set(keys):
        # A match shares its partition with the source row, so only the source's partitions
        # change and none of them can end up empty.
        kept = in_partitions(target, source.select(*parts).distinct(), parts)
        merged = kept.join(source.select(*keys), keys, "left_anti").unionByName(source)
        order = parts + (cluster_by or [])
        folder = scratch_folder(table.spark, "merge")  # this copy outlives a broken swap
        merged.write.parquet(folder)
        merged = table.spark.read.parquet(folder)
        table.replace_partitions(merged.repartitionByRange(*order), cluster_by or [])
        shutil.rmtree(folder, ignore_errors=True)
        return source.count()
    if not parts:
        return merge_into_files(table, source, keys)
    moved_from = target.join(source.select(*keys), keys, "left_semi").select(*parts)
    touched = source.select(*parts).unionByName(moved_from).distinct()
    kept = in_partitions(target, touched, parts)
    merged = kept.join(source.select(*keys), keys, "left_anti").unionByName(source)
    rewrite_partitions(table, merged, touched, parts + (cluster_by or []))
    return source.count()


def merge_into_files(table: ParquetTable, source: DataFrame, keys: list[str]) -> int:
    """Merge into a table without partitions: files that hold a matched row give way to new ones.

    The new rows are written down first; this copy outlives a broken swap.
    """
    spark, folder = table.spark, scratch_folder(table.spark, "merge")
    source.write.parquet(f"{folder}/source")
    source = spark.read.parquet(f"{folder}/source")
    named = table.read().select(*keys, F.col("_metadata.file_path").alias("path"))
    touched = [r["path"] for r in named.join(source.select(*keys), keys, "left_semi").select("path").distinct().collect()]
    merged = source
    if touched:
        held = spark.read.schema(table.schema).parquet(*map(unquote, touched)).select(*table.columns)
        merged = held.join(source.select(*keys), keys, "left_anti").unionByName(source)
    merged.write.parquet(f"{folder}/rows")
    table.swap_files([mounted(unquote(path)) for path in touched], spark.read.parquet(f"{folder}/rows"))
    count = source.count()
    shutil.rmtree(mounted(folder), ignore_errors=True)
    return count


def rewrite_partitions(table: ParquetTable, rows: DataFrame, touched: DataFrame | None, order: list[str]) -> None:
    """Let the touched partitions (of an unpartitioned table: all of it) hold `rows` and nothing else.

    `rows` may come from the table itself: they are written down first, and this copy outlives a broken swap.
    Several tasks share a partition that is large.
    """
    spark, parts = table.spark, list(table.partition_by)
    folder = scratch_folder(spark, "rewrite")
    rows.write.parquet(os.path.join(folder, "rows"))
    staged = spark.read.parquet(os.path.join(folder, "rows"))
    emptied = None
    if parts:
        touched.write.parquet(os.path.join(folder, "touched"))
        touched = spark.read.parquet(os.path.join(folder, "touched"))
        emptied = in_partitions(touched, staged.select(*parts).distinct(), parts, "left_anti").collect()
    table.replace_partitions(staged.repartitionByRange(*order, F.rand(5)) if order else staged, order[len(parts) :])
    if emptied:
        table.clear_partitions(emptied)
    shutil.rmtree(folder, ignore_errors=True)


def delete_rows(table: ParquetTable, condition: Column) -> None:
    """Delete the rows for which the condition is true; only partitions that hold such rows are rewritten."""
    parts = list(table.partition_by)
    stored, touched = table.read(), None
    if parts:
        touched = stored.where(condition).select(*parts).distinct()
        if touched.isEmpty():
            return
        stored = in_partitions(stored, touched, parts)
    rewrite_partitions(table, stored.where(~F.coalesce(condition, F.lit(False))), touched, parts)


def incremental_load(
    lake: Lake,
    pipeline: Pipeline,
    force: bool = False,
    raise_on_invalid: bool = True,
    before_ledger: Callable[[], None] | None = None,
) -> LoadReport:
    """Load the pipeline's new and changed bronze files (every file when `force`)."""
    spark = lake.spark
    with _step("init tables"):
        init_tables(lake, pipeline)
    report = LoadReport(pipeline.name)
    folder = lake.run_folder()

    with _step("pending list"):
        files = lg.regular_files(lake.listing(pipeline.name))
        candidates = files if force else lg.pending(files, lake.ledger().read(), pipeline.name)
        candidates.select(*KEYS, "object_path", "file_version", "size_bytes").write.parquet(os.path.join(folder, "pending"))
        pending = spark.read.parquet(os.path.join(folder, "pending"))
        report.pending = pending.count()
    if report.pending == 0:
        return report

    with _step("stage"):
        read = stage if pipeline.read_file is None else stage_with_reader
        staged = read(lake, pipeline, pending, os.path.join(folder, "staged"))
        if pipeline.read_file is None:
            frames = pipeline.frames(staged.where(F.col("valid") & F.col("tokens").isNotNull()))
        else:
            rows = [staged.where("valid").select(LINEAGE_COLUMN, F.inline(f"output_{k}")) for k in range(len(pipeline.outputs))]
            frames = [c.select_declared(f) for c, f in zip(pipeline.outputs, rows, strict=True)]
        staged.groupBy(*KEYS, "file_version", "valid", "reason").agg(F.count("*").alias("staged_rows")).write.parquet(
            os.path.join(folder, "verdicts")
        )
        verdicts = spark.read.parquet(os.path.join(folder, "verdicts"))
        if pipeline.transform or pipeline.read_file:  # rows of the default transform were checked as delivered
            frames, verdicts = check_outputs(lake, pipeline, frames, verdicts, folder)
        report.verdicts = verdicts
        report.rejected = sorted(
            (r["file_name"], r["reason"])
            for r in verdicts.where(~F.col("valid")).select("file_name", "reason").collect()
        )
        loaded = verdicts.where("valid")
        report.loaded = loaded.count()

    if report.loaded:
        for contract, frame in zip(pipeline.outputs, frames, strict=True):
            with _step(f"write {contract.name}"):
                if pipeline.write is not None:
                    pipeline.write(lake, frame.join(loaded.select("file_name", "file_version"), "file_name"))
                    continue
                table = lake.table(contract)
                report.cleared_partitions += replace_files(table, frame, loaded.select("file_name"))
        # The pending list holds each file name of the pipeline once, so every loaded file is one
        # partition.
        report.written_partitions = report.loaded

        if before_ledger is not None:
            before_ledger()
        with _step("ledger upsert"):
            rows = loaded.select("file_name", "pipeline_name", "file_version", utc_now_column().alias("processed_at"))
            report.ledger_rows_written = merge_upsert(
                lake.ledger(), rows, ["file_name", "pipeline_name"], ["file_name"], keys_unique=True
            )

    for name in os.listdir(mounted(folder)):  # a finished load keeps its verdicts, but no copy of its rows
        if name == "staged" or name.startswith("output-"):
            shutil.rmtree(os.path.join(mounted(folder), name), ignore_errors=True)
    if report.rejected and raise_on_invalid:
        raise RejectedFiles([report])
    return report


def judged_files(files: DataFrame, contract: Contract) -> DataFrame:
    """Delivered files (with content and modified_at), parsed and judged: one row each, with its version and its records."""
    judged = parsing.with_checks(parsing.parse_files(files, contract), contract)
    return judged.withColumn("file_version", truncate_to_millis(F.col("modified_at"))).drop("missing", "violations")


def load_judged(
    lake: Lake,
    pipeline: Pipeline,
    judged: DataFrame,
    before_ledger: Callable[[], None] | None = None,
    keys_unique: bool = False,
) -> LoadReport:
    """Load the `judged_files` that the ledger doesn't know or knows in an older version; invalid ones change nothing.

    The tables must exist. They are written first and the ledger last, so an interrupted load heals on retry.
    """
    report, folder = LoadReport(pipeline.name), os.path.join(lake.run_folder(), "chosen")
    newer = lg.pending(judged, lake.ledger().read(), pipeline.name).drop("previous_version")
    newer.write.parquet(folder)
    newer = lake.spark.read.schema(newer.schema).parquet(folder)
    rejected = F.collect_list(F.when(~F.col("valid"), F.struct("file_name", "reason")))
    found = newer.agg(F.count("*").alias("pending"), F.count_if("valid").alias("loaded"), rejected.alias("rejected")).first()
    report.pending, report.loaded = found["pending"], found["loaded"]
    report.rejected = sorted(map(tuple, found["rejected"]))
    if report.loaded == 0:
        return report
    chosen = newer.where("valid")
    for contract, frame in zip(pipeline.outputs, pipeline.frames(parsing.records(chosen, KEYS)), strict=True):
        report.cleared_partitions += replace_files(lake.table(contract), frame, chosen.select("file_name"))
    report.written_partitions = report.loaded
    if before_ledger is not None:
        before_ledger()
    rows = chosen.select("file_name", "pipeline_name", "file_version", utc_now_column().alias("processed_at"))
    report.ledger_rows_written = merge_upsert(
        lake.ledger(), rows, ["file_name", "pipeline_name"], ["file_name"], keys_unique=keys_unique
    )
    return report


def land(lake: Lake, files: DataFrame, force: bool = False) -> dict[str, int]:
    """Land a files frame (pipeline_name, file_name, content[, modified_at]) in bronze."""
    return bronze.land(files, lake.bronze_root, force=force)


def run(
    lake: Lake,
    pipeline: Pipeline,
    files: DataFrame | None = None,
    force: bool = False,
    raise_on_invalid: bool = True,
    maintain: Callable[[ParquetTable], None] | None = None,
) -> LoadReport:
    """A full run: extract and land the source's files, create ledger and tables, maintain the
    tables (vacuum, then compaction), then load the pending files."""
    if files is None:
        if pipeline.extract is None:
            raise ValueError(f"pipeline {pipeline.name} has no extract and no files were given")
        files = pipeline.extract(lake.spark)
    land(lake, files.where(F.col("pipeline_name") == pipeline.name), force=force)
    init_tables(lake, pipeline)
    if maintain is not None:
        for c in pipeline.outputs:
            maintain(lake.table(c))
    return incremental_load(lake, pipeline, force=force, raise_on_invalid=raise_on_invalid)


def pipelines_in(lake: Lake, names_only: bool = False) -> list:
    """The pipelines with a bronze folder, ascending by name (code point order)."""
    names = sorted(r["pipeline_name"] for r in lake.listing().select("pipeline_name").distinct().collect())
    return names if names_only else [Pipeline(n) for n in names]


def load_all(lake: Lake, pipelines: Sequence[Pipeline], force: bool = False) -> list[LoadReport]:
    """Run each pipeline's incremental load in turn on the shared tables and ledger, then report
    the rejected files of all of them together."""
    reports = [incremental_load(lake, p, force=force, raise_on_invalid=False) for p in pipelines]
    if any(r.rejected for r in reports):
        raise RejectedFiles([r for r in reports if r.rejected])
    return reports
