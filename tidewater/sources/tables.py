"""Partitioned Parquet tables registered in the session catalog over a fixed location.

A table is described by its location, schema, partition columns and description. Opening it
registers the location under a session-unique name and recovers the partitions already on disk,
so a table written by one session is read back exactly by the next. Writes replace whole
partitions. Tasks write the new files and put them into place, so a write to many partitions doesn't
wait for the driver. Partition columns are declared with their types, so a partition value such as
'0012345' stays a string.
"""

from __future__ import annotations

import contextlib
import hashlib
import json
import os
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.io import mounted

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
"""What Spark calls the partition of null and of the empty text."""
ROW_GROUP_BYTES = 32 << 20


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_path(text: str) -> str:
    """A partition column's name or value as Spark writes it in a folder's name."""
    return re.sub(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda c: f"%{ord(c[0]):02X}", text)


def partition_slices(batches: Iterable[pa.RecordBatch], parts: Sequence[str]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Neighbouring rows of one partition, with its folder; the last columns are the partition's values as text."""
    for batch in batches:
        rows, values = batch.select(range(batch.num_columns - len(parts))), batch.columns[-len(parts) :]
        changes = [np.flatnonzero(pc.not_equal(v[1:], v[:-1]).to_numpy(zero_copy_only=False)) + 1 for v in values]
        bounds = sorted({0, batch.num_rows}.union(*(change.tolist() for change in changes)))
        for start, end in zip(bounds, bounds[1:]):
            folder = "/".join(f"{in_path(part)}={in_path(v[start].as_py())}" for part, v in zip(parts, values))
            yield folder, rows.slice(start, end - start)


def row_groups(slices: Iterable[tuple[str, pa.RecordBatch]]) -> Iterator[pa.Table]:
    """The slices' rows in tables of a bounded size."""
    held, size = [], 0
    for _, rows in slices:
        held.append(rows)
        size += rows.nbytes
        if size >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


@dataclass
class ParquetTable:
    """A partitioned Parquet table at `location`."""

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: tuple[str, ...]
    description: str = ""

    @property
    def name(self) -> str:
        base = re.sub(r"[^A-Za-z0-9_]", "_", os.path.basename(self.location.rstrip("/")))
        digest = hashlib.sha1(self.location.encode("utf-8")).hexdigest()[:12]
        return f"tw_{base}_{digest}".lower()

    @property
    def columns(self) -> list[str]:
        """Column order of the table: data columns first, partition columns last."""
        data = [f.name for f in self.schema.fields if f.name not in self.partition_by]
        return data + list(self.partition_by)

    def registered(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def stored(self) -> bool:
        """Whether the location already holds a table (any file or partition folder)."""
        path = mounted(self.location)
        return os.path.isdir(path) and any(os.scandir(path))

    def create(self, exists_ok: bool = True) -> "ParquetTable":
        """Create the table if absent; with exists_ok=False an existing table is an error.

        Existing files at the location are never touched: the table is registered over them and
        its partitions recovered, those that another session added too. A table stored with other
        columns or types is refused.
        """
        exists = self.registered() or self.stored()
        if exists and not exists_ok:
            raise FileExistsError(f"table already exists at {self.location}")
        self.match_schema()
        known = self.registered()
        self.open()
        if known and self.partition_by and self.stored():
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return self

    @property
    def schema_file(self) -> str:
        """Where the columns' types, nullability and metadata are kept: beside the table's folder."""
        folder, name = os.path.split(mounted(self.location).rstrip("/"))
        return os.path.join(folder, "_schemas", f"{name}.json")

    @classmethod
    def stored_at(cls, spark: SparkSession, location: str) -> "ParquetTable":
        """Open a table of which only the location is known, under the columns and metadata it was created with."""
        found = cls(spark, location, StructType(), ())
        if not os.path.exists(found.schema_file):
            raise FileNotFoundError(f"no table was created at {location}")
        with open(found.schema_file, encoding="utf-8") as held:
            about = json.load(held)
        found.schema = StructType.fromJson(about)
        found.partition_by, found.description = tuple(about.get("partition_by", ())), about.get("description", "")
        return found.reopen()

    def stored_schema(self) -> StructType | None:
        """The schema the table was created with."""
        if not os.path.exists(self.schema_file):
            return None
        with open(self.schema_file, encoding="utf-8") as held:
            return StructType.fromJson(json.load(held))

    def match_schema(self) -> None:
        """Keep the schema of a new table; refuse to open a stored one under another schema."""
        stored = self.stored_schema()
        if stored is None:
            os.makedirs(os.path.dirname(self.schema_file), exist_ok=True)
            unfinished = f"{self.schema_file}.{uuid.uuid4().hex}"
            with open(unfinished, "w", encoding="utf-8") as new:
                about = {"partition_by": list(self.partition_by), "description": self.description}
                json.dump(self.schema.jsonValue() | about, new)
            os.replace(unfinished, self.schema_file)
            return
        old, new = ({(f.name, f.dataType.simpleString(), f.nullable) for f in s.fields} for s in (stored, self.schema))
        if old != new:
            told = [", ".join(f"{n} {t}{'' if null else ' not null'}" for n, t, null in sorted(x)) for x in (old - new, new - old)]
            raise ValueError(f"{self.location} is stored with other columns: stored ({told[0]}), declared ({told[1]})")

    def open(self) -> "ParquetTable":
        """Register the location in this session's catalog and recover its partitions."""
        if not self.registered():
            fields = {f.name: f for f in self.schema.fields}
            cols = []
            for c in self.columns:
                f = fields[c]
                comment = f.metadata.get("description", "")
                cols.append(f"`{c}` {f.dataType.simpleString()} COMMENT {_sql_string(comment)}")
            parts = ", ".join(f"`{p}`" for p in self.partition_by)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(cols)}) USING parquet "
                + (f"PARTITIONED BY ({parts}) " if parts else "")
                + f"LOCATION {_sql_string(self.location)} "
                + "OPTIONS ('partitionOverwriteMode' 'dynamic') "
                + f"COMMENT {_sql_string(self.description)}"
            )
            if self.partition_by and self.stored():
                self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return self

    def forget(self) -> None:
        """Drop this session's registration; the files at the location stay (external table)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def reopen(self) -> "ParquetTable":
        """Register the location afresh, as a new session would, and recover its partitions."""
        self.forget()
        return self.open()

    def refresh(self) -> None:
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace_partitions(self, rows: DataFrame, order: Sequence[str | Column] = ()) -> set[str]:
        """Replace every partition that `rows` holds rows for; other partitions are untouched. Returns their folders.

        Each task writes one file for every partition it holds rows of, sorted by `order`. Of a partition's old files
        only those go that readers see.
        """
        rows = rows.select(*self.columns)
        if not self.partition_by:
            (rows.sortWithinPartitions(*order) if order else rows).write.insertInto(self.name, overwrite=True)
            self.refresh()
            return set()
        root = mounted(self.location).rstrip("/")
        staged = os.path.join(root, f".staged-{uuid.uuid4().hex}")
        os.makedirs(staged)
        written = self.write_files(rows.sortWithinPartitions(*self.partition_by, *order), staged)
        replaced = set(self.put_in_place(written, staged))
        shutil.rmtree(staged, ignore_errors=True)  # files of repeated tasks
        known = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        if not replaced <= known:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        self.refresh()
        return replaced

    def write_files(self, rows: DataFrame, folder: str) -> DataFrame:
        """Write rows, sorted by partition, as Parquet files in `folder`: each file's partition and name."""
        parts, types = self.partition_by, {f.name: f.dataType for f in self.schema.fields}
        texts = [F.col(c).cast(types[c]).cast("string") for c in parts]
        texts = [F.when(text != "", text).otherwise(NO_VALUE).alias(f"_part_{k}") for k, text in enumerate(texts)]
        data = [F.col(c).cast(types[c]).alias(c) for c in self.columns if c not in parts]

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = []
            for partition, slices in groupby(partition_slices(batches, parts), itemgetter(0)):
                found.append((partition, f"part-{uuid.uuid4().hex}.parquet"))
                groups = row_groups(slices)
                first = next(groups)
                with pq.ParquetWriter(os.path.join(folder, found[-1][1]), first.schema) as file:
                    for group in chain([first], groups):
                        file.write_table(group)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["partition", "file"])

        return rows.select(*data, *texts).mapInArrow(write, "partition string, file string")

    def put_in_place(self, written: DataFrame, folder: str) -> list[str]:
        """Let the written files take the place of their partitions' old ones, in tasks; returns the partitions."""
        root = mounted(self.location).rstrip("/")

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for partition, files in zip(*(column.to_pylist() for column in batch.columns)):
                    target = os.path.join(root, partition)
                    os.makedirs(target, exist_ok=True)
                    old = {name for name in os.listdir(target) if not name.startswith(("_", "."))}.difference(files)
                    for name in files:
                        if not os.path.exists(os.path.join(target, name)):  # else an earlier attempt has moved it
                            os.replace(os.path.join(folder, name), os.path.join(target, name))
                    for name in chain(old, (f".{name}.crc" for name in old)):
                        with contextlib.suppress(FileNotFoundError):
                            os.remove(os.path.join(target, name))
                yield batch.select(["partition"])

        tasks = self.spark.sparkContext.defaultParallelism * 2  # without a number, names are too few bytes for more than one task
        files = written.repartition(tasks, "partition").groupBy("partition").agg(F.collect_list("file").alias("files"))
        return [row["partition"] for row in files.mapInArrow(move, "partition string").collect()]

    def delete_files(self, paths: list[str]) -> None:
        """Delete data files of the table, in tasks."""

        def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path in batch.column(0).to_pylist():
                    with contextlib.suppress(FileNotFoundError):  # an earlier attempt has deleted it
                        os.remove(path)
                yield batch

        if paths:
            files = self.spark.createDataFrame([(path,) for path in paths], "path string")
            files.mapInArrow(delete, "path string").count()
            self.refresh()

    def swap_files(self, old: list[str], rows: DataFrame) -> None:
        """Let `rows`, which are stored elsewhere, take the place of some data files."""
        self.delete_files(old)
        rows.select(*self.columns).write.insertInto(self.name)
        self.refresh()

    def clear_partitions(self, emptied: list[Row]) -> int:
        """Remove all rows of some partitions, given by their values, in one job whatever their number.

        A write leaves partitions that receive no rows as they are, so their files are deleted. Returns how many
        partitions had any.
        """
        paths = []
        for start in range(0, len(emptied), 500):
            some = emptied[start : start + 500]
            if len(self.partition_by) == 1:
                column = F.col(self.partition_by[0])
                values = [row[0] for row in some]
                listed = column.isin([v for v in values if v is not None])
                listed = listed | column.isNull() if None in values else listed
            else:
                same = [[F.col(c).eqNullSafe(F.lit(row[c])) for c in self.partition_by] for row in some]
                listed = reduce(Column.__or__, [reduce(Column.__and__, each) for each in same])
            paths += [mounted(unquote(path)) for path in self.read().where(listed).inputFiles()]

        self.delete_files(paths)
        return len({os.path.dirname(path) for path in paths})


def replace_files(table: ParquetTable, rows: DataFrame, names: DataFrame, column: str = "file_name") -> int:
    """Replace the rows of every name in `names` by the given rows, idempotently.

    Partitions that receive rows are rewritten in one write; stored partitions of names without rows are
    cleared together. Only these names' partitions are looked at. Returns the number of partitions cleared.
    """
    replaced = table.replace_partitions(rows)
    loaded = names.where(F.col(column).isNotNull()).select(column).distinct().collect()
    emptied = [row for row in loaded if f"{in_path(column)}={in_path(row[0] or NO_VALUE)}" not in replaced]
    return table.clear_partitions(emptied) if emptied else 0


def seed(table: ParquetTable, rows: DataFrame) -> ParquetTable:
    """Create the table and load `rows` into it (replacing the partitions they hold).

    Rows of a partition that lie scattered over the input meet first, so that it gets few files; a large one keeps several tasks.
    """
    table.create(exists_ok=True)
    table.replace_partitions(rows.hint("rebalance", *map(F.col, table.partition_by)) if table.partition_by else rows)
    return table
