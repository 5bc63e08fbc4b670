"""Erase given customers from a lake: from the landed files, so that no reload brings them back, and from tables."""

from __future__ import annotations

import gzip
import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import csv_bytes
from tidewater.operators.contract import CUSTOMER, Contract
from tidewater.plans.pipeline import KEYS, Lake, delete_rows

BLOCK_BYTES = 4 << 20

REPORT = "erased bigint, n_bytes bigint, md5 string, rewritten string"


def without_records(pieces: Iterable[bytes], values: frozenset[bytes]) -> Iterator[tuple[bytes, int]]:
    """Pieces of a CSV file without the records after the header that have one of the values in a field.

    Each piece comes with the number of records cut from it.
    """
    header = True
    for piece in pieces:
        kept, cut = [], 0
        for record in csv_bytes.records(piece):
            if header or values.isdisjoint(map(csv_bytes.field_value, csv_bytes.raw_fields(record))):
                kept.append(record)
            else:
                cut += 1
            header = False
        yield b"".join(kept), cut


def write_without(path: str, values: frozenset[bytes]) -> tuple[int, int, str, str | None]:
    """Write a landed file's bytes without the values' records beside it, block by block.

    Returns the records cut, the size and MD5 of what is left, and the new copy's path, which is None if nothing was cut.
    """
    folder, name = os.path.split(path)
    copy = os.path.join(folder, f".tmp-erased-{name}")
    digest, erased, size = hashlib.md5(usedforsecurity=False), 0, 0
    with gzip.open(path, "rb") as held, open(copy, "wb") as new, gzip.GzipFile("", "wb", fileobj=new, mtime=0) as packed:
        blocks = iter(lambda: held.read(BLOCK_BYTES), b"")
        for piece, cut in without_records(csv_bytes.whole_records(blocks), values):
            packed.write(piece)
            digest.update(piece)
            erased, size = erased + cut, size + len(piece)
    if not erased:
        os.remove(copy)
        return erased, size, digest.hexdigest(), None
    landed = os.stat(path)
    os.utime(copy, ns=(landed.st_atime_ns, landed.st_mtime_ns))  # the version stays, so nothing becomes pending
    return erased, size, digest.hexdigest(), copy


def erase_from_files(lake: Lake, ids: Iterable[str]) -> DataFrame:
    """Cut every record that has one of the ids in any field from all landed files, valid or not.

    One row per landed file: pipeline_name, file_name, erased (records cut), n_bytes and md5 of the uncompressed
    bytes afterwards. Files without such records aren't touched. New copies are written beside the old ones and listed
    before the first is put in place, so a task or run that is repeated finds and reports the same.
    """
    spark, values = lake.spark, frozenset(i.encode() for i in ids)
    folder = os.path.join(lake.run_folder(), "erased")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [write_without(path, values) for path in batch.column("object_path").to_pylist()]
            columns = [pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "erased", "n_bytes", "md5", "rewritten"])

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if os.path.exists(copy):  # otherwise an earlier attempt has moved it
                    os.replace(copy, path)
            yield batch

    files = lake.listing().select(*KEYS, "object_path")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files.repartition(tasks, "object_path").mapInArrow(
        cut, f"pipeline_name string, file_name string, object_path string, {REPORT}"
    ).write.parquet(folder)
    report = spark.read.parquet(folder)
    changed = report.where("rewritten IS NOT NULL").select("object_path", "rewritten")
    changed.mapInArrow(swap, changed.schema).count()
    return report.select(*KEYS, "erased", "n_bytes", "md5")


def erase_customers(lake: Lake, ids: Iterable[str], contract: Contract = CUSTOMER, column: str = "customer_id") -> DataFrame:
    """Erase ids from the landed files and from the contract's table; what was cut from each landed file.

    Files go first: a run that stops in between leaves table rows, which the next run deletes, but no source for them.
    The source systems must erase the ids as well, or the next delivery lands them again.
    """
    ids = list(ids)
    report = erase_from_files(lake, ids)
    delete_rows(lake.table(contract).create(), F.col(column).isin(ids))
    return report
