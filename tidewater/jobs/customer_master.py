"""A customer master: one row per customer id, kept up to date by merging in each run's new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tidewater.io import read_table
from tidewater.jobs.lake_runs import current_files, log, new_lake
from tidewater.operators import ledger as lg
from tidewater.operators import maintenance
from tidewater.operators.contract import CUSTOMER
from tidewater.plans import pipeline as pl
from tidewater.sources.tables import ParquetTable, seed

VERSION = StructField("loaded_version", TimestampNTZType(), True, {"description": "Version of the file that the row comes from."})
ORDER = ["loaded_version", "last_name", "first_name", "subscription_date", "file_name"]


def master(lake: pl.Lake) -> ParquetTable:
    """The lake's customer master."""
    schema = StructType([*CUSTOMER.table_schema().fields, VERSION])
    return ParquetTable(lake.spark, f"{lake.silver_root}/customer_master", schema, (), "The newest row of every customer id.")


def newest(rows: DataFrame) -> DataFrame:
    """Of each id's rows the one of the newest file; the greatest names and date decide between equals."""
    best = rows.groupBy("customer_id").agg(F.max(F.struct(*ORDER)).alias("best"))
    return best.select("customer_id", "best.*")


def merge_customers(lake: pl.Lake, rows: DataFrame) -> int:
    """Merge rows into the master: an id keeps the newest of its rows, whatever the order of merges.

    Only files of the master that hold an outdated row are rewritten. Returns the number of ids changed or added.
    """
    table = master(lake).create()
    given = newest(rows)
    stored = table.read().join(given.select("customer_id"), "customer_id", "left_semi").select(given.columns)
    changed = newest(given.unionByName(stored)).exceptAll(stored)
    return pl.merge_upsert(table, changed, ["customer_id"], keys_unique=True)


def load_master(lake: pl.Lake, names: list[str]) -> list[pl.LoadReport]:
    """Merge the new files of some pipelines into the master, each ledger entry last, then join the master's small files."""

    def write(lake: pl.Lake, rows: DataFrame) -> None:
        merge_customers(lake, rows.withColumnRenamed("file_version", "loaded_version"))

    reports = [pl.incremental_load(lake, pl.Pipeline(name, write=write), raise_on_invalid=False) for name in names]
    maintenance.compact(master(lake).create())
    return reports


def customer_master_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The master after the stored customers and then every pipeline's new files were merged in."""
    lake = new_lake(spark, "master")
    entries = read_table(spark, folder, "processed_files")
    seed(lake.ledger(), lg.latest_entries(entries))
    pl.land(lake, current_files(spark, folder))
    versions = entries.groupBy("file_name").agg(F.max("file_version").alias("loaded_version"))
    merge_customers(lake, read_table(spark, folder, "silver_customers").join(versions, "file_name", "left"))
    for report in load_master(lake, pl.pipelines_in(lake, names_only=True)):
        for name, reason in report.rejected:
            log.warning("%s/%s was not merged: %s", report.pipeline, name, reason)
    return master(lake).reopen().read()
