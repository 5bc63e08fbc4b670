"""Jobs that run the lake: landing, loading, reopening and rewriting tables.

Each job builds a lake in a new folder under the session's checkpoint directory, fills it from
the input tables (deliveries are landed; an existing customer table or ledger is written to its
location), runs the operation and returns the resulting table, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import ntz_literal, truncate_to_millis, utc_now
from tidewater.io import read_table
from tidewater.jobs.intake import judged_files
from tidewater.operators import deliveries as dl
from tidewater.operators import ledger as lg
from tidewater.operators import erasure, maintenance, parsing
from tidewater.operators.contract import CUSTOMER, CUSTOMER_WITH_CONTACTS, Contract
from tidewater.plans import pipeline as pl
from tidewater.sources import bronze, folders
from tidewater.sources.tables import ParquetTable, replace_files, seed

log = logging.getLogger(__name__)

DEFAULT_PIPELINE = "CrmCustomerPipeline"
DEFAULT_PARTITION = "customers_delta.csv"
DEFAULT_MERGE_TIME = dt.datetime(2025, 6, 24)
NAME_KEYS = ["pipeline_name", "file_name"]


def new_lake(spark: SparkSession, label: str) -> pl.Lake:
    """An empty lake in a new folder under the checkpoint directory."""
    return pl.Lake(spark, pl.scratch_folder(spark, label))


def current_files(spark: SparkSession, folder: str, pipeline: str | None = None) -> DataFrame:
    """The current delivery of every (pipeline, file name): pipeline_name, file_name, content,
    modified_at, file_id."""
    d = read_table(spark, folder, "source_files")
    if pipeline is not None:
        d = d.where(F.col("pipeline_name") == pipeline)
    return dl.current_deliveries(d).select(*NAME_KEYS, "content", "modified_at", "file_id")


def seeded_lake(spark: SparkSession, folder: str, label: str, pipeline: str) -> pl.Lake:
    """A lake holding the given customer table and ledger, with the pipeline's current files landed."""
    lake = new_lake(spark, label)
    seed(lake.table(CUSTOMER), read_table(spark, folder, "silver_customers"))
    seed(lake.ledger(), lg.latest_entries(read_table(spark, folder, "processed_files")))
    pl.land(lake, current_files(spark, folder, pipeline))
    return lake


def _load(lake: pl.Lake, p: pl.Pipeline, force: bool = False) -> pl.LoadReport:
    try:
        return pl.incremental_load(lake, p, force=force)
    except pl.RejectedFiles as rejected:
        return rejected.reports[0]


def customer_feed_run(spark: SparkSession, folder: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """A full run of one pipeline on an empty lake; the customer table afterwards."""
    lake = new_lake(spark, "feed-run")
    p = pl.Pipeline(pipeline, extract=lambda s: current_files(s, folder, pipeline))
    try:
        pl.run(lake, p, maintain=maintenance.maintain)
    except pl.RejectedFiles:
        pass
    return lake.table(CUSTOMER).reopen().read()


def incremental_load(spark: SparkSession, folder: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Load a pipeline's new and changed files into the existing customer table."""
    lake = seeded_lake(spark, folder, "incremental", pipeline)
    _load(lake, pl.Pipeline(pipeline))
    return lake.table(CUSTOMER).reopen().read()


def ledger_record(spark: SparkSession, folder: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """The ledger after one incremental load of a pipeline."""
    lake = seeded_lake(spark, folder, "ledger-record", pipeline)
    _load(lake, pl.Pipeline(pipeline))
    return lake.ledger().reopen().read().select(*pl.LEDGER_SCHEMA.fieldNames())


def rerun_unchanged(spark: SparkSession, folder: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Counts of the second of two back-to-back incremental loads (nothing new to do)."""
    lake = seeded_lake(spark, folder, "rerun", pipeline)
    p = pl.Pipeline(pipeline)
    _load(lake, p)
    second = _load(lake, p)
    return spark.createDataFrame(
        [(pipeline, second.pending, second.written_partitions + second.cleared_partitions, second.ledger_rows_written)],
        "pipeline_name string, pending_files bigint, written_partitions bigint, ledger_rows_written bigint",
    )


def full_reload(spark: SparkSession, folder: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """A forced reload: every current file re-landed and loaded, whatever the ledger says."""
    lake = seeded_lake(spark, folder, "full-reload", pipeline)
    pl.land(lake, current_files(spark, folder, pipeline), force=True)
    _load(lake, pl.Pipeline(pipeline), force=True)
    return lake.table(CUSTOMER).reopen().read()


def quarantine_bad_files(spark: SparkSession, folder: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """Pending files a run rejects, with the reason; they keep their rows and ledger entry."""
    lake = seeded_lake(spark, folder, "quarantine", pipeline)
    report = _load(lake, pl.Pipeline(pipeline))
    if report.verdicts is None:
        return spark.createDataFrame(
            [], "pipeline_name string, file_name string, file_id bigint, reason string, file_version timestamp_ntz"
        )
    ids = current_files(spark, folder, pipeline).select(*NAME_KEYS, "file_id")
    return (
        report.verdicts.where(~F.col("valid"))
        .join(ids, NAME_KEYS)
        .select(*NAME_KEYS, "file_id", "reason", "file_version")
    )


def utc_audit_time(spark: SparkSession, folder: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Ledger rows written by a run in a non-UTC session, with whether processed_at lies within
    the run's UTC start and end."""
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lake = seeded_lake(spark, folder, "audit-time", DEFAULT_PIPELINE)
        start = utc_now()
        report = _load(lake, pl.Pipeline(DEFAULT_PIPELINE))
        end = utc_now()
        written = lake.ledger().reopen().read()
        if report.verdicts is not None:
            loaded = report.verdicts.where("valid").select(*NAME_KEYS)
            written = written.join(loaded, NAME_KEYS, "left_semi")
        else:
            written = written.where(F.lit(False))
        return written.select(
            "file_name",
            "pipeline_name",
            F.col("processed_at").between(ntz_literal(start), ntz_literal(end)).alias("within"),
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def all_sources_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every pipeline's incremental load in turn (ascending by name) over one table and ledger."""
    lake = new_lake(spark, "all-sources")
    seed(lake.table(CUSTOMER), read_table(spark, folder, "silver_customers"))
    seed(lake.ledger(), lg.latest_entries(read_table(spark, folder, "processed_files")))
    pl.land(lake, current_files(spark, folder))
    try:
        pl.load_all(lake, pl.pipelines_in(lake))
    except pl.RejectedFiles:
        pass
    return lake.table(CUSTOMER).reopen().read()


def read_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table written to its location and reopened as a new session would."""
    lake = new_lake(spark, "read-table")
    seed(lake.table(CUSTOMER), read_table(spark, folder, "silver_customers"))
    return lake.table(CUSTOMER).reopen().read()


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger written to its location and reopened."""
    lake = new_lake(spark, "read-ledger")
    seed(lake.ledger(), lg.latest_entries(read_table(spark, folder, "processed_files")))
    return lake.ledger().reopen().read().select(*pl.LEDGER_SCHEMA.fieldNames())


def partitioned_table(spark: SparkSession, folder: str, file_name: str = DEFAULT_PARTITION) -> DataFrame:
    """The rows of one file name, read from that partition only."""
    lake = new_lake(spark, "partition")
    seed(lake.table(CUSTOMER), read_table(spark, folder, "silver_customers"))
    return lake.table(CUSTOMER).reopen().read().where(F.col("file_name") == file_name)


def replace_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after replacing the rows of the valid current files it already holds."""
    lake = new_lake(spark, "replace")
    customers = read_table(spark, folder, "silver_customers")
    table = seed(lake.table(CUSTOMER), customers)
    judged = judged_files(current_files(spark, folder).select(*NAME_KEYS, "content"))
    valid_path = os.path.join(lake.root, "_runs", "valid")
    judged.where("valid").join(customers.select("file_name").distinct(), "file_name", "left_semi").write.parquet(
        valid_path
    )
    valid = spark.read.parquet(valid_path)
    winner = valid.groupBy("file_name").agg(F.max("pipeline_name").alias("pipeline_name"))
    chosen = valid.join(winner, NAME_KEYS, "left_semi")
    rows = parsing.typed_rows(parsing.records(chosen, NAME_KEYS), CUSTOMER)
    replace_files(table, rows, chosen.select("file_name"))
    return table.reopen().read()


def merge_upsert(spark: SparkSession, folder: str, processed_at: dt.datetime = DEFAULT_MERGE_TIME) -> DataFrame:
    """The ledger after merging the latest version of every delivered name."""
    lake = new_lake(spark, "merge")
    ledger = seed(lake.ledger(), lg.latest_entries(read_table(spark, folder, "processed_files")))
    source = (
        read_table(spark, folder, "source_files")
        .groupBy("file_name", "pipeline_name")
        .agg(truncate_to_millis(F.max("modified_at")).alias("file_version"))
        .withColumn("processed_at", ntz_literal(processed_at))
    )
    pl.merge_upsert(ledger, source, ["file_name", "pipeline_name"], ["file_name"])
    return ledger.reopen().read().select(*pl.LEDGER_SCHEMA.fieldNames())


def source_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The current files written as plain source folders and read back: name, size and digest."""
    root = pl.scratch_folder(spark, "source-folders")
    folders.write_folders(current_files(spark, folder), root)
    return folders.file_digests(folders.read_folders(spark, root))


def repair_bronze(lake: pl.Lake, files: DataFrame) -> DataFrame:
    """Land again the files whose landed copy is missing, unreadable or different: names, finding, size and digest.

    The findings are written down first, so a run that is stopped between the two steps can be repeated.
    """
    folder = os.path.join(lake.run_folder(), "faults")
    bronze.faults(files, lake.bronze_root).write.parquet(folder)
    found = lake.spark.read.parquet(folder)
    pl.land(lake, files.join(F.broadcast(found) if found.count() < 100_000 else found, NAME_KEYS, "left_semi"))
    repaired = lake.listing().join(found, NAME_KEYS).select(*NAME_KEYS, "object_path", "finding")
    digests = folders.file_digests(bronze.read_objects(repaired))
    return found.join(digests, NAME_KEYS)


def multi_column_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """lineitem clustered by order and part alike: how many files a filter on one value of either column reads."""
    rows = read_table(spark, folder, "lineitem")
    table = seed(ParquetTable(spark, pl.scratch_folder(spark, "clustered"), rows.schema, ()), rows)
    maintenance.cluster(table, ["l_orderkey", "l_partkey"], files=100)
    found = [maintenance.files_read(table, c).select(F.lit(c).alias("column_name"), "*") for c in ("l_orderkey", "l_partkey")]
    return found[0].union(found[1])


def erase_customers(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Erase customers from all landed files and the customer table: what was cut from each landed file.

    By default those 100 ids go that have the most rows in the table.
    """
    lake = new_lake(spark, "erase")
    customers = read_table(spark, folder, "silver_customers")
    seed(lake.table(CUSTOMER), customers)
    pl.land(lake, current_files(spark, folder))
    if ids is None:
        most = customers.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(100)
        ids = [row["customer_id"] for row in most.collect()]
    return erasure.erase_customers(lake, ids)


def widened_contract_reload(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table rebuilt from all landed files after its contract gained columns.

    A stored table keeps its schema, so the new rows go to a table of their own and the old one stays
    readable. Of files that share a name, the one of the last pipeline by name counts.
    """
    lake = new_lake(spark, "widened")
    old = seed(lake.table(CUSTOMER), read_table(spark, folder, "silver_customers"))
    try:
        replace(lake.table(CUSTOMER_WITH_CONTACTS), location=old.location).create()
    except ValueError as differences:
        log.info("a new table is built: %s", differences)
    pl.land(lake, current_files(spark, folder))
    names = pl.pipelines_in(lake, names_only=True)
    wide = CUSTOMER_WITH_CONTACTS
    try:
        pl.load_all(lake, [pl.Pipeline(n, contract=wide, outputs=(wide,)) for n in names], force=True)
    except pl.RejectedFiles as rejected:
        log.warning("%s", rejected)
    return lake.table(wide).reopen().read()


def _landed(spark: SparkSession, folder: str, label: str) -> pl.Lake:
    lake = new_lake(spark, label)
    pl.land(lake, current_files(spark, folder))
    return lake


def bronze_write(spark: SparkSession, folder: str) -> DataFrame:
    """The current files landed in bronze, then each object gunzipped: name, size and digest."""
    lake = _landed(spark, folder, "bronze-write")
    return folders.file_digests(bronze.read_objects(lake.listing()).drop("error"))


def bronze_read(spark: SparkSession, folder: str) -> DataFrame:
    """The original bytes of every landed object."""
    lake = _landed(spark, folder, "bronze-read")
    return bronze.read_objects(lake.listing()).select(*NAME_KEYS, "content")


def custom_extract(spark: SparkSession, folder: str, pipeline: str | None = None) -> DataFrame:
    """A user extract hook fetching a source's current files, landed by the run."""
    def extract(s: SparkSession) -> DataFrame:
        return current_files(s, folder, pipeline).select(*NAME_KEYS, "content")

    lake = new_lake(spark, "extract")
    files = extract(spark)
    pl.land(lake, files)
    return files


NAMES = Contract("names", "Customer names.", tuple(map(CUSTOMER.column, ("customer_id", "first_name", "last_name"))))
DATES = Contract("dates", "Customer subscription dates.", tuple(map(CUSTOMER.column, ("customer_id", "subscription_date"))))


def names_and_dates_tables(recs: DataFrame) -> list[DataFrame]:
    """Split the customer records into a names frame and a dates frame."""
    rows = parsing.typed_rows(recs, CUSTOMER)
    return [
        rows.select("customer_id", "first_name", "last_name", "file_name"),
        rows.select("customer_id", "subscription_date", "file_name"),
    ]


def load_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Every pipeline's current files loaded into a names table and a dates table."""
    lake = new_lake(spark, "fanout")
    pl.land(lake, current_files(spark, folder))
    pipelines = [
        pl.Pipeline(name, outputs=(NAMES, DATES), transform=names_and_dates_tables)
        for name in pl.pipelines_in(lake, names_only=True)
    ]
    try:
        pl.load_all(lake, pipelines)
    except pl.RejectedFiles:
        pass
    names = lake.table(NAMES).reopen().read()
    dates = lake.table(DATES).reopen().read()
    return names.select(
        F.lit("names").alias("table"),
        "customer_id",
        "first_name",
        "last_name",
        F.lit(None).cast("date").alias("subscription_date"),
        "file_name",
    ).unionByName(
        dates.select(
            F.lit("dates").alias("table"),
            "customer_id",
            F.lit(None).cast("string").alias("first_name"),
            F.lit(None).cast("string").alias("last_name"),
            "subscription_date",
            "file_name",
        )
    )

