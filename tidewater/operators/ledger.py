"""The ledger of processed files and the bronze listing, as DataFrames keyed by (pipeline, file).

The ledger records, per (file_name, pipeline_name), the bronze version last loaded. Change
detection is one join of the listing with the ledger: a file is pending when it is unknown or
strictly newer. Equal and older versions are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import seconds_between, truncate_to_millis

KEYS = ["pipeline_name", "file_name"]
LEDGER_COLUMNS = ["file_name", "pipeline_name", "file_version", "processed_at"]


def regular_files(listing: DataFrame) -> DataFrame:
    """Entries of a bronze listing that are files, with their version (mtime to the millisecond)."""
    return listing.where(~F.col("is_dir")).withColumn("file_version", truncate_to_millis(F.col("modified_at")))


def latest_entries(ledger: DataFrame) -> DataFrame:
    """One ledger row per key: the greatest version (repeated copies collapse into one)."""
    return ledger.groupBy(*KEYS).agg(
        F.max("file_version").alias("file_version"), F.max("processed_at").alias("processed_at")
    )


def pending(versions: DataFrame, ledger: DataFrame, pipeline: str | None = None) -> DataFrame:
    """Files unknown to the ledger or strictly newer than its version, with previous_version.

    `versions` has pipeline_name, file_name and file_version (plus any other columns, kept).
    """
    entries = latest_entries(ledger).select(*KEYS, F.col("file_version").alias("previous_version"))
    if pipeline is not None:
        versions = versions.where(F.col("pipeline_name") == pipeline)
        entries = entries.where(F.col("pipeline_name") == pipeline)
    joined = versions.join(entries, KEYS, "left")
    return joined.where(
        F.col("previous_version").isNull() | (F.col("file_version") > F.col("previous_version"))
    )


def lookup(probes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every probe with the ledger's version of its (pipeline, file), null when never processed."""
    return probes.join(latest_entries(ledger).select(*KEYS, "file_version"), KEYS, "left")


def version_of(ledger: DataFrame, pipeline: str, file_name: str):
    """The last processed version of one file of one pipeline, or None when never processed.

    For callers asking about a single file; loads compare whole listings with `pending`. The
    pipeline filter prunes the ledger to one partition and the name filter reaches the scan.
    """
    hit = ledger.where((F.col("pipeline_name") == pipeline) & (F.col("file_name") == file_name))
    return hit.agg(F.max("file_version").alias("file_version")).first()["file_version"]


def backlog(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per pipeline with files in bronze: how many files and bytes wait, new or changed."""
    files = regular_files(listing)
    waiting = pending(files, ledger)
    per_pipeline = waiting.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("pending"),
        F.sum("size_bytes").cast("bigint").alias("pending_bytes"),
        F.count_if(F.col("previous_version").isNull()).cast("bigint").alias("new_files"),
        F.count_if(F.col("previous_version").isNotNull()).cast("bigint").alias("changed_files"),
        F.min("file_version").alias("oldest_pending"),
    )
    return (
        files.select("pipeline_name")
        .distinct()
        .join(per_pipeline, "pipeline_name", "left")
        .select(
            "pipeline_name",
            F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
            F.coalesce("pending_bytes", F.lit(0)).cast("bigint").alias("pending_bytes"),
            F.coalesce("new_files", F.lit(0)).cast("bigint").alias("new_files"),
            F.coalesce("changed_files", F.lit(0)).cast("bigint").alias("changed_files"),
            "oldest_pending",
        )
    )


def orphans(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger entries whose bronze file no longer exists."""
    present = regular_files(listing).select(*KEYS)
    return latest_entries(ledger).join(present, KEYS, "left_anti").select(
        "file_name", "pipeline_name", "file_version"
    )


def stale_versions(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bronze files older than the version already loaded, which loading skips."""
    entries = latest_entries(ledger).select(*KEYS, F.col("file_version").alias("ledger_version"))
    return (
        regular_files(listing)
        .join(entries, KEYS)
        .where(F.col("ledger_version") > F.col("file_version"))
        .select(
            *KEYS,
            F.col("file_version").alias("bronze_version"),
            "ledger_version",
            F.timestamp_diff("MILLISECOND", F.col("file_version"), F.col("ledger_version")).alias("lag_ms"),
        )
    )


def unrecorded(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bronze files the ledger has never seen, with size, version and whether they are empty."""
    return (
        regular_files(listing)
        .join(latest_entries(ledger).select(*KEYS), KEYS, "left_anti")
        .select(
            "object_path",
            "size_bytes",
            F.col("file_version").alias("version"),
            (F.col("size_bytes") == 0).alias("empty"),
        )
    )


def namespace_collisions(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """File names used by two or more pipelines across the bronze store and the ledger."""
    names = regular_files(listing).select(*KEYS).unionByName(ledger.select(*KEYS))
    per_name = names.groupBy("file_name").agg(F.collect_set("pipeline_name").alias("ps"))
    ledger_rows = ledger.groupBy("file_name").agg(F.count(F.lit(1)).alias("ledger_rows"))
    return (
        per_name.where(F.size("ps") >= 2)
        .join(ledger_rows, "file_name", "left")
        .select(
            "file_name",
            F.size("ps").cast("bigint").alias("pipelines"),
            F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
            F.array_join(F.array_sort("ps"), ",").alias("pipeline_list"),
        )
    )


def bronze_usage(listing: DataFrame) -> DataFrame:
    """Per pipeline folder: files, bytes, empty files, sub-folders and the newest file time."""
    is_file = ~F.col("is_dir")
    return listing.groupBy("pipeline_name").agg(
        F.count_if(is_file).cast("bigint").alias("files"),
        F.sum(F.when(is_file, F.col("size_bytes"))).cast("bigint").alias("bytes"),
        F.count_if(is_file & (F.col("size_bytes") == 0)).cast("bigint").alias("empty_files"),
        F.count_if(F.col("is_dir")).cast("bigint").alias("folders"),
        F.max(F.when(is_file, F.col("modified_at"))).alias("newest"),
    )


def freshness(ledger: DataFrame) -> DataFrame:
    """Per pipeline: ledger rows, last load, newest version and the longest version-to-load delay."""
    return ledger.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("processed_at").alias("last_processed"),
        F.max("file_version").alias("newest_version"),
        F.max(seconds_between(F.col("file_version"), F.col("processed_at"))).alias("max_delay_s"),
    )
