"""Audits of the customer table and of the storage listing of the lake's tables.

All reports are aggregations with map-side partial aggregation, so a file name or customer id that
holds a large share of the rows is combined inside each task before anything is shuffled;
`id_conflicts` does so for frequent ids alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.times import ntz_literal
from tidewater.operators.contract import CUSTOMER

ROW_COLUMNS = [*CUSTOMER.names, "file_name"]


def file_row_counts(table: DataFrame) -> DataFrame:
    """Per file: rows, distinct ids, exact duplicate rows and the subscription date range."""
    per_row = table.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("file_name", "customer_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("subscription_date").alias("lo"),
        F.max("subscription_date").alias("hi"),
    )
    return per_id.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("customer_id").cast("bigint").alias("distinct_ids"),
        (F.sum("n") - F.sum("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.min("lo").alias("first_subscription"),
        F.max("hi").alias("last_subscription"),
    )


def id_conflicts(table: DataFrame) -> DataFrame:
    """Customer ids delivered with two or more distinct (first, last, date) combinations.

    Rows are shuffled once, by id, and counted where they meet. Ids with more rows than a task's usual share are counted
    apart, by their distinct values, so no task gets all rows of a frequent id.
    """
    attributes = ["first_name", "last_name", "subscription_date"]
    rows = table.where(F.col("customer_id").isNotNull())
    tasks = 3 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small ones, as whole rows are sorted twice
    share = max(1e-4, 1 / tasks)  # freqItems takes no smaller one
    frequent = F.col("customer_id").isin(rows.freqItems(["customer_id"], share).first()[0])

    def first(*columns: str) -> Column:
        """1 for one row of each combination that an id has, else 0."""
        alike = Window.partitionBy("customer_id", *columns).orderBy(F.lit(1))
        return (F.row_number().over(alike) == 1).cast("int")

    met = rows.where(~frequent).repartition(tasks, "customer_id").withColumn("file", first("file_name")).drop("file_name")
    met = met.withColumn("variant", first(*attributes))
    few = met.groupBy("customer_id").agg(F.sum("variant").alias("variants"), F.sum("file").alias("files"), F.count("*").alias("rows"))
    many = rows.where(frequent).groupBy("customer_id").agg(
        F.count_distinct(F.struct(*attributes)).alias("variants"),
        F.count_distinct(F.struct("file_name")).alias("files"),  # in a struct, null counts as a value
        F.count("*").alias("rows"),
    )
    return few.union(many).where(F.col("variants") >= 2)


def duplicate_rows(table: DataFrame) -> DataFrame:
    """Whole rows that occur more than once, with their number of copies."""
    return (
        table.groupBy(*ROW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def current_rows(table: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per customer id, from the file with the greatest loaded version.

    A file's version is the greatest ledger version under its name (any pipeline); files without
    one rank last. Within the chosen file the greatest (last, first, date) row wins.
    """
    versions = ledger.groupBy("file_name").agg(F.max("file_version").alias("loaded_version"))
    ranked = table.join(versions, "file_name", "left")
    best = F.max(
        F.struct(
            F.col("loaded_version").isNotNull().alias("has_version"),
            "loaded_version",
            "file_name",
            "last_name",
            "first_name",
            "subscription_date",
        )
    )
    return ranked.groupBy("customer_id").agg(best.alias("b")).select(
        "customer_id",
        "b.first_name",
        "b.last_name",
        "b.subscription_date",
        "b.file_name",
        "b.loaded_version",
    )


def subscriptions_by_month(table: DataFrame) -> DataFrame:
    """Rows and distinct ids per month of subscription."""
    per_id = table.groupBy(F.trunc("subscription_date", "month").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_id.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("customer_id").cast("bigint").alias("distinct_ids")
    )


def approx_distinct_ids(table: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customer ids per file from a mergeable HyperLogLog sketch.

    The sketch keeps exact coupon lists for small files, and with lg_config_k=14 its relative
    standard error is under 1% for large ones.
    """
    return table.groupBy("file_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("bigint").alias("approx_ids")
    )


def partition_stats(files: DataFrame) -> DataFrame:
    """Per table partition: live files, bytes and rows, and dead files and bytes."""
    live = F.col("in_snapshot")
    return (
        files.where(F.col("partition_value").isNotNull())
        .groupBy("table_name", "partition_value")
        .agg(
            F.count_if(live).cast("bigint").alias("live_files"),
            F.coalesce(F.sum(F.when(live, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("live_bytes"),
            F.sum(F.when(live, F.col("row_count"))).cast("bigint").alias("live_rows"),
            F.count_if(~live).cast("bigint").alias("dead_files"),
            F.coalesce(F.sum(F.when(~live, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("dead_bytes"),
        )
    )


def row_reconciliation(files: DataFrame, table: DataFrame, table_name: str = "customers") -> DataFrame:
    """Per partition of a table: rows by file statistics against rows in the table."""
    stats = (
        files.where((F.col("table_name") == table_name) & F.col("in_snapshot") & F.col("partition_value").isNotNull())
        .groupBy(F.col("partition_value").alias("file_name"))
        .agg(
            F.sum("row_count").alias("stat_rows"),
            F.count_if(F.col("row_count").isNull()).alias("unknown_files"),
        )
    )
    rows = table.groupBy("file_name").agg(F.count(F.lit(1)).alias("table_rows"))
    joined = stats.join(rows, "file_name", "full")
    stat_rows = F.coalesce("stat_rows", F.lit(0)).cast("bigint")
    unknown = F.coalesce("unknown_files", F.lit(0)).cast("bigint")
    table_rows = F.coalesce("table_rows", F.lit(0)).cast("bigint")
    return joined.select(
        "file_name",
        stat_rows.alias("stat_rows"),
        unknown.alias("unknown_files"),
        table_rows.alias("table_rows"),
        ((stat_rows == table_rows) | (unknown > 0)).alias("agrees"),
    )


def compaction_candidates(files: DataFrame, target_bytes: int = 100 * 1024 * 1024) -> DataFrame:
    """Partitions holding two or more live data files smaller than the target size."""
    small = files.where(
        F.col("in_snapshot") & F.col("file_path").endswith(".parquet") & (F.col("size_bytes") < target_bytes)
    )
    return (
        small.groupBy("table_name", "partition_value")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("small_files"),
            F.sum("size_bytes").cast("bigint").alias("small_bytes"),
            F.sum("row_count").cast("bigint").alias("known_rows"),
        )
        .where(F.col("small_files") >= 2)
    )


def vacuum_candidates(
    files: DataFrame, as_of: dt.datetime, retention_hours: float = 168.0
) -> DataFrame:
    """Unreferenced files older than the retention period, whatever their name."""
    cutoff = as_of - dt.timedelta(hours=retention_hours)
    return files.where(~F.col("in_snapshot") & (F.col("modified_at") < ntz_literal(cutoff))).select(
        "file_path", "table_name", "size_bytes"
    )
