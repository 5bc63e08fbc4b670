"""Jobs that compare the customer table with the deliveries behind it, over time and file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.times import truncate_to_millis
from tidewater.io import read_table
from tidewater.jobs import lake_runs
from tidewater.jobs.intake import judged_files
from tidewater.operators import parsing
from tidewater.operators.contract import CUSTOMER
from tidewater.operators.deliveries import NAME_KEYS, with_ids

ROW = [*CUSTOMER.names, "file_name"]


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which attributes every customer had from when to when, by all valid deliveries.

    A delivery states its customers' attributes at its modification time. Of several statements at one
    time the greatest counts; equal ones in a row form one period, which lasts until the next one.
    """
    files = read_table(spark, folder, "source_files").select("modified_at", "content")
    valid = judged_files(files).where("valid")
    stated = parsing.typed_rows(parsing.records(valid, ["modified_at"]), CUSTOMER, lineage="modified_at")
    stated = stated.withColumnRenamed("file_name", "valid_from")
    at_once = stated.groupBy("customer_id", "valid_from").agg(
        F.max(F.struct("last_name", "first_name", "subscription_date")).alias("held")
    )
    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    before = at_once.withColumn("before", F.lag("held").over(by_time))
    periods = before.where(~F.col("held").eqNullSafe(F.col("before")))
    return periods.select(
        "customer_id", "held.first_name", "held.last_name", "held.subscription_date", "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
    )


def counted_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct whole rows of two tables with how often each holds them: old, new."""
    columns = old.columns
    both = old.withColumn("_new", F.lit(0)).unionByName(new.select(*columns).withColumn("_new", F.lit(1)))
    return both.groupBy(*columns).agg(F.count_if(F.col("_new") == 0).alias("old"), F.sum("_new").alias("new"))


def table_changes(spark: SparkSession, folder: str, pipeline: str = lake_runs.DEFAULT_PIPELINE) -> DataFrame:
    """The customer rows that one incremental load added or removed, and how many copies of each.

    Taking the deletes out of the old table and adding the inserts gives the new one.
    """
    old = read_table(spark, folder, "silver_customers").select(*ROW)
    counted = counted_difference(old, lake_runs.incremental_load(spark, folder, pipeline))
    return counted.where("old != new").select(
        *ROW, F.when(F.col("new") > F.col("old"), "insert").otherwise("delete").alias("change"),
        F.abs(F.col("new") - F.col("old")).alias("copies"),
    )


def table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: the rows that the customer table lacks or has beyond the delivery its ledger names.

    Files whose delivery is gone, or was never valid, have no expected rows.
    """
    ledger = read_table(spark, folder, "processed_files").groupBy("file_name").agg(
        F.max(F.struct("processed_at", "pipeline_name", "file_version")).alias("last")
    )
    ledger = ledger.select("file_name", "last.pipeline_name", "last.file_version")
    deliveries = read_table(spark, folder, "source_files")
    version = truncate_to_millis(F.col("modified_at"))
    named = deliveries.select("file_id", *NAME_KEYS, version.alias("file_version")).join(ledger, [*NAME_KEYS, "file_version"])
    judged = judged_files(with_ids(deliveries, named).select("file_id", *NAME_KEYS, "received_at", "content")).where("valid")
    source = judged.groupBy("file_name").agg(F.max(F.struct("received_at", "file_id"))["file_id"].alias("file_id"))
    chosen = judged.join(source, ["file_name", "file_id"], "left_semi")
    expected = parsing.typed_rows(parsing.records(chosen, ["file_name"]), CUSTOMER)
    table = read_table(spark, folder, "silver_customers").select(*ROW)
    counted = counted_difference(table, expected).groupBy("file_name").agg(
        F.sum("old").alias("table_rows"), F.sum("new").alias("expected_rows"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("surplus"),
    )
    files = ledger.select("file_name").union(table.select("file_name")).distinct()
    known = files.join(ledger, "file_name", "left").join(counted, "file_name", "left").join(source, "file_name", "left")
    with_source = [
        F.when(F.col("file_id").isNotNull(), F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
        for c in ("expected_rows", "missing", "surplus")
    ]
    rows = F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows")
    return known.select("file_name", "pipeline_name", "file_version", rows, *with_source)
