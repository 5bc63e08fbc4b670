"""Running aggregates over the delivery stream that count every delivery, however late.

Each micro-batch aggregates only its own rows and writes those partial results to a partition
named by its batch id (rewritten whole if the batch is replayed after a failure, so nothing is
counted twice). The current result re-aggregates the partials, which are few per key. No state
store grows with the stream, and no late delivery is dropped by a watermark.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.times import micros_of, ntz_from_micros
from tidewater.operators import parsing
from tidewater.operators.contract import CUSTOMER

PartialFn = Callable[[DataFrame], DataFrame]


def start_partials(
    deliveries: DataFrame, partial: PartialFn, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write `partial(batch)` of every micro-batch under `folder/batch_id=<id>`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))

    writer = deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per pipeline and hour of arrival: deliveries, bytes and late deliveries of one batch."""
    late = F.col("received_at") > F.col("modified_at") + F.expr("INTERVAL 1 DAY")
    arrived = micros_of(F.col("received_at"))  # date_trunc would go through the session's time zone
    hour = ntz_from_micros(arrived - F.pmod(arrived, F.lit(3_600_000_000)))
    return batch.groupBy("pipeline_name", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.octet_length("content")).cast("bigint").alias("bytes"),
        F.count_if(late).cast("bigint").alias("late"),
    )


def hourly_result(spark: SparkSession, folder: str) -> DataFrame:
    parts = spark.read.parquet(folder)
    return parts.groupBy("pipeline_name", "window_start").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.sum("late").cast("bigint").alias("late"),
    )


def outcome(judged: DataFrame) -> Column:
    return F.coalesce(F.col("reason"), F.lit("valid"))


def validation_partials(batch: DataFrame) -> DataFrame:
    """Per pipeline and outcome ('valid' or the failure reason): deliveries and last arrival."""
    files = batch.select("file_id", "pipeline_name", "received_at", "content").repartition("file_id")  # all tasks parse
    judged = parsing.with_checks(parsing.parse_files(files, CUSTOMER), CUSTOMER)
    return judged.groupBy("pipeline_name", outcome(judged).alias("outcome")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("received_at").alias("last_received")
    )


def validation_result(spark: SparkSession, folder: str) -> DataFrame:
    parts = spark.read.parquet(folder)
    return parts.groupBy("pipeline_name", "outcome").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"), F.max("last_received").alias("last_received")
    )
