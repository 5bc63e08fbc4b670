"""Continuous ingestion of deliveries with Structured Streaming.

Deliveries (file_id, pipeline_name, file_name, modified_at, received_at, content) arrive as a
stream. Every micro-batch is applied with foreachBatch in one idempotent step per table:

* the batch's last arrival of each file name is landed in bronze (the folder's new state);
* among the batch's valid deliveries of a name, the one with the greatest version (earliest
  arrival among equals) replaces the name's rows when it is strictly newer than the ledger's
  version, and the ledger is upserted after the table write.

A name therefore ends with the rows of its earliest-received valid delivery among those with the
greatest valid version, however the arrivals are grouped into batches. Progress is kept in the
query's checkpoint; a batch replayed after a failure rewrites the same partitions and ledger rows.
"""

from __future__ import annotations

import contextlib
import os
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.times import micros_of
from tidewater.operators.deliveries import current_deliveries, with_ids
from tidewater.plans import pipeline as pl
from tidewater.sources import bronze

NAME_KEYS = ["pipeline_name", "file_name"]


def apply_batch(
    lake: pl.Lake, pipeline: pl.Pipeline, batch: DataFrame, before_ledger: Callable[[], None] | None = None
) -> int:
    """Land and load one micro-batch of deliveries of `pipeline`; returns names loaded."""
    spark = lake.spark
    pl.init_tables(lake, pipeline)
    mine = batch.where(F.col("pipeline_name") == pipeline.name)
    folder = lake.run_folder()
    files = mine.select("file_id", *NAME_KEYS, "modified_at", "received_at", "content")
    files = files.repartition("file_id")  # a batch may lie in a few large blocks, but all tasks share the parsing
    pl.judged_files(files, pipeline.contract).write.parquet(os.path.join(folder, "judged"))
    judged = spark.read.parquet(os.path.join(folder, "judged"))

    bronze.land(current_deliveries(mine).select(*NAME_KEYS, "content", "modified_at"), lake.bronze_root)

    valid = judged.where("valid")
    rank = F.struct("file_version", (-micros_of(F.col("received_at"))).alias("r"), (-F.col("file_id")).alias("i"))
    winners = valid.groupBy(*NAME_KEYS).agg(F.max(rank)["i"].alias("_neg_id"))
    best = with_ids(valid, winners.select((-F.col("_neg_id")).alias("file_id")))
    return pl.load_judged(lake, pipeline, best, before_ledger).loaded


@contextlib.contextmanager
def adaptive_as(spark: SparkSession, stream: SparkSession) -> Iterator[None]:
    """Let a batch's own jobs use adaptive execution if the session does.

    Spark turns it off for a stream, whose state needs a fixed number of partitions. A small batch would then be dealt
    to as many tasks, and written as many files, as the largest one.
    """
    key = "spark.sql.adaptive.enabled"
    before = stream.conf.get(key)
    stream.conf.set(key, spark.conf.get(key))
    try:
        yield
    finally:
        stream.conf.set(key, before)


def start_ingest(
    lake: pl.Lake,
    pipeline: pl.Pipeline,
    deliveries: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    before_ledger: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the ingest of a streaming deliveries frame; progress is kept under `checkpoint`.

    `before_ledger`, when given, is called with the batch id between a batch's table writes and
    its ledger write (an audit or test hook).
    """

    def each(df: DataFrame, batch_id: int) -> None:
        hook = (lambda: before_ledger(batch_id)) if before_ledger is not None else None
        with adaptive_as(lake.spark, df.sparkSession):
            apply_batch(lake, pipeline, df, hook)

    writer = (
        deliveries.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest_{pipeline.name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
