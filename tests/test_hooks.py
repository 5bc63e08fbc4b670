"""Hooks of a pipeline: files of other formats, and outputs that break their contract."""

import json
import os

import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.functions import csv_text
from tidewater.jobs import lake_runs
from tidewater.operators.contract import CUSTOMER
from tidewater.operators.deliveries import current_deliveries
from tidewater.operators.parsing import typed_rows
from tidewater.plans import pipeline as pl
from tidewater.sources import bronze

FILES = "pipeline_name string, file_name string, content binary"


def customers(*ids):
    """Made-up customers with these ids."""
    return ("Customer Id,First Name,Last Name,Subscription Date\n" + "".join(f"{i},A,B,2024-01-02\n" for i in ids)).encode()


def test_outputs_of_a_transform_are_checked_per_file(spark):
    def shorten(records):
        rows = typed_rows(records, CUSTOMER)
        return [rows.withColumn("customer_id", F.when(F.col("customer_id") != "x" * 15, F.col("customer_id")))]

    files = spark.createDataFrame([("P", "a.csv", customers("a" * 15)), ("P", "b.csv", customers("b" * 15, "x" * 15))], FILES)
    lake = lake_runs.new_lake(spark, "checked")
    report = pl.run(lake, pl.Pipeline("P", transform=shorten), files, raise_on_invalid=False)
    assert report.rejected == [("b.csv", "null_value")] and report.loaded == 1
    assert [r.file_name for r in lake.table(CUSTOMER).read().collect()] == ["a.csv"]


def test_damaged_copies_are_called_unreadable(spark):
    lake = lake_runs.new_lake(spark, "damaged")
    pl.land(lake, spark.createDataFrame([("P", "a.csv", customers("a" * 15))], FILES))
    with open(f"{bronze.folder_of(lake.bronze_root, 'P')}/{bronze.object_name('a.csv')}", "r+b") as held:
        held.truncate(30)
    report = pl.incremental_load(lake, pl.Pipeline("P"), raise_on_invalid=False)
    assert report.rejected[0][1].startswith("unreadable: ")


def test_current_contents_are_never_shuffled(spark):
    rows = [(k, "P", f"f{k % 3}", k, b"x") for k in (5, 70_000, 32_768, 32_769, 0, 1)]
    files = spark.createDataFrame(rows, "file_id long, pipeline_name string, file_name string, received_at long, content binary")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = current_deliveries(files)
        assert {r.file_id for r in current.collect()} == {70_000, 32_768, 32_769}
        plan = current._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "content" in line]
        assert "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_bare_carriage_return_is_part_of_a_value(spark):
    text = 'a\rb,"c"\r\n"d\r\n",e\rf\ng,h\r'
    row = spark.createDataFrame([(text,)], "text string").select(csv_text.records_of(F.col("text")).alias("r"))
    row = row.select(F.transform("r", lambda x: F.transform(csv_text.tokens_of(x), csv_text.field_value)).alias("r")).first()
    assert row.r == [["a\rb", "c"], ["d\r\n", "e\rf"], ["g", "h\r"]]


def test_text_outputs_are_converted_and_bad_values_reject_their_file(spark):
    def as_text(records):
        rows = typed_rows(records, CUSTOMER).withColumn("subscription_date", F.col("subscription_date").cast("string"))
        spoilt = F.when(F.col("file_name") == "b.csv", F.lit("2024-02-30")).otherwise(F.col("subscription_date"))
        return [rows.withColumn("subscription_date", spoilt).withColumn("note", F.lit("not declared"))]

    files = spark.createDataFrame([("P", "a.csv", customers("a" * 15)), ("P", "b.csv", customers("b" * 15))], FILES)
    lake = lake_runs.new_lake(spark, "converted")
    report = pl.run(lake, pl.Pipeline("P", transform=as_text), files, raise_on_invalid=False)
    assert report.rejected == [("b.csv", "bad_date in subscription_date")]
    assert [(r.file_name, str(r.subscription_date)) for r in lake.table(CUSTOMER).reopen().read().collect()] == [("a.csv", "2024-01-02")]
    assert not [n for run in os.scandir(pl.checkpoint_root(spark) + "/tidewater") if "run-" in run.name for n in os.listdir(run) if n.startswith("output-")]


def test_few_rows_of_a_reader_exist_at_a_time(monkeypatch):
    alive, most = [0], [0]

    class Row(dict):
        def __init__(self, n):
            super().__init__(n=n)
            alive[0] += 1
            most[0] = max(most[0], alive[0])

        def __del__(self):
            alive[0] -= 1

    monkeypatch.setattr(pl, "READER_ROWS", 10)
    kind = pa.list_(pa.struct([("n", pa.int64())]))
    assert pl.one_value((Row(n) for n in range(95)), kind).to_pylist() == [[{"n": n} for n in range(95)]]
    assert most[0] <= 21
    assert pl.one_value(iter(()), kind).to_pylist() == [[]]
