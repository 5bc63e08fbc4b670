"""Streaming ingest, stream monitors and the daily replay against the plain-Python model."""

import brute
from compare import bag
from tidewater.io import read_table
from tidewater.jobs import lake_runs
from tidewater.operators import parsing
from tidewater.operators.contract import CUSTOMER
from tidewater.plans import pipeline as pl
from tidewater.streaming import ingest, monitors

PIPELINE = "CrmCustomerPipeline"


def table_bag(df):
    return bag(tuple(r) for r in df.select(*CUSTOMER.names, "file_name").collect())


def test_all_tasks_share_a_batch_read_from_one_block(spark, data_dir, shares, uncoalesced, monkeypatch):
    judge, parsed = pl.judged_files, []
    monkeypatch.setattr(pl, "judged_files", lambda files, *more: parsed.append(files.rdd.getNumPartitions()) or judge(files, *more))
    batch = read_table(spark, f"{data_dir}/sf0.001", "source_files").coalesce(1)
    ingest.apply_batch(lake_runs.new_lake(spark, "one-block"), pl.Pipeline(PIPELINE), batch)
    assert parsed == [8] and shares[0] == 8


def test_all_tasks_share_the_verdicts_of_one_block(spark, data_dir, uncoalesced, monkeypatch):
    parse, parsed = parsing.parse_files, []
    monkeypatch.setattr(parsing, "parse_files", lambda files, *more: parsed.append(files.rdd.getNumPartitions()) or parse(files, *more))
    batch = read_table(spark, f"{data_dir}/sf0.001", "source_files").coalesce(1)
    assert monitors.validation_partials(batch).count() and parsed == [8]


def test_a_small_batch_is_written_in_few_files(spark, tmp_path, monkeypatch):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    spark.range(20).write.parquet(source)
    monkeypatch.setattr(ingest, "apply_batch", lambda lake, pipeline, batch, hook: batch.repartition("id").write.parquet(out))
    stream = spark.readStream.schema("id long").parquet(source)
    ingest.start_ingest(lake_runs.new_lake(spark, "small"), pl.Pipeline("P"), stream, str(tmp_path / "progress")).awaitTermination()
    assert len(spark.read.parquet(out).inputFiles()) == 1
