"""Files read in pieces get the same verdicts and rows as files read whole."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import lake_runs
from tidewater.jobs.document_files import DOCUMENTS, load_document_files
from tidewater.operators.contract import CUSTOMER
from tidewater.plans import pipeline as pl
from tidewater.sources import bronze

HEAD = "doc_id,text,lang,source,n_chars\n"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pieces_give_what_whole_files_give(spark, data_dir, tables, monkeypatch):
    monkeypatch.setattr(bronze.read_pieces, "__defaults__", (200,))
    folder, name = f"{data_dir}/{tables}", lake_runs.DEFAULT_PIPELINE
    found = []
    for limit in (32 << 20, 0):
        lake = lake_runs.new_lake(spark, "pieces")
        pl.land(lake, lake_runs.current_files(spark, folder, name))
        report = pl.incremental_load(lake, pl.Pipeline(name, large_file_bytes=limit), raise_on_invalid=False)
        found.append((report.rejected, report.loaded, lake.table(CUSTOMER).reopen().read()))
    (*whole, rows), (*pieces, others) = found
    assert whole == pieces and whole[0] and whole[1]
    assert rows.exceptAll(others).isEmpty() and others.exceptAll(rows).isEmpty()


def test_record_numbers_run_on_over_pieces(spark, monkeypatch):
    monkeypatch.setattr(bronze.read_pieces, "__defaults__", (50,))
    lake = lake_runs.new_lake(spark, "numbers")
    body = "".join(f'{k},"line\n{k}",,,\n' for k in range(100))
    pl.land(lake, spark.createDataFrame([("p", "a.csv", (HEAD + body).encode())], "pipeline_name string, file_name string, content binary"))
    pending = lake.listing().withColumn("file_version", F.col("modified_at"))
    staged = pl.stage(lake, pl.Pipeline("p", DOCUMENTS, large_file_bytes=0), pending, lake.run_folder())
    assert sorted((r.record_no, r.tokens[0]) for r in staged.collect()) == [(k + 1, str(k)) for k in range(100)]


def test_a_bad_end_keeps_all_rows_out(spark, tmp_path):
    good = HEAD + '1,"a, ""b""\r\nc",,"",3\n' + ',,,,\n'.replace(",", "2,", 1)
    texts = {"good.csv": good, "wide.csv": good + "3,,,,,\n", "null.csv": good + ",x,,,\n", "empty.csv": "", "header.csv": HEAD.strip()}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    files = [("p", name, os.path.join(tmp_path, name)) for name in texts]
    frame = spark.createDataFrame(files, "pipeline_name string, file_name string, source_path string")
    lake = lake_runs.new_lake(spark, "bad-end")
    report = load_document_files(lake, frame, "p")
    assert report.rejected == [("empty.csv", "missing_column"), ("null.csv", "null_value"), ("wide.csv", "bad_width")]
    rows = lake.table(DOCUMENTS).reopen().read().orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 'a, "b"\r\nc', None, "", 3, "good.csv"), (2, None, None, None, None, "good.csv")]
    assert {r.file_name for r in lake.ledger().read().collect()} == {"good.csv", "header.csv"}
    assert load_document_files(lake, frame, "p").loaded == 0  # the same bytes aren't landed again


def test_a_damaged_large_file_is_rejected(spark):
    lake = lake_runs.new_lake(spark, "damaged")
    text = (HEAD + "1,x,,,\n" * 100_000).encode()
    pl.land(lake, spark.createDataFrame([("p", "cut.csv", text)], "pipeline_name string, file_name string, content binary"))
    landed = lake.listing().first().object_path
    os.truncate(landed, os.path.getsize(landed) // 2)
    report = pl.incremental_load(lake, pl.Pipeline("p", DOCUMENTS, (DOCUMENTS,), large_file_bytes=0), raise_on_invalid=False)
    assert report.loaded == 0 and report.rejected[0][1].startswith("unreadable: EOFError")


def test_records_of_a_large_file_never_meet_in_one_task(spark):
    lake = lake_runs.new_lake(spark, "apart")
    pl.land(lake, spark.createDataFrame([("p", "a.csv", (HEAD + "1,x,,,\n").encode())], "pipeline_name string, file_name string, content binary"))
    pending = lake.listing().withColumn("file_version", F.col("modified_at"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staged = pl.stage_in_pieces(pl.Pipeline("p", DOCUMENTS), pending, lake.run_folder())
        plan = staged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_large_files_records_are_not_judged_again_when_read(spark, monkeypatch):
    monkeypatch.setattr(bronze.read_pieces, "__defaults__", (20,))
    lake = lake_runs.new_lake(spark, "judged-once")
    texts = {"good.csv": "1,x,,,\n" * 9, "bad.csv": "1,x,,,\n" * 9 + ",x,,,\n" * 9 + "1,x\n", "header.csv": ""}
    files = [("p", name, (HEAD + text).encode()) for name, text in texts.items()]
    pl.land(lake, spark.createDataFrame(files, "pipeline_name string, file_name string, content binary"))
    pending = lake.listing().withColumn("file_version", F.col("modified_at"))
    staged = pl.stage_in_pieces(pl.Pipeline("p", DOCUMENTS), pending, lake.run_folder())
    assert "Aggregate" not in staged._jdf.queryExecution().executedPlan().toString()
    verdicts = {tuple(r) for r in staged.select("file_name", "valid", "reason").distinct().collect()}
    assert verdicts == {("good.csv", True, None), ("bad.csv", False, "bad_width"), ("header.csv", True, None)}
