"""Clustering by several columns: which files a filter skips."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tidewater.io import read_table
from tidewater.jobs import lake_runs
from tidewater.operators import maintenance
from tidewater.sources.tables import ParquetTable


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_a_filter_on_either_column_skips_most_files(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    found = lake_runs.multi_column_clustering(spark, folder).toPandas()
    values = duckdb.sql(f"""
        SELECT column_name, value, count(*) AS n FROM (
            SELECT unnest(['l_orderkey', 'l_partkey']) AS column_name, unnest([l_orderkey, l_partkey]) AS value
            FROM '{folder}/lineitem.parquet') WHERE value IS NOT NULL GROUP BY ALL""").df()  # fmt: skip
    joined = found.merge(values, on=["column_name", "value"], how="outer")
    assert len(joined) == len(found) and (joined["rows"] == joined["n"]).all()
    total = read_table(spark, folder, "lineitem").count()
    assert (found["files"] >= 64).all() and (found["files_read"] >= 1).all()
    extra = found["files_read"] / found["files"] - found["rows"] / total
    assert (extra.groupby(found["column_name"]).mean() < 0.25).all()


def test_clustering_keeps_rows_of_all_types(spark, tmp_path):
    rows = [(k % 50, f"é{k % 9}" if k % 11 else None, dt.date(2024, 1, 1) + dt.timedelta(k % 40)) for k in range(2000)]
    frame = spark.createDataFrame(rows, "n int, t string, d date")
    table = ParquetTable(spark, str(tmp_path / "t"), frame.schema, ()).create()
    table.replace_partitions(frame)
    maintenance.cluster(table, ["n", "t", "d"], files=27)
    stored = table.reopen().read()
    assert stored.count() == 2000 and stored.exceptAll(frame).isEmpty()
    files = stored.groupBy(F.col("_metadata.file_path")).agg(F.count("*").alias("rows"), F.count_distinct("n").alias("n"))
    spread = files.agg(F.count("*"), F.max("rows"), F.avg("n")).first()
    assert spread[0] >= 20 and spread[1] < 400 and spread[2] < 35


def test_binary_search_counts_bounds(spark):
    bounds = [1.0, 2.0, 2.0, 5.0, 9.0]
    values = [None, 0.0, 1.0, 2.0, 3.0, 9.0, 10.0]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    found = frame.select(maintenance.values_up_to(F.col("v"), bounds), maintenance.values_up_to(F.col("v"), bounds, False)).collect()
    plain = [(sum(b <= v for b in bounds), sum(b < v for b in bounds)) if v is not None else (0, 0) for v in values]
    assert [tuple(r) for r in found] == plain
