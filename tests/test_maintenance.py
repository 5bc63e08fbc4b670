"""Vacuum, compaction and clustering on a small table built by the test."""

import datetime as dt
import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import lake_runs
from tidewater.operators import maintenance
from tidewater.operators.contract import CUSTOMER
from tidewater.plans.pipeline import delete_rows, in_partitions, merge_upsert
from tidewater.sources.tables import ParquetTable, seed

ROWS = [
    ("AAAAAAAAAAAAAAA", "Ann", "Lee", dt.date(2021, 1, 2), "a'b c%.csv"),
    ("BBBBBBBBBBBBBBB", "Bo", "Ray", dt.date(2021, 1, 3), "a'b c%.csv"),
    ("CCCCCCCCCCCCCCC", "Cy", "Doe", dt.date(2021, 1, 4), "x:y.csv"),
    ("DDDDDDDDDDDDDDD", "Di", "Fox", dt.date(2021, 1, 5), "0012345"),
]
SCHEMA = "customer_id string, first_name string, last_name string, subscription_date date, file_name string"


def _table(spark, label):
    lake = lake_runs.new_lake(spark, label)
    table = lake.table(CUSTOMER).create()
    table.replace_partitions(spark.createDataFrame(ROWS, SCHEMA).repartition(3))
    return table


def _plant(path, when):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"left over")
    ts = when.replace(tzinfo=dt.UTC).timestamp()
    os.utime(path, (ts, ts))


def test_vacuum_removes_only_old_unreferenced_files(spark):
    table = _table(spark, "vacuum")
    root = table.location
    now = dt.datetime(2025, 6, 24)
    old, fresh = now - dt.timedelta(days=30), now - dt.timedelta(hours=1)
    partition = [d for d in os.listdir(root) if d.startswith("file_name=a")][0]
    # Leftovers of failed or replaced writes: Spark ignores hidden and underscore-prefixed
    # entries, so these are never table data.
    planted_old = [
        os.path.join(root, "_temporary", "0", "part-00000.snappy.parquet"),
        os.path.join(root, partition, ".part-99999.crc"),
        os.path.join(root, partition, "_temporary", "attempt_1", "part-00001.snappy.parquet"),
    ]
    planted_fresh = [os.path.join(root, partition, "_temporary", "attempt_2", "part-00002.snappy.parquet")]
    for p in planted_old:
        _plant(p, old)
    for p in planted_fresh:
        _plant(p, fresh)
    live = set()
    for path in table.read().inputFiles():
        local = path[len("file:") :] if path.startswith("file:") else path
        live.add(unquote(local))

    dry = {r["path"] for r in maintenance.vacuum(table, retention_hours=168, dry_run=True, now=now).collect()}
    assert set(planted_old) <= dry
    assert not dry & set(planted_fresh)
    assert not dry & live
    maintenance.vacuum(table, retention_hours=168, dry_run=False, now=now)
    assert not any(os.path.exists(p) for p in planted_old)
    assert all(os.path.exists(p) for p in planted_fresh)
    assert sorted(tuple(r) for r in table.reopen().read().select(*CUSTOMER.names, "file_name").collect()) == sorted(ROWS)


def test_compact_keeps_rows_and_leaves_one_file(spark):
    table = _table(spark, "compact")
    before = sorted(tuple(r) for r in table.read().collect())
    maintenance.compact(table)
    layout = {r["file_name"]: (r["rows"], r["files"]) for r in maintenance.partition_layout(table.reopen()).collect()}
    assert layout == {"a'b c%.csv": (2, 1), "x:y.csv": (1, 1), "0012345": (1, 1)}
    assert sorted(tuple(r) for r in table.read().collect()) == before


def test_cluster_sorts_within_files(spark):
    table = _table(spark, "cluster")
    maintenance.cluster(table, ["customer_id"])
    got = {r["file_name"]: r["overlaps"] for r in maintenance.overlapping_file_pairs(table.reopen(), "customer_id").collect()}
    assert set(got.values()) == {0}
    assert table.read().where(F.col("file_name") == "0012345").count() == 1


def test_old_live_files_survive_a_vacuum(spark, tmp_path):
    """Data files past the retention period stay as long as readers see them, with their checksums."""
    rows = spark.createDataFrame([(1, "a b%.csv"), (2, "_x.csv"), (3, None)], "n long, file_name string")
    table = ParquetTable(spark, str(tmp_path / "old"), rows.schema, ("file_name",))
    table.create()
    table.replace_partitions(rows)
    before = sorted(str(r) for r in table.read().collect())
    for base, _, names in os.walk(tmp_path / "old"):
        for name in names:
            os.utime(os.path.join(base, name), (1, 1))
    maintenance.vacuum(table, retention_hours=168, dry_run=False)
    maintenance.compact(table)
    maintenance.vacuum(table, retention_hours=168, dry_run=False)
    assert sorted(str(r) for r in table.reopen().read().collect()) == before


def test_a_failed_rewrite_keeps_the_staged_rows(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "a")], "n long, file_name string")
    table = ParquetTable(spark, str(tmp_path / "t"), rows.schema, ("file_name",))
    table.create()
    table.replace_partitions(rows)

    def broken(self, rows):
        raise OSError("disk full")

    monkeypatch.setattr(ParquetTable, "replace_partitions", broken)
    with pytest.raises(RuntimeError, match="kept in"):
        maintenance.cluster(table, ["n"])
    staged = [p for p in os.listdir(tmp_path) if p.startswith("_staging-")]
    assert spark.read.parquet(str(tmp_path / staged[0])).count() == 1


def test_a_merge_keeps_other_rows_of_the_null_partition(spark, tmp_path):
    schema = "n long, file_name string"
    rows = spark.createDataFrame([(1, None), (2, "a")], schema)
    table = ParquetTable(spark, str(tmp_path / "m"), rows.schema, ("file_name",))
    table.create()
    table.replace_partitions(rows)
    merge_upsert(table, spark.createDataFrame([(9, None)], schema), ["n"])
    assert {(r.n, r.file_name) for r in table.reopen().read().collect()} == {(1, None), (2, "a"), (9, None)}


def test_a_second_compaction_rewrites_nothing(spark, tmp_path):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.when(F.col("id") % 4 > 0, "a+b c").alias("file_name"))
    table = ParquetTable(spark, str(tmp_path / "c"), rows.schema, ("file_name",))
    table.create()
    table.replace_partitions(rows.repartition(20))
    assert maintenance.compact(table, target_bytes=300_000) == 2
    assert maintenance.compact(table, target_bytes=300_000) == 0
    assert table.read().exceptAll(rows).isEmpty() and table.read().count() == 20_000


def test_a_stored_table_keeps_its_schema_and_shows_new_partitions(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "n long, file_name string")
    table = ParquetTable(spark, str(tmp_path / "s"), rows.schema, ("file_name",))
    table.create()
    table.replace_partitions(rows)
    rows.select("n").write.parquet(str(tmp_path / "s" / "file_name=b"))  # as another session would
    assert table.create().read().count() == 2
    wider = spark.createDataFrame([], "n long, more string, file_name string").schema
    with pytest.raises(ValueError, match="more string"):
        ParquetTable(spark, table.location, wider, ("file_name",)).create()


@pytest.mark.parametrize("parts", [(), ("a",), ("a", "b")])
def test_merge_delete_and_compact_work_on_any_layout(spark, tmp_path, parts):
    fields = "k int, v string, a string, b int"
    schema = spark.createDataFrame([], fields).schema
    table = ParquetTable(spark, str(tmp_path / "t"), schema, parts).create()
    rows = {k: (k, f"v{k}", None if k % 7 == 0 else f"a'{k % 3}", k % 2) for k in range(40)}
    table.replace_partitions(spark.createDataFrame(list(rows.values()), schema).repartition(4))
    changed = {k: (k, "new", "moved", 5) for k in range(35, 45)}
    assert merge_upsert(table, spark.createDataFrame(list(changed.values()), schema), ["k"]) == 10
    rows |= changed

    def stored():
        return {r.k: (r.k, r.v, r.a, r.b) for r in table.reopen().read().collect()}

    assert stored() == rows
    delete_rows(table, F.col("a").isNull() | (F.col("k") > 42))
    rows = {k: r for k, r in rows.items() if r[2] is not None and k <= 42}
    assert stored() == rows
    table.replace_partitions(spark.createDataFrame(list(rows.values()), schema).repartition(3))
    assert maintenance.compact(table) > 0
    assert stored() == rows
    assert maintenance.maintain(table) == (0, 0)


def test_tasks_share_the_listing_of_a_table(spark, shares):
    table = _table(spark, "listing")
    assert maintenance.list_files(table).where("not leftover").count() and shares[-1] > 1


def test_tasks_share_a_large_partition_after_a_deletion(spark, tmp_path, uncoalesced):
    table = ParquetTable(spark, str(tmp_path / "t"), spark.createDataFrame([], "id bigint, part string").schema, ("part",)).create()
    table.replace_partitions(spark.range(1000).selectExpr("id", "'all' as part").coalesce(1))
    delete_rows(table, F.col("id") < 10)
    assert sorted(r.id for r in table.read().collect()) == list(range(10, 1000))
    assert len(table.read().inputFiles()) > 1


def test_a_large_partition_is_picked_where_it_is_read(spark):
    rows = spark.range(100).selectExpr("id", "if(id < 90, null, 'b') as part")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = in_partitions(rows, rows.where("id = 0").select("part").distinct(), ["part"])
        plan = picked._jdf.queryExecution().executedPlan().toString()
        assert picked.count() == 90 and "SortMergeJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tasks_put_the_files_of_a_write_into_place(spark, tmp_path, shares):
    """Partitions whose names need escapes, an old file and a leftover: all new files are moved by several tasks."""
    names = ["a b", "x:y=%[1]'*?.csv", "0012345", "", None, "ü{}^\\#/\""]
    rows = spark.createDataFrame([(n, name) for n in range(30) for name in names], "n long, name string")
    table = ParquetTable(spark, str(tmp_path / "t"), rows.schema, ("name",)).create()
    _plant(str(tmp_path / "t" / "name=a b" / "_temporary" / "left"), dt.datetime(2025, 1, 1))
    for _ in range(2):
        table.replace_partitions(rows.repartition(3), [F.desc("n")])
    assert shares[-1] >= spark.sparkContext.defaultParallelism  # the tasks that move files
    expected = sorted((n, name or "") for n in range(30) for name in names)
    for found in (table.read(), table.reopen().read()):
        assert sorted((r["n"], r["name"] or "") for r in found.collect()) == expected
    assert (tmp_path / "t" / "name=a b" / "_temporary" / "left").exists()
    assert not [name for name in os.listdir(tmp_path / "t") if name.startswith(".")]
    file = next(p for p in (tmp_path / "t" / "name=0012345").iterdir() if p.name.startswith("part-"))
    numbers = [r["n"] for r in spark.read.parquet(str(file)).collect()]
    assert numbers == sorted(numbers, reverse=True)
    table.replace_partitions(spark.createDataFrame([(7, "a b")], rows.schema))
    assert [r["n"] for r in table.read().where("name = 'a b'").collect()] == [7]


def test_a_new_table_gets_few_files_from_scattered_rows(spark, tmp_path):
    rows = spark.range(400).selectExpr("id", "concat('p', id % 5) as part").repartition(8)
    table = seed(ParquetTable(spark, str(tmp_path / "t"), rows.schema, ("part",)), rows)
    assert [(r["rows"], r["files"]) for r in maintenance.partition_layout(table).collect()] == [(80, 1)] * 5
