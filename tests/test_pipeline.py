"""Incremental loads, reruns, forced reloads and crash recovery against the plain-Python model."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from compare import bag
from tidewater.jobs import lake_runs
from tidewater.operators.contract import CUSTOMER
from tidewater.plans import pipeline as pl

PIPELINE = "CrmCustomerPipeline"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def table_bag(df):
    return bag(tuple(r) for r in df.select(*CUSTOMER.names, "file_name").collect())


def test_incremental_load_matches_model(spark, folder):
    rows, _, _ = brute.incremental_load(folder, PIPELINE)
    assert table_bag(lake_runs.incremental_load(spark, folder)) == bag(rows.elements())


def test_ledger_record_matches_model(spark, folder):
    _, ledger, loaded = brute.incremental_load(folder, PIPELINE)
    before = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    got = {(r["file_name"], r["pipeline_name"]): r for r in lake_runs.ledger_record(spark, folder).collect()}
    assert {k: r["file_version"] for k, r in got.items()} == ledger
    originals = {(r["file_name"], r["pipeline_name"]): r["processed_at"] for r in brute.table(folder, "processed_files")}
    for k, r in got.items():
        if k in loaded:
            assert r["processed_at"] >= before - dt.timedelta(minutes=10)
        else:
            assert r["processed_at"] == originals[k]


def test_rerun_writes_nothing(spark, folder):
    row = lake_runs.rerun_unchanged(spark, folder).collect()[0]
    assert row["written_partitions"] == 0 and row["ledger_rows_written"] == 0


def test_crash_before_ledger_then_retry_converges(spark, folder):
    expected, expected_ledger, _ = brute.incremental_load(folder, PIPELINE)
    lake = lake_runs.seeded_lake(spark, folder, "crash", PIPELINE)

    def crash():
        raise RuntimeError("stopped before the ledger write")

    with pytest.raises(RuntimeError):
        pl.incremental_load(lake, pl.Pipeline(PIPELINE), raise_on_invalid=False, before_ledger=crash)
    fresh = pl.Lake(spark.newSession(), lake.root)
    fresh.table(CUSTOMER).reopen()
    fresh.ledger().reopen()
    pl.incremental_load(fresh, pl.Pipeline(PIPELINE), raise_on_invalid=False)
    assert table_bag(fresh.table(CUSTOMER).read()) == bag(expected.elements())
    got = {(r["file_name"], r["pipeline_name"]): r["file_version"] for r in fresh.ledger().read().collect()}
    assert got == expected_ledger


def test_full_reload_reloads_every_valid_current_file(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = Counter(
        (r["customer_id"], r["first_name"], r["last_name"], r["subscription_date"], r["file_name"])
        for r in brute.table(folder, "silver_customers")
    )
    for (_, name), d in brute.current(brute.table(folder, "source_files"), PIPELINE).items():
        if brute.reason(d["content"]) is None:
            for row in [r for r in rows if r[4] == name]:
                del rows[row]
            rows.update(brute.typed_rows(d["content"], name))
    assert table_bag(lake_runs.full_reload(spark, folder)) == bag(rows.elements())


def test_feed_run_on_empty_lake(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = []
    for (_, name), d in brute.current(brute.table(folder, "source_files"), PIPELINE).items():
        if brute.reason(d["content"]) is None:
            expected.extend(brute.typed_rows(d["content"], name))
    assert table_bag(lake_runs.customer_feed_run(spark, folder)) == bag(expected)


def test_reopened_table_keeps_awkward_names(spark, data_dir):
    folder = f"{data_dir}/odd"
    expected = [
        (r["customer_id"], r["first_name"], r["last_name"], r["subscription_date"], r["file_name"])
        for r in brute.table(folder, "silver_customers")
    ]
    assert table_bag(lake_runs.read_customer_table(spark, folder)) == bag(expected)


def test_utc_audit_time_in_other_zone(spark, data_dir):
    rows = lake_runs.utc_audit_time(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(r["within"] for r in rows)


def test_bronze_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    expected = {k: bytes(d["content"]) for k, d in brute.current(brute.table(folder, "source_files")).items()}
    got = {(r["pipeline_name"], r["file_name"]): bytes(r["content"]) for r in lake_runs.bronze_read(spark, folder).collect()}
    assert got == expected


def test_landing_twice_leaves_identical_objects(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lake = lake_runs.new_lake(spark, "land-twice")
    files = lake_runs.current_files(spark, folder)
    first = pl.land(lake, files)
    times = {r["object_path"]: r["modified_at"] for r in lake.listing().collect()}
    second = pl.land(lake, files)
    assert second["written"] == 0 and second["unchanged"] == first["written"]
    assert {r["object_path"]: r["modified_at"] for r in lake.listing().collect()} == times


def test_source_directory_digests(spark, data_dir):
    import hashlib

    folder = f"{data_dir}/odd"
    expected = [
        (p, n, len(d["content"]), hashlib.md5(d["content"]).hexdigest())
        for (p, n), d in brute.current(brute.table(folder, "source_files")).items()
    ]
    df = lake_runs.source_directory(spark, folder)
    assert bag(tuple(r) for r in df.select("pipeline_name", "file_name", "n_bytes", "md5").collect()) == bag(expected)


def test_merge_rejects_repeated_source_key(spark):
    lake = lake_runs.new_lake(spark, "merge-dupes")
    ledger = lake.ledger().create()
    t = dt.datetime(2024, 1, 1)
    source = spark.createDataFrame(
        [("a.csv", "P", t, t), ("a.csv", "P", t, t)],
        "file_name string, pipeline_name string, file_version timestamp_ntz, processed_at timestamp_ntz",
    )
    with pytest.raises(ValueError):
        pl.merge_upsert(ledger, source, ["file_name", "pipeline_name"])
    assert ledger.read().where(F.lit(True)).count() == 0


def test_header_only_redelivery_clears_its_partition(spark):
    # Made-up deliveries: a file loaded with two rows, then redelivered newer with only a header.
    header = b"Customer Id,First Name,Last Name,Subscription Date\n"
    full = header + b"AAAAAAAAAAAAAAA,Ann,Lee,2021-01-02\nBBBBBBBBBBBBBBB,Bo,Ray,2021-01-03\n"
    other = header + b"CCCCCCCCCCCCCCC,Cy,Doe,2021-01-04\n"
    schema = "pipeline_name string, file_name string, content binary, modified_at timestamp_ntz"
    lake = lake_runs.new_lake(spark, "clear")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    pl.land(lake, spark.createDataFrame([("P", "a'b %.csv", full, t1), ("P", "keep.csv", other, t1)], schema))
    pl.incremental_load(lake, pl.Pipeline("P"))
    assert lake.table(CUSTOMER).read().count() == 3
    pl.land(lake, spark.createDataFrame([("P", "a'b %.csv", header, t2)], schema))
    report = pl.incremental_load(lake, pl.Pipeline("P"))
    assert report.cleared_partitions == 1
    rows = lake.table(CUSTOMER).reopen().read().collect()
    assert [(r["customer_id"], r["file_name"]) for r in rows] == [("CCCCCCCCCCCCCCC", "keep.csv")]


def test_merge_moves_row_between_partitions(spark):
    # Made-up ledger rows: the key (a.csv, P) moves from pipeline partition P to nowhere else, so
    # use a table partitioned by a value column to see a matched row change partition.
    from pyspark.sql.types import StringType, StructField, StructType

    from tidewater.sources.tables import ParquetTable

    lake = lake_runs.new_lake(spark, "merge-move")
    schema = StructType([StructField("k", StringType()), StructField("v", StringType()), StructField("part", StringType())])
    table = ParquetTable(spark, lake.silver_root + "/moves", schema, ("part",)).create()
    table.replace_partitions(spark.createDataFrame([("1", "a", "x"), ("2", "b", "x"), ("3", "c", "y")], schema))
    source = spark.createDataFrame([("1", "a2", "z"), ("3", "c2", "z"), ("4", "d", "x")], schema)
    pl.merge_upsert(table, source, ["k"])
    got = sorted(tuple(r) for r in table.reopen().read().select("k", "v", "part").collect())
    assert got == [("1", "a2", "z"), ("2", "b", "x"), ("3", "c2", "z"), ("4", "d", "x")]
