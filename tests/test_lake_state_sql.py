"""Listing, ledger and table reports against reference SQL run by DuckDB on the same tables."""

import duckdb
import pytest

from compare import assert_same_bag, spark_rows
from tidewater.jobs import lake_state
from tidewater.operators import reports

TABLES = ["bronze_objects", "processed_files", "silver_customers", "table_files"]

CHECKS = {
    "bronze_list": lake_state.REGULAR_BRONZE_FILES_SQL,
    "file_version": lake_state.FILE_VERSIONS_SQL,
    "pending_files": lake_state.PENDING_FILES_SQL,
    "pending_backlog": lake_state.PENDING_BACKLOG_SQL,
    "ledger_lookup": lake_state.LEDGER_LOOKUP_SQL,
    "orphan_ledger_entries": lake_state.ORPHAN_LEDGER_ENTRIES_SQL,
    "stale_bronze_versions": lake_state.STALE_BRONZE_VERSIONS_SQL,
    "unrecorded_bronze_files": lake_state.UNRECORDED_BRONZE_FILES_SQL,
    "namespace_collisions": lake_state.NAMESPACE_COLLISIONS_SQL,
    "bronze_usage": lake_state.BRONZE_USAGE_SQL,
    "ledger_freshness": lake_state.LEDGER_FRESHNESS_SQL,
    "file_row_counts": lake_state.FILE_ROW_COUNTS_SQL,
    "customer_id_conflicts": lake_state.CUSTOMER_ID_CONFLICTS_SQL,
    "duplicate_customer_rows": lake_state.DUPLICATE_CUSTOMER_ROWS_SQL,
    "current_customers": lake_state.CURRENT_CUSTOMERS_SQL,
    "subscriptions_by_month": lake_state.SUBSCRIPTIONS_BY_MONTH_SQL,
    "partition_stats": lake_state.PARTITION_STATS_SQL,
    "table_row_reconciliation": lake_state.TABLE_ROW_RECONCILIATION_SQL,
    "compaction_candidates": lake_state.COMPACTION_CANDIDATES_SQL,
    "vacuum_files": lake_state.VACUUM_CANDIDATES_SQL,
}


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    df = getattr(lake_state, name)(spark, folder)
    con = duck(folder)
    rel = con.execute(CHECKS[name])
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert_same_bag(spark_rows(df, cols), expected, name)


def test_approx_distinct_ids_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["file_name"]: r["approx_ids"] for r in lake_state.approx_distinct_customers(spark, folder).collect()}
    exact = dict(
        duck(folder).execute("SELECT file_name, count(DISTINCT customer_id) FROM silver_customers GROUP BY 1").fetchall()
    )
    assert got.keys() == exact.keys()
    for name, n in exact.items():
        if n <= 100:
            assert got[name] == n
        else:
            assert abs(got[name] - n) <= 0.05 * n


def test_version_of_one_file(spark, data_dir):
    import datetime as dt

    from tidewater.operators.ledger import version_of

    t1, t2 = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 2, 1, 9)
    rows = [
        ("a.csv", "P1", t1, t2),
        ("a.csv", "P1", t1, t2),
        ("a.csv", "P2", t2, t2),
        ("b.csv", "P1", t2, t2),
    ]
    ledger = spark.createDataFrame(
        rows, "file_name string, pipeline_name string, file_version timestamp_ntz, processed_at timestamp_ntz"
    )
    assert version_of(ledger, "P1", "a.csv") == t1
    assert version_of(ledger, "P2", "a.csv") == t2
    assert version_of(ledger, "P2", "b.csv") is None
    assert version_of(ledger, "P3", "a.csv") is None

    table = spark.read.parquet(f"{data_dir}/odd/processed_files.parquet")
    expected = {}
    for r in table.collect():
        key = (r["pipeline_name"], r["file_name"])
        expected[key] = max(expected.get(key, r["file_version"]), r["file_version"])
    for (pipeline, name), version in expected.items():
        assert version_of(table, pipeline, name) == version


def test_conflicts_of_frequent_and_rare_ids(spark):
    """Made-up rows with nulls and repeats; one id has half of them, the null id none that count."""
    rows = [("often", f"n{k % 90}", None if k % 4 else "x", None, f"f{k % 7}" if k % 7 else None) for k in range(400)]
    rows += [(f"id{k % 60}", "a", f"l{k % 40}" if k % 3 else None, None, f"f{k % 5}" if k % 5 else None) for k in range(300)]
    rows += [("same", None, None, None, None), ("same", None, None, None, "f1"), (None, "a", "b", None, "f1"), (None, "c", "d", None, "f1")]
    table = spark.createDataFrame(rows * 2, "customer_id string, first_name string, last_name string, subscription_date date, file_name string")
    found = reports.id_conflicts(table)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 3  # one for rare ids, two for frequent ones
    groups = {}
    for row in rows * 2:
        groups.setdefault(row[0], []).append(row)
    expected = {(i, len({r[1:4] for r in g}), len({r[4] for r in g}), len(g)) for i, g in groups.items() if i is not None}
    assert sorted(map(tuple, found.collect())) == sorted(e for e in expected if e[1] > 1)
    assert reports.id_conflicts(table.limit(0)).isEmpty()
