"""Jobs over the lake's state: the bronze listing, the ledger, the customer table and the storage
listing of table files. Each takes a session and the folder holding the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.io import read_table
from tidewater.operators import ledger as lg
from tidewater.operators import reports

DEFAULT_AS_OF = dt.datetime(2025, 6, 24)


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_objects")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "processed_files")


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_customers")


def _table_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "table_files")


def bronze_list(spark: SparkSession, folder: str) -> DataFrame:
    """Base names of the regular files in each pipeline's bronze folder."""
    return _listing(spark, folder).where(~F.col("is_dir")).select("pipeline_name", "file_name")


def file_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's version: its bronze modification time to the millisecond, zone-less UTC."""
    return lg.regular_files(_listing(spark, folder)).select("pipeline_name", "file_name", "file_version")


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files unknown to the ledger or strictly newer than the version it recorded."""
    files = lg.regular_files(_listing(spark, folder))
    return lg.pending(files, _ledger(spark, folder)).select(
        "pipeline_name", "file_name", "file_version", "previous_version"
    )


def pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline: how many landed files and bytes wait to be loaded."""
    return lg.backlog(_listing(spark, folder), _ledger(spark, folder))


def ledger_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The last processed version of every bronze entry, null when never processed."""
    probes = _listing(spark, folder).select("object_path", "pipeline_name", "file_name")
    return lg.lookup(probes, _ledger(spark, folder)).select(
        "object_path", "pipeline_name", "file_name", "file_version"
    )


def orphan_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries whose landed file no longer exists (their table rows are kept)."""
    return lg.orphans(_listing(spark, folder), _ledger(spark, folder))


def stale_bronze_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files older than the version already loaded, which loading silently skips."""
    return lg.stale_versions(_listing(spark, folder), _ledger(spark, folder))


def unrecorded_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files the ledger has never seen, with their version and size."""
    return lg.unrecorded(_listing(spark, folder), _ledger(spark, folder))


def namespace_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """File names used by several pipelines, which share a table partition."""
    return lg.namespace_collisions(_listing(spark, folder), _ledger(spark, folder))


def bronze_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze store usage per pipeline folder."""
    return lg.bronze_usage(_listing(spark, folder))


def ledger_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline: when it last loaded something and how current its ledger is."""
    return lg.freshness(_ledger(spark, folder))


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file of the customer table: rows, distinct ids and duplicate rows."""
    return reports.file_row_counts(_customers(spark, folder))


def customer_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids delivered with differing attributes."""
    return reports.id_conflicts(_customers(spark, folder))


def duplicate_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows of the customer table, with their number of copies."""
    return reports.duplicate_rows(_customers(spark, folder))


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per customer id, from the most recently loaded file version."""
    return reports.current_rows(_customers(spark, folder), _ledger(spark, folder))


def subscriptions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct customer ids per subscription month."""
    return reports.subscriptions_by_month(_customers(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customer ids per source file."""
    return reports.approx_distinct_ids(_customers(spark, folder))


def partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Storage health per table partition."""
    return reports.partition_stats(_table_files(spark, folder))


def table_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """File statistics against table rows, partition by partition."""
    return reports.row_reconciliation(_table_files(spark, folder), _customers(spark, folder))


def compaction_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Fragmented table partitions worth compacting."""
    return reports.compaction_candidates(_table_files(spark, folder))


def vacuum_files(spark: SparkSession, folder: str) -> DataFrame:
    """Unreferenced table files older than a week before the as-of time (a dry run)."""
    return reports.vacuum_candidates(_table_files(spark, folder), DEFAULT_AS_OF)


# Reference SQL (DuckDB dialect, input tables registered as views under their names) stating
# what each job returns; the tests compare the jobs with them.

REGULAR_BRONZE_FILES_SQL = """
SELECT pipeline_name, file_name FROM bronze_objects WHERE NOT is_dir
"""

FILE_VERSIONS_SQL = """
SELECT pipeline_name, file_name, date_trunc('millisecond', modified_at) AS file_version
FROM bronze_objects WHERE NOT is_dir
"""

PENDING_FILES_SQL = """
WITH f AS (SELECT pipeline_name, file_name, size_bytes, date_trunc('millisecond', modified_at) AS v
           FROM bronze_objects WHERE NOT is_dir),
     l AS (SELECT pipeline_name, file_name, max(file_version) AS pv FROM processed_files GROUP BY ALL)
SELECT f.pipeline_name, f.file_name, f.v AS file_version, l.pv AS previous_version
FROM f LEFT JOIN l USING (pipeline_name, file_name)
WHERE l.pv IS NULL OR f.v > l.pv
"""

PENDING_BACKLOG_SQL = """
WITH f AS (SELECT pipeline_name, file_name, size_bytes, date_trunc('millisecond', modified_at) AS v
           FROM bronze_objects WHERE NOT is_dir),
     l AS (SELECT pipeline_name, file_name, max(file_version) AS pv FROM processed_files GROUP BY ALL),
     p AS (SELECT f.*, l.pv FROM f LEFT JOIN l USING (pipeline_name, file_name) WHERE l.pv IS NULL OR f.v > l.pv)
SELECT n.pipeline_name,
       count(p.file_name) AS pending,
       coalesce(sum(p.size_bytes), 0) AS pending_bytes,
       count(p.file_name) FILTER (WHERE p.pv IS NULL) AS new_files,
       count(p.file_name) FILTER (WHERE p.pv IS NOT NULL) AS changed_files,
       min(p.v) AS oldest_pending
FROM (SELECT DISTINCT pipeline_name FROM f) n LEFT JOIN p USING (pipeline_name)
GROUP BY n.pipeline_name
"""

LEDGER_LOOKUP_SQL = """
SELECT b.object_path, b.pipeline_name, b.file_name, l.fv AS file_version
FROM bronze_objects b
LEFT JOIN (SELECT pipeline_name, file_name, max(file_version) AS fv FROM processed_files GROUP BY ALL) l
  USING (pipeline_name, file_name)
"""

ORPHAN_LEDGER_ENTRIES_SQL = """
SELECT file_name, pipeline_name, max(file_version) AS file_version
FROM processed_files p
WHERE NOT EXISTS (SELECT 1 FROM bronze_objects b WHERE NOT b.is_dir
                  AND b.pipeline_name = p.pipeline_name AND b.file_name = p.file_name)
GROUP BY file_name, pipeline_name
"""

STALE_BRONZE_VERSIONS_SQL = """
WITH f AS (SELECT pipeline_name, file_name, date_trunc('millisecond', modified_at) AS v
           FROM bronze_objects WHERE NOT is_dir),
     l AS (SELECT pipeline_name, file_name, max(file_version) AS lv FROM processed_files GROUP BY ALL)
SELECT f.pipeline_name, f.file_name, f.v AS bronze_version, l.lv AS ledger_version,
       CAST(epoch_ms(l.lv) - epoch_ms(f.v) AS BIGINT) AS lag_ms
FROM f JOIN l USING (pipeline_name, file_name) WHERE l.lv > f.v
"""

UNRECORDED_BRONZE_FILES_SQL = """
SELECT object_path, size_bytes, date_trunc('millisecond', modified_at) AS version, size_bytes = 0 AS empty
FROM bronze_objects b
WHERE NOT is_dir AND NOT EXISTS (SELECT 1 FROM processed_files p
                                 WHERE p.pipeline_name = b.pipeline_name AND p.file_name = b.file_name)
"""

NAMESPACE_COLLISIONS_SQL = """
WITH names AS (SELECT file_name, pipeline_name FROM bronze_objects WHERE NOT is_dir
               UNION SELECT file_name, pipeline_name FROM processed_files)
SELECT n.file_name, count(DISTINCT n.pipeline_name) AS pipelines,
       (SELECT count(*) FROM processed_files p WHERE p.file_name = n.file_name) AS ledger_rows,
       string_agg(DISTINCT n.pipeline_name, ',' ORDER BY n.pipeline_name) AS pipeline_list
FROM names n GROUP BY n.file_name HAVING count(DISTINCT n.pipeline_name) >= 2
"""

BRONZE_USAGE_SQL = """
SELECT pipeline_name,
       count(*) FILTER (WHERE NOT is_dir) AS files,
       sum(size_bytes) FILTER (WHERE NOT is_dir) AS bytes,
       count(*) FILTER (WHERE NOT is_dir AND size_bytes = 0) AS empty_files,
       count(*) FILTER (WHERE is_dir) AS folders,
       max(modified_at) FILTER (WHERE NOT is_dir) AS newest
FROM bronze_objects GROUP BY pipeline_name
"""

LEDGER_FRESHNESS_SQL = """
SELECT pipeline_name, count(*) AS files, max(processed_at) AS last_processed,
       max(file_version) AS newest_version,
       max(CAST(floor((epoch_us(processed_at) - epoch_us(file_version)) / 1000000.0) AS BIGINT)) AS max_delay_s
FROM processed_files GROUP BY pipeline_name
"""

FILE_ROW_COUNTS_SQL = """
SELECT file_name, count(*) AS rows, count(DISTINCT customer_id) AS distinct_ids,
       count(*) - count(DISTINCT (customer_id, first_name, last_name, subscription_date)) AS duplicate_rows,
       min(subscription_date) AS first_subscription, max(subscription_date) AS last_subscription
FROM silver_customers GROUP BY file_name
"""

CUSTOMER_ID_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT (first_name, last_name, subscription_date)) AS variants,
       count(DISTINCT file_name) AS files, count(*) AS rows
FROM silver_customers GROUP BY customer_id
HAVING count(DISTINCT (first_name, last_name, subscription_date)) >= 2
"""

DUPLICATE_CUSTOMER_ROWS_SQL = """
SELECT customer_id, first_name, last_name, subscription_date, file_name, count(*) AS copies
FROM silver_customers GROUP BY ALL HAVING count(*) > 1
"""

CURRENT_CUSTOMERS_SQL = """
WITH v AS (SELECT file_name, max(file_version) AS loaded_version FROM processed_files GROUP BY file_name),
     r AS (SELECT s.*, v.loaded_version,
                  row_number() OVER (PARTITION BY s.customer_id
                                     ORDER BY v.loaded_version DESC NULLS LAST, s.file_name DESC,
                                              s.last_name DESC, s.first_name DESC, s.subscription_date DESC) AS rn
           FROM silver_customers s LEFT JOIN v USING (file_name))
SELECT customer_id, first_name, last_name, subscription_date, file_name, loaded_version FROM r WHERE rn = 1
"""

SUBSCRIPTIONS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', subscription_date) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT customer_id) AS distinct_ids
FROM silver_customers GROUP BY 1
"""

PARTITION_STATS_SQL = """
SELECT table_name, partition_value,
       count(*) FILTER (WHERE in_snapshot) AS live_files,
       coalesce(sum(size_bytes) FILTER (WHERE in_snapshot), 0) AS live_bytes,
       sum(row_count) FILTER (WHERE in_snapshot) AS live_rows,
       count(*) FILTER (WHERE NOT in_snapshot) AS dead_files,
       coalesce(sum(size_bytes) FILTER (WHERE NOT in_snapshot), 0) AS dead_bytes
FROM table_files WHERE partition_value IS NOT NULL GROUP BY ALL
"""

TABLE_ROW_RECONCILIATION_SQL = """
WITH s AS (SELECT partition_value AS file_name, sum(row_count) AS stat_rows,
                  count(*) FILTER (WHERE row_count IS NULL) AS unknown_files
           FROM table_files WHERE table_name = 'customers' AND in_snapshot AND partition_value IS NOT NULL
           GROUP BY 1),
     t AS (SELECT file_name, count(*) AS table_rows FROM silver_customers GROUP BY 1)
SELECT coalesce(s.file_name, t.file_name) AS file_name,
       coalesce(s.stat_rows, 0) AS stat_rows, coalesce(s.unknown_files, 0) AS unknown_files,
       coalesce(t.table_rows, 0) AS table_rows,
       coalesce(s.stat_rows, 0) = coalesce(t.table_rows, 0) OR coalesce(s.unknown_files, 0) > 0 AS agrees
FROM s FULL JOIN t ON s.file_name = t.file_name
"""

COMPACTION_CANDIDATES_SQL = """
SELECT table_name, partition_value, count(*) AS small_files, sum(size_bytes) AS small_bytes,
       sum(row_count) AS known_rows
FROM table_files
WHERE in_snapshot AND file_path LIKE '%.parquet' AND size_bytes < 104857600
GROUP BY ALL HAVING count(*) >= 2
"""

VACUUM_CANDIDATES_SQL = """
SELECT file_path, table_name, size_bytes FROM table_files
WHERE NOT in_snapshot AND modified_at < TIMESTAMP '2025-06-24 00:00:00' - INTERVAL 168 HOUR
"""
