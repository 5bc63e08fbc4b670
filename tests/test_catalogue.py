"""The data dictionary against the input tables."""

import datetime as dt

import brute
import pytest

from tidewater.jobs.catalogue import lake_catalogue


def text(value):
    return value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else str(value)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_dictionary_tells_what_tables_hold(spark, data_dir, tables):
    found = {(r.table_name, r.column_name): r for r in lake_catalogue(spark, f"{data_dir}/{tables}").collect()}
    entries = {tuple(r.items()): r for r in brute.table(f"{data_dir}/{tables}", "processed_files")}
    stored = {"customers": brute.table(f"{data_dir}/{tables}", "silver_customers"), "meta_processed_files": list(entries.values())}
    assert set(found) == {(name, column) for name, rows in stored.items() for column in rows[0]}
    for (name, column), r in found.items():
        values = {row[column] for row in stored[name]}
        order = (lambda v: v.encode()) if isinstance(next(iter(values)), str) else None
        assert (r.rows, r.distinct_values) == (len(stored[name]), len(values))
        assert (r.least, r.greatest) == (text(min(values, key=order)), text(max(values, key=order)))
        assert r.personal == (column in ("customer_id", "first_name", "last_name")) and not r.nullable
        assert (r.description is None) == (column in ("file_name", "pipeline_name"))
    assert {r.data_type for r in found.values()} == {"string", "date", "timestamp_ntz"}
