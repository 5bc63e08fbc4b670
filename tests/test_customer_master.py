"""The customer master against a plain model, and that merges give the same in any order."""

import datetime as dt

import brute
import pytest

from tidewater.jobs import customer_master
from tidewater.jobs.lake_runs import new_lake


def best(rows):
    """Each id's row with the greatest version, then last name, first name, date and file."""

    def rank(row):
        customer, first, last, date, file, version = row
        return version is not None, version, last.encode(), first.encode(), date, file.encode()

    found = {}
    for row in rows:
        if row[0] not in found or rank(row) > rank(found[row[0]]):
            found[row[0]] = row
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_master_holds_the_newest_row_of_every_id(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    entries, versions = {}, {}
    for r in brute.table(folder, "processed_files"):
        key = r["pipeline_name"], r["file_name"]
        entries[key] = max(r["file_version"], entries.get(key, r["file_version"]))
        versions[r["file_name"]] = max(r["file_version"], versions.get(r["file_name"], r["file_version"]))
    names = ("customer_id", "first_name", "last_name", "subscription_date", "file_name")
    rows = [(*(r[n] for n in names), versions.get(r["file_name"])) for r in brute.table(folder, "silver_customers")]
    deliveries = brute.table(folder, "source_files")
    for pipeline in {d["pipeline_name"] for d in deliveries}:
        for (_, name), d in brute.current(deliveries, pipeline).items():
            version, known = brute.millis(d["modified_at"]), entries.get((pipeline, name))
            if (known is None or version > known) and brute.reason(d["content"]) is None:
                rows += [(*row, version) for row in brute.typed_rows(d["content"], name)]
    found = customer_master.customer_master_merge(spark, folder).collect()
    master = {r.customer_id: tuple(r) for r in found}
    assert len(master) == len(found)
    assert master == best(rows)


def test_repeated_merges_change_nothing(spark):
    day, times = dt.date(2024, 1, 1), [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)]
    rows = [(f"{k:015d}", f"n{k % 3}", "x", day, f"f{v}", times[v]) for k in range(30) for v in range(3) if (k + v) % 4]
    frame = spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, subscription_date date, file_name string, loaded_version timestamp_ntz")
    masters = []
    for parts in (["f0", "f1", "f2"], ["f2", "f0", "f1", "f2"]):
        lake = new_lake(spark, "orders")
        for part in parts:
            customer_master.merge_customers(lake, frame.where(f"file_name = '{part}'"))
        assert customer_master.merge_customers(lake, frame) == 0
        masters.append({tuple(r) for r in customer_master.master(lake).reopen().read().collect()})
    assert masters[0] == masters[1] == set(best(rows).values())
