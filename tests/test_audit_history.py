"""Customer history, table changes and the table audit against a plain-Python model."""

from collections import Counter, defaultdict

import brute
import pytest
from compare import assert_same_bag, spark_rows

from tidewater.jobs import history, lake_runs

PIPELINE = "CrmCustomerPipeline"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def valid_deliveries(folder):
    return [d for d in brute.table(folder, "source_files") if brute.reason(d["content"]) is None]


def stored(folder):
    rows = brute.table(folder, "silver_customers")
    return Counter((r["customer_id"], r["first_name"], r["last_name"], r["subscription_date"], r["file_name"]) for r in rows)


def test_customer_history(spark, folder):
    stated = defaultdict(dict)
    for d in valid_deliveries(folder):
        for customer, first, last, date, _ in brute.typed_rows(d["content"], d["file_name"]):
            at = stated[customer]
            at[d["modified_at"]] = max(at.get(d["modified_at"], (last, first, date)), (last, first, date))
    expected = []
    for customer, at in stated.items():
        periods = []
        for time in sorted(at):
            if not periods or periods[-1][1] != at[time]:
                periods.append((time, at[time]))
        ends = [time for time, _ in periods[1:]] + [None]
        expected += [(customer, first, last, date, time, end) for (time, (last, first, date)), end in zip(periods, ends, strict=True)]
    assert_same_bag(spark_rows(history.customer_history(spark, folder)), expected)


def test_table_changes(spark, folder):
    old, new = stored(folder), brute.incremental_load(folder, PIPELINE)[0]
    expected = [(*r, "insert", n) for r, n in (new - old).items()] + [(*r, "delete", n) for r, n in (old - new).items()]
    assert_same_bag(spark_rows(history.table_changes(spark, folder)), expected)


def test_table_audit(spark, folder):
    last = {}
    for r in brute.table(folder, "processed_files"):
        rank = (r["processed_at"], r["pipeline_name"], r["file_version"])
        last[r["file_name"]] = max(last.get(r["file_name"], rank), rank)
    source = {}
    for d in valid_deliveries(folder):
        name = d["file_name"]
        if name in last and (d["pipeline_name"], brute.millis(d["modified_at"])) == last[name][1:]:
            if name not in source or (d["received_at"], d["file_id"]) > (source[name]["received_at"], source[name]["file_id"]):
                source[name] = d
    table = defaultdict(Counter)
    for row, n in stored(folder).items():
        table[row[4]][row] = n
    expected = []
    for name in last.keys() | table.keys():
        held, about = table[name], last.get(name, (None, None, None))
        if name in source:
            due = Counter(brute.typed_rows(source[name]["content"], name))
            counts = (due.total(), (due - held).total(), (held - due).total())
        else:
            counts = (None, None, None)
        expected.append((name, about[1], about[2], held.total(), *counts))
    assert_same_bag(spark_rows(history.table_audit(spark, folder)), expected)


def test_widened_contract_reload(spark, folder):
    chosen = {}
    for (pipeline, name), d in sorted(brute.current(brute.table(folder, "source_files")).items()):
        if brute.reason(d["content"]) is None:
            chosen[name] = d
    expected = []
    for name, d in chosen.items():
        header, *rows = brute.records(d["content"])
        more = [[r[header.index(c)] if c in header else None for c in ("Email", "Country", "Segment")] for r in rows]
        expected += [(*row[:4], *extra, name) for row, extra in zip(brute.typed_rows(d["content"], name), more, strict=True)]
    assert_same_bag(spark_rows(lake_runs.widened_contract_reload(spark, folder)), expected)
