"""Erasing customers from landed files and tables, against a plain splitter that looks at one byte at a time."""

import hashlib
import os
import random

import pytest
from brute import table as read_rows
from pyspark.sql import functions as F

from tidewater.functions import csv_bytes
from tidewater.jobs import lake_runs
from tidewater.operators import erasure
from tidewater.operators.contract import CUSTOMER
from tidewater.plans import pipeline as pl


def plain_records(data):
    """(bytes, field values) of every record."""
    found, at = [], 0
    while at < len(data):
        start, fields, value = at, [], b""
        quoted = data[at : at + 1] == b'"'
        at += quoted
        while True:
            c = data[at : at + 1]
            if quoted:
                if data[at : at + 2] == b'""':
                    value, at = value + c, at + 2
                elif c in (b'"', b""):
                    quoted, at = False, at + len(c)
                else:
                    value, at = value + c, at + 1
            elif c == b",":
                fields.append(value)
                value, at = b"", at + 1
                quoted = data[at : at + 1] == b'"'
                at += quoted
            elif c in (b"\n", b"") or data[at : at + 2] == b"\r\n":
                at += 2 if c == b"\r" else len(c)
                break
            else:
                value, at = value + c, at + 1
        found.append((data[start:at], [*fields, value]))
    return found


def test_records_equal_plain_splitter_for_any_blocks():
    drawn = random.Random(4)
    for _ in range(3000):
        data = b"".join(drawn.choices([b'"', b'""', b",", b"\n", b"\r\n", b"\r", b"a", b"bc", b"\xff"], k=drawn.randrange(25)))
        size = drawn.randrange(1, 8)
        pieces = list(csv_bytes.whole_records(data[k : k + size] for k in range(0, len(data), size)))
        assert b"".join(pieces) == data
        found = [r for piece in pieces for r in csv_bytes.records(piece)]
        assert [(r, [csv_bytes.field_value(f) for f in csv_bytes.raw_fields(r)]) for r in found] == plain_records(data)


def test_an_unclosed_quote_does_not_fill_the_memory():
    with pytest.raises(ValueError, match="quote"):
        list(csv_bytes.whole_records([b'a\n"', *[b"x\n" * 500] * 100], longest=10_000))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_erased_customers_are_gone_from_files_and_table(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    counts = {}
    for row in read_rows(folder, "silver_customers"):
        counts[row["customer_id"]] = counts.get(row["customer_id"], 0) + 1
    ids = sorted((i for i in counts if i is not None), key=lambda i: (-counts[i], i))[:100]
    current = {}
    for row in read_rows(folder, "source_files"):
        key = row["pipeline_name"], row["file_name"]
        if key not in current or (row["received_at"], row["file_id"]) > current[key][:2]:
            current[key] = row["received_at"], row["file_id"], row["content"]
    wanted, values = {}, {i.encode() for i in ids}
    for key, (_, _, content) in current.items():
        parts = plain_records(content)
        kept = [r for k, (r, fields) in enumerate(parts) if k == 0 or values.isdisjoint(fields)]
        left = b"".join(kept)
        wanted[key] = len(parts) - len(kept), len(left), hashlib.md5(left).hexdigest()
    report = lake_runs.erase_customers(spark, folder)
    assert {(r.pipeline_name, r.file_name): tuple(r)[2:] for r in report.collect()} == wanted


def test_a_forced_reload_brings_nobody_back(spark):
    lake, gone, kept = lake_runs.new_lake(spark, "gone"), "A" * 15, "B" * 15
    head = "Customer Id,First Name,Last Name,Subscription Date\n"
    files = [("p", "one.csv", f"{head}{gone},a,b,2024-01-01\n{kept},c,d,2024-01-02\n"), ("p", "two.csv", f"{head}{gone},a,b,2024-01-01")]
    pl.land(lake, spark.createDataFrame([(p, n, t.encode()) for p, n, t in files], "pipeline_name string, file_name string, content binary"))
    pl.incremental_load(lake, pl.Pipeline("p"))
    assert [r.erased for r in erasure.erase_customers(lake, [gone]).orderBy("file_name").collect()] == [1, 1]
    table = lake.table(CUSTOMER)
    assert [r.customer_id for r in table.reopen().read().collect()] == [kept]
    assert pl.incremental_load(lake, pl.Pipeline("p")).pending == 0  # an erased file isn't a new version
    pl.incremental_load(lake, pl.Pipeline("p"), force=True)
    assert [r.customer_id for r in table.reopen().read().collect()] == [kept]
    assert [r.erased for r in erasure.erase_customers(lake, [gone]).collect()] == [0, 0]
    left = [n for _, _, names in os.walk(lake.bronze_root) for n in names if n.startswith(".tmp-")]
    assert not left
    assert table.read().where(F.col("customer_id") == gone).count() == 0
