"""A plain-Python model of the customer contract and the incremental load, row by row, used to
check the Spark jobs. It reads the input tables with pyarrow and parses CSV with the csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter

import pyarrow.parquet as pq

DECLARED = ["Customer Id", "First Name", "Last Name", "Subscription Date"]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(content: bytes):
    """All records (header first) or None when the bytes are not UTF-8; unquoted empty is None."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("\ufeff"):
        text = text[1:]
    return [list(r) for r in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)]


def parse_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def violations(content: bytes) -> list[tuple[str, str, int]]:
    recs = records(content)
    if recs is None:
        return [("*", "not_utf8", 1)]
    header = recs[0] if recs else []
    missing = [c for c in DECLARED if c not in header]
    if missing:
        return [(c, "missing_column", 1) for c in missing]
    rows = recs[1:]
    pos = {c: header.index(c) for c in DECLARED}
    good = [r for r in rows if len(r) == len(header)]
    out = []
    if len(good) != len(rows):
        out.append(("*", "bad_width", len(rows) - len(good)))
    for c in DECLARED:
        n = sum(1 for r in good if r[pos[c]] is None)
        if n:
            out.append((c, "null_value", n))
    n = sum(1 for r in good if r[pos["Customer Id"]] is not None and len(r[pos["Customer Id"]]) != 15)
    if n:
        out.append(("Customer Id", "bad_length", n))
    v = pos["Subscription Date"]
    n = sum(1 for r in good if r[v] is not None and parse_date(r[v]) is None)
    if n:
        out.append(("Subscription Date", "bad_date", n))
    return out


ORDER = ["not_utf8", "missing_column", "bad_width", "null_value", "bad_length", "bad_date"]


def reason(content: bytes):
    rules = {r for _, r, _ in violations(content)}
    for r in ORDER:
        if r in rules:
            return r
    return None


def typed_rows(content: bytes, file_name: str):
    recs = records(content)
    header = recs[0]
    pos = {c: header.index(c) for c in DECLARED}
    return [
        (r[pos["Customer Id"]], r[pos["First Name"]], r[pos["Last Name"]], parse_date(r[pos["Subscription Date"]]), file_name)
        for r in recs[1:]
    ]


def current(deliveries: list[dict], pipeline: str | None = None) -> dict:
    best = {}
    for d in deliveries:
        if pipeline is not None and d["pipeline_name"] != pipeline:
            continue
        key = (d["pipeline_name"], d["file_name"])
        if key not in best or (d["received_at"], d["file_id"]) > (best[key]["received_at"], best[key]["file_id"]):
            best[key] = d
    return best


def millis(t: dt.datetime) -> dt.datetime:
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def incremental_load(folder: str, pipeline: str):
    """Expected customer table (as a Counter of rows) and ledger (dict) after one load."""
    deliveries = table(folder, "source_files")
    ledger = {}
    for r in table(folder, "processed_files"):
        k = (r["file_name"], r["pipeline_name"])
        ledger[k] = max(ledger.get(k, r["file_version"]), r["file_version"])
    rows = Counter(
        (r["customer_id"], r["first_name"], r["last_name"], r["subscription_date"], r["file_name"])
        for r in table(folder, "silver_customers")
    )
    loaded = {}
    for (p, name), d in current(deliveries, pipeline).items():
        v = millis(d["modified_at"])
        prev = ledger.get((name, p))
        if prev is not None and v <= prev:
            continue
        if reason(d["content"]) is not None:
            continue
        for row in [r for r in rows if r[4] == name]:
            del rows[row]
        rows.update(typed_rows(d["content"], name))
        loaded[(name, p)] = v
    new_ledger = dict(ledger)
    new_ledger.update(loaded)
    return rows, new_ledger, loaded


def final_by_best_version(candidates: list[dict]) -> Counter:
    """Rows of each name's valid candidate with the greatest version, the earliest among equals."""
    best = {}
    for d in candidates:
        if reason(d["content"]) is not None:
            continue
        key = d["file_name"]
        rank = (millis(d["modified_at"]), -d["received_at"].timestamp(), -d["file_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, d)
    rows = Counter()
    for name, (_, d) in best.items():
        rows.update(typed_rows(d["content"], name))
    return rows


def streamed(folder: str, pipeline: str) -> Counter:
    return final_by_best_version([d for d in table(folder, "source_files") if d["pipeline_name"] == pipeline])


def replayed_daily(folder: str, pipeline: str) -> Counter:
    last_of_day = {}
    for d in table(folder, "source_files"):
        if d["pipeline_name"] != pipeline:
            continue
        key = (d["file_name"], d["received_at"].date())
        if key not in last_of_day or (d["received_at"], d["file_id"]) > (
            last_of_day[key]["received_at"],
            last_of_day[key]["file_id"],
        ):
            last_of_day[key] = d
    return final_by_best_version(list(last_of_day.values()))
