"""Delivery-history jobs and the remaining lake jobs against row-by-row Python versions."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest

import brute
from compare import bag
from tidewater.jobs import intake, lake_runs
from tidewater.operators.contract import CUSTOMER


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def by_name(deliveries):
    groups = defaultdict(list)
    for d in deliveries:
        groups[(d["pipeline_name"], d["file_name"])].append(d)
    for g in groups.values():
        g.sort(key=lambda d: (d["received_at"], d["file_id"]))
    return groups


def test_landing_dedupe(spark, folder):
    expected = []
    for (p, n), g in by_name(brute.table(folder, "source_files")).items():
        for i, d in enumerate(g):
            expected.append((d["file_id"], p, n, i == 0 or bytes(g[i - 1]["content"]) != bytes(d["content"])))
    got = [tuple(r) for r in intake.landing_dedupe(spark, folder).select("file_id", "pipeline_name", "file_name", "landed").collect()]
    assert bag(got) == bag(expected)


def test_late_deliveries(spark, folder):
    expected = []
    for (p, n), g in by_name(brute.table(folder, "source_files")).items():
        for i, d in enumerate(g):
            newer = [e["modified_at"] for e in g[:i] if e["modified_at"] > d["modified_at"]]
            if newer:
                expected.append((d["file_id"], p, n, d["modified_at"], max(newer)))
    cols = ["file_id", "pipeline_name", "file_name", "modified_at", "newest_seen"]
    assert bag(tuple(r) for r in intake.late_deliveries(spark, folder).select(*cols).collect()) == bag(expected)


def test_duplicate_deliveries(spark, folder):
    groups = defaultdict(list)
    for d in brute.table(folder, "source_files"):
        groups[(d["pipeline_name"], d["file_name"], bytes(d["content"]))].append(d["file_id"])
    expected = [
        (p, n, hashlib.md5(c).hexdigest(), len(c), len(ids), min(ids)) for (p, n, c), ids in groups.items() if len(ids) > 1
    ]
    cols = ["pipeline_name", "file_name", "md5", "n_bytes", "copies", "first_file_id"]
    assert bag(tuple(r) for r in intake.duplicate_deliveries(spark, folder).select(*cols).collect()) == bag(expected)


def test_latest_delivery_per_file(spark, folder):
    groups = by_name(brute.table(folder, "source_files"))
    expected = [
        (p, n, g[-1]["file_id"], g[-1]["modified_at"], g[-1]["received_at"], len(g[-1]["content"]), len(g))
        for (p, n), g in groups.items()
    ]
    cols = ["pipeline_name", "file_name", "file_id", "modified_at", "received_at", "n_bytes", "deliveries"]
    got = intake.latest_delivery_per_file(spark, folder).select(*cols).collect()
    assert bag(tuple(r) for r in got) == bag(expected)


def test_header_signatures(spark, folder):
    stats = {}
    for d in brute.table(folder, "source_files"):
        recs = brute.records(d["content"])
        if recs is None:
            continue
        header = ",".join(x or "" for x in recs[0]) if recs else ""
        k = (d["pipeline_name"], header)
        n, lo, hi = stats.get(k, (0, d["received_at"], d["received_at"]))
        stats[k] = (n + 1, min(lo, d["received_at"]), max(hi, d["received_at"]))
    expected = [(p, h, n, lo, hi) for (p, h), (n, lo, hi) in stats.items()]
    cols = ["pipeline_name", "header", "files", "first_received", "last_received"]
    assert bag(tuple(r) for r in intake.header_signatures(spark, folder).select(*cols).collect()) == bag(expected)


def test_rename_columns(spark, folder):
    mapping = {c.source: c.name for c in CUSTOMER.columns}
    expected = []
    for (p, n), d in brute.current(brute.table(folder, "source_files")).items():
        recs = brute.records(d["content"])
        ok = recs is not None and len(d["content"]) > 0 and all(c in recs[0] for c in mapping)
        renamed = ",".join(mapping.get(h, h) for h in recs[0]) if ok else None
        expected.append((p, n, ok, renamed))
    got = intake.rename_columns(spark, folder).select("pipeline_name", "file_name", "ok", "renamed").collect()
    assert bag(tuple(r) for r in got) == bag(expected)


def test_size_quantiles_exact_for_small_pipelines(spark, folder):
    sizes = defaultdict(list)
    for d in brute.table(folder, "source_files"):
        sizes[d["pipeline_name"]].append(len(d["content"]))
    got = {r["pipeline_name"]: r for r in intake.approx_size_quantiles(spark, folder).collect()}
    for p, xs in sizes.items():
        xs.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert got[p][col] == xs[max(math.ceil(q * len(xs)), 1) - 1]
        assert got[p]["max_bytes"] == xs[-1]


def test_scan_csv_and_custom_transform(spark, folder):
    scanned, frames = [], []
    for (p, n), d in brute.current(brute.table(folder, "source_files")).items():
        reason = brute.reason(d["content"])
        if reason in ("not_utf8", "missing_column", "bad_width"):
            continue
        recs = brute.records(d["content"])
        pos = {c: recs[0].index(c) for c in brute.DECLARED}
        for i, r in enumerate(recs[1:], start=1):
            values = [r[pos[c]] for c in brute.DECLARED]
            scanned.append((p, n, i, *values))
            if reason is None:
                date = brute.parse_date(values[3])
                frames.append(("names", p, n, i, values[0], f"{values[1]} {values[2]}"))
                frames.append(("dates", p, n, i, values[0], date.isoformat()))
    cols = ["pipeline_name", "file_name", "record_no", *CUSTOMER.names]
    assert bag(tuple(r) for r in intake.scan_csv(spark, folder).select(*cols).collect()) == bag(scanned)
    cols = ["frame", "pipeline_name", "file_name", "record_no", "customer_id", "value"]
    assert bag(tuple(r) for r in intake.custom_transform(spark, folder).select(*cols).collect()) == bag(frames)


def test_all_sources_run(spark, folder):
    deliveries = brute.table(folder, "source_files")
    ledger = {}
    for r in brute.table(folder, "processed_files"):
        k = (r["file_name"], r["pipeline_name"])
        ledger[k] = max(ledger.get(k, r["file_version"]), r["file_version"])
    rows = Counter(
        (r["customer_id"], r["first_name"], r["last_name"], r["subscription_date"], r["file_name"])
        for r in brute.table(folder, "silver_customers")
    )
    for p in sorted({d["pipeline_name"] for d in deliveries}):
        for (_, name), d in sorted(brute.current(deliveries, p).items()):
            v = brute.millis(d["modified_at"])
            prev = ledger.get((name, p))
            if (prev is not None and v <= prev) or brute.reason(d["content"]) is not None:
                continue
            for row in [r for r in rows if r[4] == name]:
                del rows[row]
            rows.update(brute.typed_rows(d["content"], name))
            ledger[(name, p)] = v
    got = lake_runs.all_sources_run(spark, folder).select(*CUSTOMER.names, "file_name").collect()
    assert bag(tuple(r) for r in got) == bag(rows.elements())


def test_replace_file_rows(spark, folder):
    rows = Counter(
        (r["customer_id"], r["first_name"], r["last_name"], r["subscription_date"], r["file_name"])
        for r in brute.table(folder, "silver_customers")
    )
    names = {r[4] for r in rows}
    chosen = {}
    for (p, n), d in sorted(brute.current(brute.table(folder, "source_files")).items()):
        if n in names and brute.reason(d["content"]) is None:
            chosen[n] = d
    for n, d in chosen.items():
        for row in [r for r in rows if r[4] == n]:
            del rows[row]
        rows.update(brute.typed_rows(d["content"], n))
    got = lake_runs.replace_file_rows(spark, folder).select(*CUSTOMER.names, "file_name").collect()
    assert bag(tuple(r) for r in got) == bag(rows.elements())


def test_load_fanout(spark, folder):
    expected = []
    chosen = {}
    for (p, n), d in sorted(brute.current(brute.table(folder, "source_files")).items()):
        if brute.reason(d["content"]) is None:
            chosen[n] = d
    for n, d in chosen.items():
        for cid, first, last, date, name in brute.typed_rows(d["content"], n):
            expected.append(("names", cid, first, last, None, name))
            expected.append(("dates", cid, None, None, date, name))
    cols = ["table", "customer_id", "first_name", "last_name", "subscription_date", "file_name"]
    assert bag(tuple(r) for r in lake_runs.load_fanout(spark, folder).select(*cols).collect()) == bag(expected)


def test_merge_upsert(spark, folder):
    import datetime as dt

    merged = {}
    for r in brute.table(folder, "processed_files"):
        merged[(r["file_name"], r["pipeline_name"])] = (r["file_version"], r["processed_at"])
    latest = {}
    for d in brute.table(folder, "source_files"):
        k = (d["file_name"], d["pipeline_name"])
        latest[k] = max(latest.get(k, d["modified_at"]), d["modified_at"])
    for k, v in latest.items():
        merged[k] = (brute.millis(v), dt.datetime(2025, 6, 24))
    expected = [(f, p, v, t) for (f, p), (v, t) in merged.items()]
    cols = ["file_name", "pipeline_name", "file_version", "processed_at"]
    assert bag(tuple(r) for r in lake_runs.merge_upsert(spark, folder).select(*cols).collect()) == bag(expected)


def test_stuck_invalid_files(spark, folder):
    ledger = {}
    for e in brute.table(folder, "processed_files"):
        key = (e["pipeline_name"], e["file_name"])
        ledger[key] = max(ledger.get(key, e["file_version"]), e["file_version"])
    expected = []
    for key, g in by_name(brute.table(folder, "source_files")).items():
        verdicts = [brute.reason(bytes(d["content"])) for d in g]
        cur, why = g[-1], verdicts[-1]
        version = brute.millis(cur["modified_at"])
        if why is None or (key in ledger and version <= ledger[key]):
            continue
        valid_at = [i for i, v in enumerate(verdicts) if v is None]
        streak = g[valid_at[-1] + 1 :] if valid_at else g
        expected.append(
            (*key, cur["file_id"], why, version, ledger.get(key), len(streak), streak[0]["received_at"], bool(valid_at))
        )
    cols = [
        "pipeline_name",
        "file_name",
        "file_id",
        "reason",
        "file_version",
        "ledger_version",
        "failing_deliveries",
        "failing_since",
        "ever_valid",
    ]
    got = [tuple(r) for r in intake.stuck_invalid_files(spark, folder).select(*cols).collect()]
    assert expected
    assert bag(got) == bag(expected)
