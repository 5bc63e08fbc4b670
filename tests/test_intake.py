"""File verdicts, validation counts and record-level violations against the plain-Python model."""

import pytest

import brute
from compare import assert_same_bag, spark_rows
from tidewater.jobs import intake


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_verdicts(spark, folder):
    expected = [
        (d["file_id"], d["pipeline_name"], d["file_name"], brute.reason(d["content"]) is None, brute.reason(d["content"]))
        for d in brute.table(folder, "source_files")
    ]
    df = intake.customer_file_verdict(spark, folder)
    assert_same_bag(spark_rows(df, ["file_id", "pipeline_name", "file_name", "valid", "reason"]), expected, "verdicts")


def test_validate_batch(spark, folder):
    expected = [(d["file_id"], *v) for d in brute.table(folder, "source_files") for v in brute.violations(d["content"])]
    df = intake.validate_batch(spark, folder)
    assert_same_bag(spark_rows(df, ["file_id", "column", "rule", "violations"]), expected, "validate_batch")


def test_check_required(spark, folder):
    expected = [
        (d["file_id"], c)
        for d in brute.table(folder, "source_files")
        for c, rule, _ in brute.violations(d["content"])
        if rule == "missing_column"
    ]
    assert_same_bag(spark_rows(intake.check_required(spark, folder), ["file_id", "column"]), expected, "required")


def test_drop_undeclared_rows(spark, folder):
    expected = []
    for (p, name), d in brute.current(brute.table(folder, "source_files")).items():
        if brute.reason(d["content"]) is None:
            expected.extend(brute.typed_rows(d["content"], name))
    df = intake.drop_undeclared(spark, folder)
    assert df.columns == ["customer_id", "first_name", "last_name", "subscription_date", "file_name"]
    assert_same_bag(spark_rows(df), expected, "drop_undeclared")


def test_row_violations_agree_with_counts(spark, folder):
    per_file = {}
    for r in intake.row_violations(spark, folder).collect():
        key = (r["file_id"], r["column"], r["rule"])
        per_file[key] = per_file.get(key, 0) + 1
    expected = {
        (d["file_id"], c, rule): n
        for d in brute.table(folder, "source_files")
        for c, rule, n in brute.violations(d["content"])
        if rule not in ("not_utf8", "missing_column")
    }
    assert per_file == expected


def test_header_only_file_is_valid_and_empty_file_lacks_all(spark):
    rows = [
        (1, "P", "h.csv", b"Customer Id,First Name,Last Name,Subscription Date\n"),
        (2, "P", "z.csv", b""),
        (3, "P", "q.csv", b'Customer Id,First Name,Last Name,Subscription Date\nAAAAAAAAAAAAAAA,"",x,2021-3-4\n'),
        (4, "P", "d.csv", b"Customer Id,First Name,Last Name,Subscription Date\nAAAAAAAAAAAAAAA,a,b,2021-02-30\n"),
        (5, "P", "n.csv", b"Customer Id,First Name,Last Name,Subscription Date\nAAAAAAAAAAAAAAA,,b,2021-02-03\n"),
    ]
    df = spark.createDataFrame(rows, "file_id bigint, pipeline_name string, file_name string, content binary")
    got = {r["file_id"]: r["reason"] for r in intake.judged_files(df).collect()}
    assert got == {1: None, 2: "missing_column", 3: None, 4: "bad_date", 5: "null_value"}
