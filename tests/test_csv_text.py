"""The JVM tokenizer against Python's csv module, on made-up edge cases and on every delivery."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from tidewater.functions import csv_text

CASES = [
    b"",
    b"a,b\n",
    b"a,b",
    b"a,b\r\n1,2\r\n",
    b'a,b\n"x, y","he said ""hi"""\n',
    b'a,b\n"multi\nline",2\n',
    b'a,b\n"multi\r\nline",2',
    b'a,b\n,""\n',
    b'a,b\n"Kay "KJ"",2\n',
    b'a,b\nx"y,2\n',
    b'a,b\n"open quote,2\n',
    b"\xef\xbb\xbfa,b\n1,2\n",
    b"a,b\n1,2,3\n4\n",
    "a,b\nJosé,山田\n".encode("utf-8"),
    b"a,b\n" + b"x" * 20000 + b"," + b'"' + b"y" * 20000 + b'"\n',
]


def python_records(data: bytes):
    text = data.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    return [list(r) for r in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)]


def spark_records(spark, contents):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "i int, content binary")
    recs = csv_text.records_of(csv_text.decoded_text(F.col("content")))
    out = df.select("i", F.transform(recs, lambda r: F.transform(csv_text.tokens_of(r), csv_text.field_value)).alias("r"))
    return {row["i"]: row["r"] for row in out.collect()}


def test_edge_cases_match_python_csv(spark):
    got = spark_records(spark, CASES)
    for i, data in enumerate(CASES):
        assert [list(x) for x in got[i]] == python_records(data), data[:60]


def test_invalid_utf8_is_null(spark):
    got = spark_records(spark, ["a,b\nMüller,1\n".encode("latin-1")])
    assert got[0] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_delivery_matches_python_csv(spark, data_dir, scale):
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{data_dir}/{scale}/source_files.parquet", columns=["file_id", "content"]).to_pylist()
    df = spark.read.parquet(f"{data_dir}/{scale}/source_files.parquet")
    recs = csv_text.records_of(csv_text.decoded_text(F.col("content")))
    got = {
        r["file_id"]: r["r"]
        for r in df.select(
            "file_id", F.transform(recs, lambda r: F.transform(csv_text.tokens_of(r), csv_text.field_value)).alias("r")
        ).collect()
    }
    for row in rows:
        try:
            expected = python_records(row["content"])
        except UnicodeDecodeError:
            assert got[row["file_id"]] is None
            continue
        assert [list(x) for x in got[row["file_id"]]] == expected, row["file_id"]
