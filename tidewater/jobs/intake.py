"""Jobs over the deliveries of the source folders: parsing, checking and judging customer files.

Each job takes a session and the folder holding the input tables and returns a DataFrame. The
deliveries table holds one row per delivered file with its raw bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import csv_text
from tidewater.io import read_table
from tidewater.operators import deliveries as dl
from tidewater.operators import parsing
from tidewater.operators.contract import BAD_WIDTH, CUSTOMER, MISSING_COLUMN, NOT_UTF8, Contract
from tidewater.plans import pipeline as pl

FILE_KEYS = ["file_id", "pipeline_name", "file_name"]
NAME_KEYS = ["pipeline_name", "file_name"]


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return dl.current_deliveries(_deliveries(spark, folder))


def judged_files(files: DataFrame, contract: Contract = CUSTOMER) -> DataFrame:
    """Parse and judge files (keys plus content) against the contract, one row per file."""
    return parsing.with_checks(parsing.parse_files(files, contract), contract)


def _parsable(judged: DataFrame) -> DataFrame:
    """Files whose records can be read by header name: decoded, all headers, consistent width."""
    return judged.where(~F.coalesce(F.col("reason").isin(NOT_UTF8, MISSING_COLUMN, BAD_WIDTH), F.lit(False)))


def customer_file_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered customer file with whether it passes the contract and, if not, why."""
    judged = judged_files(_deliveries(spark, folder).select(*FILE_KEYS, "content"))
    return judged.select(*FILE_KEYS, "valid", "reason")


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, column and rule: how many records break the customer contract."""
    judged = judged_files(_deliveries(spark, folder).select(*FILE_KEYS, "content"))
    return judged.select("file_id", F.explode("violations").alias("v")).select(
        "file_id", "v.column", "v.rule", "v.violations"
    )


def _headers(files: DataFrame) -> DataFrame:
    text = csv_text.decoded_text(F.col("content"))
    return files.select(
        *[c for c in files.columns if c != "content"],
        text.isNotNull().alias("text_ok"),
        (F.octet_length("content") == 0).alias("empty"),
        csv_text.header_names(csv_text.first_record(text)).alias("names"),
    )


def check_required(spark: SparkSession, folder: str, contract: Contract = CUSTOMER) -> DataFrame:
    """Decodable deliveries lacking a declared header (exact match), one row per missing column."""
    heads = _headers(_deliveries(spark, folder).select("file_id", "content")).where("text_ok")
    declared = F.array(*[F.lit(s) for s in contract.sources])
    return heads.select(
        "file_id",
        F.explode(
            F.filter(declared, lambda s: F.col("empty") | ~F.array_contains(F.col("names"), s))
        ).alias("column"),
    )


def header_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline and header layout: deliveries using it and when they first and last arrived."""
    heads = _headers(_deliveries(spark, folder).select("pipeline_name", "received_at", "content"))
    return (
        heads.where("text_ok")
        .select("pipeline_name", "received_at", F.array_join("names", ",").alias("header"))
        .groupBy("pipeline_name", "header")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def rename_columns(spark: SparkSession, folder: str, contract: Contract = CUSTOMER) -> DataFrame:
    """Per current file: whether all declared headers exist, and its columns after renaming."""
    heads = _headers(_current(spark, folder).select(*NAME_KEYS, "content"))
    mapping = F.create_map(*[F.lit(x) for pair in contract.rename_map().items() for x in pair])
    ok = (
        F.col("text_ok")
        & ~F.col("empty")
        & F.forall(F.array(*[F.lit(s) for s in contract.sources]), lambda s: F.array_contains(F.col("names"), s))
    )
    renamed = F.array_join(F.transform("names", lambda n: F.coalesce(F.try_element_at(mapping, n), n)), ",")
    return heads.select(*NAME_KEYS, ok.alias("ok"), F.when(ok, renamed).alias("renamed"))


def _parsable_records(spark: SparkSession, folder: str) -> DataFrame:
    judged = _parsable(judged_files(_current(spark, folder).select(*NAME_KEYS, "content")))
    return parsing.records(judged, NAME_KEYS)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per current readable file and declared column: how many values are null (unquoted empty)."""
    judged = _parsable(judged_files(_current(spark, folder).select(*NAME_KEYS, "content")))
    return judged.select(*NAME_KEYS, F.explode("violations").alias("v")).where(
        F.col("v.rule") == "null_value"
    ).select(*NAME_KEYS, "v.column", F.col("v.violations").alias("nulls"))


def check_str_length(spark: SparkSession, folder: str) -> DataFrame:
    """Per current readable file: customer ids that are not exactly 15 characters long."""
    judged = _parsable(judged_files(_current(spark, folder).select(*NAME_KEYS, "content")))
    return judged.select(*NAME_KEYS, F.explode("violations").alias("v")).where(
        F.col("v.rule") == "bad_length"
    ).select(*NAME_KEYS, "v.violations")


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per current readable file: non-null subscription dates that do not convert to a date."""
    judged = _parsable(judged_files(_current(spark, folder).select(*NAME_KEYS, "content")))
    return judged.select(*NAME_KEYS, F.explode("violations").alias("v")).where(
        F.col("v.rule") == "bad_date"
    ).select(*NAME_KEYS, F.col("v.violations").alias("bad_dates"))


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the current readable files as strings, bound by header name, with record_no."""
    recs = _parsable_records(spark, folder)
    return parsing.source_values(recs, CUSTOMER, NAME_KEYS)


def valid_records(files: DataFrame, keys: list[str], contract: Contract = CUSTOMER) -> DataFrame:
    """Records of the files that pass the contract (judged and exploded in one narrow stage)."""
    judged = judged_files(files, contract).where("valid")
    return parsing.records(judged, keys)


def drop_undeclared(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the valid current files with only the declared columns and the lineage column."""
    recs = valid_records(_current(spark, folder).select(*NAME_KEYS, "content"), NAME_KEYS)
    return CUSTOMER.select_declared(parsing.typed_rows(recs, CUSTOMER))


def lineage_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded row's customer id with the exact name of the file that delivered it."""
    recs = valid_records(_current(spark, folder).select(*NAME_KEYS, "content"), NAME_KEYS)
    return parsing.typed_rows(recs, CUSTOMER).select("customer_id", "file_name")


def row_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken record-level rule of every delivery that decodes and has all headers."""
    judged = judged_files(_deliveries(spark, folder).select(*FILE_KEYS, "content"))
    readable = judged.where("text_ok AND size(missing) = 0")
    recs = parsing.records(readable, ["file_id"])
    return parsing.record_violations(recs, CUSTOMER, ["file_id"]).select("file_id", "record_no", "rule", "column")


def names_and_dates(recs: DataFrame, keys: list[str]) -> list[DataFrame]:
    """A transform with two outputs: customers split into a names frame and a dates frame."""
    values = parsing.source_values(recs, CUSTOMER, keys)
    names = values.select(
        *keys,
        "record_no",
        "customer_id",
        F.concat_ws(" ", "first_name", "last_name").alias("value"),
    )
    dates = values.select(
        *keys,
        "record_no",
        "customer_id",
        F.date_format(CUSTOMER.column("subscription_date").coerce(F.col("subscription_date")), "yyyy-MM-dd").alias(
            "value"
        ),
    )
    return [names, dates]


def custom_transform(spark: SparkSession, folder: str) -> DataFrame:
    """The two-output transform applied to every valid current file, rows tagged by frame."""
    recs = valid_records(_current(spark, folder).select(*NAME_KEYS, "content"), NAME_KEYS)
    names, dates = names_and_dates(recs, NAME_KEYS)
    cols = ["frame", *NAME_KEYS, "record_no", "customer_id", "value"]
    return names.withColumn("frame", F.lit("names")).select(cols).unionByName(
        dates.withColumn("frame", F.lit("dates")).select(cols)
    )


def delivery_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline and month of arrival: deliveries and bytes that pass, or fail for each reason."""
    d = _deliveries(spark, folder).select(
        "file_id", "pipeline_name", "received_at", F.octet_length("content").alias("n_bytes"), "content"
    )
    judged = judged_files(d)
    return (
        judged.select(
            "pipeline_name",
            F.trunc(F.to_date("received_at"), "month").alias("month"),
            F.coalesce("reason", F.lit("valid")).alias("outcome"),
            "n_bytes",
        )
        .groupBy("pipeline_name", "month", "outcome")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("n_bytes").cast("bigint").alias("bytes"))
    )


def latest_delivery_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline and file name: the delivery a run would land, and how many deliveries there were."""
    return dl.latest_delivery_per_file(_deliveries(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that arrived after a newer version of the same file had already arrived."""
    return dl.late_deliveries(_deliveries(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-identical redeliveries of the same file, which landing may skip."""
    return dl.duplicate_deliveries(_deliveries(spark, folder))


def landing_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """For every delivery in arrival order: must it be landed (its bytes differ from the last copy)?"""
    return dl.landing_decisions(_deliveries(spark, folder))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline: approximate median, p90 and p99 of delivered file sizes, and the largest."""
    return dl.size_quantiles(_deliveries(spark, folder))


def stuck_invalid_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that stay pending run after run because their current delivery keeps failing the
    customer contract: reason, versions, and the length and start of the run of failures.

    Every delivery is judged once; the narrow verdicts are checkpointed because both the
    per-name summary and the count of failures after the last valid delivery read them.
    """
    pl.checkpoint_root(spark)
    judged = judged_files(_deliveries(spark, folder).select(*FILE_KEYS, "modified_at", "received_at", "content"))
    verdicts = judged.select(*FILE_KEYS, "modified_at", "received_at", "valid", "reason").checkpoint()
    return dl.failing_streaks(verdicts, read_table(spark, folder, "processed_files"))
