"""The delivery history of the source folders: which copy of a file is current, which deliveries
repeat or arrive late, and what landing must write.

Only narrow metadata (names, times, ids, lengths and digests) is ever shuffled; file contents stay
where they were read. Orderings within one (pipeline, file name) are computed in two levels
(first inside a day of arrival, then across days) so that a file name delivered very often is
never one sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.times import truncate_to_millis

NAME_KEYS = ["pipeline_name", "file_name"]
BITMAP_BYTES = 256 << 20
"""The largest set of ids that is sent to every executor: a bit for each id, so two billion deliveries."""


def with_ids(rows: DataFrame, ids: DataFrame, column: str = "file_id") -> DataFrame:
    """The rows whose id is listed, without moving their contents between executors.

    The listed ids travel as bitmaps of known size. Only where ids lie too far apart for that are the
    rows shuffled by id.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or (high - low) // 8 > BITMAP_BYTES:
        return rows.join(ids.select(column), column, "left_semi")
    marks = ids.groupBy(F.bitmap_bucket_number(column).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("_bits")
    )
    place = F.bitmap_bit_position(column)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    near = rows.withColumn("_bucket", F.bitmap_bucket_number(column)).join(F.broadcast(marks), "_bucket")
    return near.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per (pipeline_name, file_name), the delivery with the greatest received_at (ties: file_id).

    The choice is made on metadata only (a partially aggregated max per name), and contents stay
    where they are read.
    """
    winners = deliveries.groupBy(*NAME_KEYS).agg(
        F.max(F.struct("received_at", "file_id"))["file_id"].alias("file_id")
    )
    return with_ids(deliveries, winners)


def latest_delivery_per_file(deliveries: DataFrame) -> DataFrame:
    """Per name: the current delivery's id, times and size, and the number of deliveries."""
    return deliveries.groupBy(*NAME_KEYS).agg(
        F.max(
            F.struct(
                "received_at",
                "file_id",
                "modified_at",
                F.octet_length("content").cast("bigint").alias("n_bytes"),
            )
        ).alias("w"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        *NAME_KEYS,
        F.col("w.file_id").alias("file_id"),
        F.col("w.modified_at").alias("modified_at"),
        F.col("w.received_at").alias("received_at"),
        F.col("w.n_bytes").alias("n_bytes"),
        "deliveries",
    )


def content_digest(content: Column) -> Column:
    """A fingerprint of file bytes: length, SHA-256 and MD5 together."""
    return F.struct(
        F.octet_length(content).cast("bigint").alias("n_bytes"),
        F.sha2(content, 256).alias("sha256"),
        F.md5(content).alias("md5"),
    )


def _bucketed(df: DataFrame) -> DataFrame:
    return df.withColumn("_day", F.to_date("received_at"))


def previous_max_modified(deliveries: DataFrame) -> DataFrame:
    """For every delivery, the greatest modified_at among earlier deliveries of the same name.

    Earlier means smaller (received_at, file_id). Computed as the max within the same day of
    arrival before the row, combined with the max of all earlier days of the name.
    """
    d = _bucketed(deliveries.select("file_id", *NAME_KEYS, "modified_at", "received_at"))
    in_day = Window.partitionBy(*NAME_KEYS, "_day").orderBy("received_at", "file_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = d.groupBy(*NAME_KEYS, "_day").agg(F.max("modified_at").alias("_day_max"))
    before_day = Window.partitionBy(*NAME_KEYS).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = per_day.select(*NAME_KEYS, "_day", F.max("_day_max").over(before_day).alias("_prior_days"))
    return (
        d.withColumn("_earlier_today", F.max("modified_at").over(in_day))
        .join(days, [*NAME_KEYS, "_day"])
        .select(
            "file_id",
            *NAME_KEYS,
            "modified_at",
            "received_at",
            F.greatest("_earlier_today", "_prior_days").alias("newest_seen"),
        )
    )


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that arrived after a newer version of the same file had already arrived."""
    return (
        previous_max_modified(deliveries)
        .where(F.col("newest_seen") > F.col("modified_at"))
        .select("file_id", *NAME_KEYS, "modified_at", "newest_seen")
    )


def landing_decisions(deliveries: DataFrame) -> DataFrame:
    """Landing the history in arrival order: landed is true when a delivery's bytes differ from
    the copy of the same name landed just before it (or there is none).

    The previous delivery is found within the day of arrival; the first delivery of a day looks
    at the last delivery of the latest earlier day of that name.
    """
    d = _bucketed(
        deliveries.select(
            "file_id", *NAME_KEYS, "received_at", content_digest(F.col("content")).alias("digest")
        )
    )
    in_day = Window.partitionBy(*NAME_KEYS, "_day").orderBy("received_at", "file_id")
    last_of_day = d.groupBy(*NAME_KEYS, "_day").agg(
        F.max(F.struct("received_at", "file_id", "digest"))["digest"].alias("_last")
    )
    by_day = Window.partitionBy(*NAME_KEYS).orderBy("_day")
    prior = last_of_day.select(*NAME_KEYS, "_day", F.lag("_last").over(by_day).alias("_prior_day_last"))
    return (
        d.withColumn("_prev", F.lag("digest").over(in_day))
        .join(prior, [*NAME_KEYS, "_day"])
        .select(
            "file_id",
            *NAME_KEYS,
            F.coalesce(
                F.col("_prev") != F.col("digest"),
                F.col("_prior_day_last") != F.col("digest"),
                F.lit(True),
            ).alias("landed"),
        )
    )


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Groups of two or more byte-identical deliveries of the same name.

    Contents are compared by length plus SHA-256 and MD5 digests, so no content is shuffled.
    """
    return (
        deliveries.select("file_id", *NAME_KEYS, content_digest(F.col("content")).alias("d"))
        .groupBy(*NAME_KEYS, "d")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("file_id").alias("first_file_id"))
        .where(F.col("copies") >= 2)
        .select(
            *NAME_KEYS,
            F.col("d.md5").alias("md5"),
            F.col("d.n_bytes").alias("n_bytes"),
            "copies",
            "first_file_id",
        )
    )


def size_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pipeline: approximate p50/p90/p99 of delivered byte lengths, and the exact maximum.

    With the default accuracy the rank error is at most n/10000, so up to 1,000 deliveries the
    exact value at rank ceil(q*n) is returned and beyond that the error stays far below 1%.
    """
    n_bytes = F.octet_length("content").cast("bigint")
    q = F.percentile_approx(n_bytes, [0.5, 0.9, 0.99], accuracy)
    return (
        deliveries.groupBy("pipeline_name")
        .agg(q.alias("q"), F.max(n_bytes).alias("max_bytes"))
        .select(
            "pipeline_name",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
            "max_bytes",
        )
    )


def failing_streaks(verdicts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files stuck in the pending list: the current delivery fails its contract and is newer than
    the version the ledger recorded, so every run finds the file again and rejects it again.

    `verdicts` has one row per delivery: file_id, pipeline_name, file_name, modified_at,
    received_at, valid and reason. Per stuck name the result gives the current delivery's id,
    reason and version, the ledger's version (null when never loaded), how many deliveries in a
    row have failed since the last valid one (all of them when none passed), when that run of
    failures began, and whether any delivery of the name ever passed.

    Both aggregations by name combine map-side, and the one join pairs delivery metadata with a
    single row per name, so adaptive skew handling can split a name delivered very often.
    """
    order = F.struct("received_at", "file_id")
    per_name = verdicts.groupBy(*NAME_KEYS).agg(
        F.max(F.struct("received_at", "file_id", "valid", "reason", "modified_at")).alias("cur"),
        F.max(F.when(F.col("valid"), order)).alias("last_valid"),
    )
    entries = ledger.groupBy(*NAME_KEYS).agg(F.max("file_version").alias("ledger_version"))
    version = truncate_to_millis(F.col("cur.modified_at"))
    stuck = (
        per_name.where(~F.col("cur.valid"))
        .join(entries, NAME_KEYS, "left")
        .where(F.col("ledger_version").isNull() | (version > F.col("ledger_version")))
        .select(
            *NAME_KEYS,
            F.col("cur.file_id").alias("file_id"),
            F.col("cur.reason").alias("reason"),
            version.alias("file_version"),
            "ledger_version",
            F.col("last_valid").isNotNull().alias("ever_valid"),
            "last_valid",
        )
    )
    streak = (
        verdicts.select(*NAME_KEYS, "received_at", "file_id")
        .join(stuck.select(*NAME_KEYS, "last_valid"), NAME_KEYS)
        .where(F.col("last_valid").isNull() | (order > F.col("last_valid")))
        .groupBy(*NAME_KEYS)
        .agg(
            F.count(F.lit(1)).alias("failing_deliveries"),
            F.min("received_at").alias("failing_since"),
        )
    )
    return stuck.join(streak, NAME_KEYS).select(
        *NAME_KEYS,
        "file_id",
        "reason",
        "file_version",
        "ledger_version",
        "failing_deliveries",
        "failing_since",
        "ever_valid",
    )
