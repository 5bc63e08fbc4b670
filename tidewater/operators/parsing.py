"""Parse delivered CSV files against a contract and judge them, one file per row.

`parse_files` keeps one row per file: its header and the raw tokens of every data record. All
file-level checks are then array expressions over that row, so judging a batch of files is a
single narrow stage with no shuffle and no join, whatever the number of files or records.
Record-level views (`records`, `record_violations`) explode only what they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import csv_text
from tidewater.operators.contract import (
    BAD_WIDTH,
    LINEAGE_COLUMN,
    MISSING_COLUMN,
    NOT_UTF8,
    NULL_VALUE,
    BAD_LENGTH,
    RULE_ORDER,
    Contract,
)

WIDTH_COLUMN = "*"


def _pos(source: str) -> str:
    return "_pos_" + source.encode().hex()  # distinct for every header, without regard to case


def parse_files(files: DataFrame, contract: Contract, content: str = "content") -> DataFrame:
    """Add the parse of `content` to every file row and drop the bytes.

    Added columns: text_ok (content is UTF-8), header (array of names, null for an empty file),
    rows (array of token arrays, one per data record), and one 1-based header position per
    declared source column (0 when absent).
    """
    others = [c for c in files.columns if c != content]
    text = files.select(*others, csv_text.decoded_text(F.col(content)).alias("_text"))
    split = text.select(*others, "_text", csv_text.records_of(F.col("_text")).alias("_records"))
    parsed = split.select(
        *others,
        F.col("_text").isNotNull().alias("text_ok"),
        F.when(F.size("_records") > 0, csv_text.header_names(F.get("_records", 0))).alias("header"),
        F.transform(
            F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))),
            csv_text.tokens_of,
        ).alias("rows"),
    )
    positioned = parsed.select(
        "*",
        *[
            F.coalesce(F.array_position("header", F.lit(c.source)), F.lit(0)).alias(_pos(c.source))
            for c in contract.columns
        ],
    )
    return evaluated_once(positioned)


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once before later expressions use it.

    The checks refer to a file's header and records from inside array lambdas, which the optimizer
    counts as a single use; it would then inline the whole-file parse into each lambda and redo it
    for every record. A projection is never merged across a generator, so passing each row
    through a one-element inline keeps the parse where it is, at no cost.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def _token(tokens: Column, source: str) -> Column:
    return F.get(tokens, F.col(_pos(source)) - 1)


def _value(tokens: Column, source: str) -> Column:
    return csv_text.field_value(_token(tokens, source))


def _count(rows: Column, predicate) -> Column:
    return F.size(F.filter(rows, predicate)).cast("bigint")


def _null_check(c, good_width):
    return lambda t: good_width(t) & (_token(t, c.source) == "")


def _length_check(c, good_width):
    def broken(t: Column) -> Column:
        v = _value(t, c.source)
        return good_width(t) & v.isNotNull() & ~c.length_ok(v)

    return broken


def _type_check(c, good_width):
    def broken(t: Column) -> Column:
        v = _value(t, c.source)
        return good_width(t) & v.isNotNull() & c.coerce(v).isNull()

    return broken


def with_checks(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Add `missing` (absent declared headers), `violations` and `reason`/`valid` to each file.

    violations is an array of (column, rule, violations) with a count above zero for every rule:
    missing_column and not_utf8 count 1; bad_width counts records whose field count differs from
    the header's; null_value, bad_length and the type rules count records of the right width.
    A file that is not UTF-8 or lacks a column gets no record-level entries. reason is the first
    failing rule in RULE_ORDER; valid is true exactly when there is none.
    """
    header_width = F.size("header")
    missing = F.filter(
        F.array(*[F.lit(c.source) for c in contract.columns if not c.optional]),
        lambda s: ~F.coalesce(F.array_contains(F.col("header"), s), F.lit(False)),
    )

    def good_width(t: Column) -> Column:
        return F.size(t) == header_width

    entries = [
        F.struct(
            F.lit(WIDTH_COLUMN).alias("column"),
            F.lit(BAD_WIDTH).alias("rule"),
            _count(F.col("rows"), lambda t: F.size(t) != header_width).alias("violations"),
        )
    ]
    for c in contract.columns:
        if not c.nullable:
            entries.append(
                F.struct(
                    F.lit(c.source).alias("column"),
                    F.lit(NULL_VALUE).alias("rule"),
                    _count(F.col("rows"), _null_check(c, good_width)).alias("violations"),
                )
            )
    for c in contract.columns:
        if c.has_length_check:
            entries.append(
                F.struct(
                    F.lit(c.source).alias("column"),
                    F.lit(BAD_LENGTH).alias("rule"),
                    _count(F.col("rows"), _length_check(c, good_width)).alias("violations"),
                )
            )
    for c in contract.columns:
        rule = c.coerce_rule()
        if rule:
            entries.append(
                F.struct(
                    F.lit(c.source).alias("column"),
                    F.lit(rule).alias("rule"),
                    _count(F.col("rows"), _type_check(c, good_width)).alias("violations"),
                )
            )
    record_level = F.filter(F.array(*entries), lambda e: e["violations"] > 0)
    file_level = F.when(
        ~F.col("text_ok"),
        F.array(
            F.struct(
                F.lit(WIDTH_COLUMN).alias("column"),
                F.lit(NOT_UTF8).alias("rule"),
                F.lit(1).cast("bigint").alias("violations"),
            )
        ),
    ).when(
        F.size("missing") > 0,
        F.transform(
            "missing",
            lambda s: F.struct(
                s.alias("column"),
                F.lit(MISSING_COLUMN).alias("rule"),
                F.lit(1).cast("bigint").alias("violations"),
            ),
        ),
    )
    checked = evaluated_once(
        parsed.withColumn("missing", missing).withColumn("violations", F.coalesce(file_level, record_level))
    )
    broken = F.transform("violations", lambda e: e["rule"])
    reason = F.lit(None).cast("string")
    for rule in reversed(RULE_ORDER):
        reason = F.when(F.array_contains(broken, rule), F.lit(rule)).otherwise(reason)
    return checked.withColumn("reason", reason).withColumn("valid", reason.isNull())


def records(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per data record: the keys, record_no (1-based) and the record's raw tokens."""
    positions = [c for c in parsed.columns if c.startswith("_pos_")]
    return parsed.select(
        *keys, "header", *positions, F.posexplode("rows").alias("_pos", "tokens")
    ).select(*keys, "header", *positions, (F.col("_pos") + 1).cast("bigint").alias("record_no"), "tokens")


def source_values(recs: DataFrame, contract: Contract, keys: list[str]) -> DataFrame:
    """The declared columns as delivered text, under their model names, for every record."""
    return recs.select(
        *keys,
        "record_no",
        *[_value(F.col("tokens"), c.source).alias(c.name) for c in contract.columns],
    )


def typed_rows(recs: DataFrame, contract: Contract, lineage: str = "file_name") -> DataFrame:
    """Rows of the table: each declared column coerced to its type, then the lineage column."""
    return recs.select(
        *[c.coerce(_value(F.col("tokens"), c.source)).alias(c.name) for c in contract.columns],
        F.col(lineage).alias(LINEAGE_COLUMN),
    )


def record_violations(recs: DataFrame, contract: Contract, keys: list[str]) -> DataFrame:
    """One row per broken record-level rule: keys, record_no, rule, column.

    A record of the wrong width yields bad_width only; a null yields one row per null column.
    """
    width = F.size("header")
    t = F.col("tokens")
    good = F.size(t) == width
    found = [F.when(~good, F.struct(F.lit(BAD_WIDTH).alias("rule"), F.lit(WIDTH_COLUMN).alias("column")))]
    for c in contract.columns:
        if not c.nullable:
            found.append(
                F.when(
                    good & (_token(t, c.source) == ""),
                    F.struct(F.lit(NULL_VALUE).alias("rule"), F.lit(c.source).alias("column")),
                )
            )
    for c in contract.columns:
        if c.has_length_check:
            v = _value(t, c.source)
            found.append(
                F.when(
                    good & v.isNotNull() & ~c.length_ok(v),
                    F.struct(F.lit(BAD_LENGTH).alias("rule"), F.lit(c.source).alias("column")),
                )
            )
    for c in contract.columns:
        rule = c.coerce_rule()
        if rule:
            v = _value(t, c.source)
            found.append(
                F.when(
                    good & v.isNotNull() & c.coerce(v).isNull(),
                    F.struct(F.lit(rule).alias("rule"), F.lit(c.source).alias("column")),
                )
            )
    return recs.select(
        *keys, "record_no", F.explode(F.filter(F.array(*found), lambda e: e.isNotNull())).alias("v")
    ).select(*keys, "record_no", "v.rule", "v.column")
