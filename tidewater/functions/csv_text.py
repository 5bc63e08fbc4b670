"""CSV tokenizing as column expressions, evaluated on the JVM.

A delivered file arrives as one binary value. These expressions turn it into text, split the text
into records and a record into raw field tokens, and decode a token into its value, so that a
whole batch of files is parsed inside Spark's own operators (no Python worker, whole-stage
codegen around them).

Dialect: comma separator, double-quote quoting with a doubled quote standing for one quote.
A quoted field may hold commas, CR and LF. Records end with LF or CRLF; the last line end is
optional, and a CR without LF is an ordinary character. A quote is special only at the start of a field; characters that follow a closing quote
before the next separator are kept literally (the lenient reading common CSV readers apply to an
undoubled quote). An unquoted empty field is null; a quoted empty field is ''.

Every loop in the patterns below is possessive and consumes whole runs of characters, so matching
never backtracks and never recurses once per character, whatever the length of a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unquoted field: anything up to the next separator or line end.
UNQUOTED_FIELD = "(?:[^,\\r\\n]++|\\r(?!\\n))*+"
# A quoted field: opening quote, runs of non-quotes or doubled quotes, the closing quote (absent
# at end of input), then any stray characters up to the next separator or line end.
QUOTED_FIELD = f'"(?:[^"]++|"")*+"?{UNQUOTED_FIELD}'
FIELD = f"(?:{QUOTED_FIELD}|{UNQUOTED_FIELD})"
RECORD = f"{FIELD}(?:,{FIELD})*+"
# One record and the line end that closes it. A record must start before the end of the text, so
# the text's final line end does not open an empty record.
RECORD_WITH_END = f"(?s)(?=.)({RECORD})(?:\\r\\n|\\n|\\z)"
# Fields are matched with the separator in front, against ',' + record, so no match is empty.
SEPARATED_FIELD = f",({FIELD})"

BYTE_ORDER_MARK = "\ufeff"


def decoded_text(content: Column) -> Column:
    """The content as text when it is valid UTF-8, without a leading byte-order mark; else null."""
    as_text = content.cast("string")
    return F.when(
        F.is_valid_utf8(as_text),
        F.regexp_replace(as_text, F.lit("^" + BYTE_ORDER_MARK), F.lit("")),
    )


def records_of(text: Column) -> Column:
    """array<string>: the raw text of every record, line ends removed, quoted line breaks kept."""
    return F.regexp_extract_all(text, F.lit(RECORD_WITH_END), F.lit(1))


def tokens_of(record: Column) -> Column:
    """array<string>: the raw field tokens of one record, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(SEPARATED_FIELD), F.lit(1))


def field_value(token: Column) -> Column:
    """The value of a raw token: unquoted and unescaped; null for an unquoted empty token."""
    quoted_part = F.regexp_replace(
        F.regexp_extract(token, '^"((?:[^"]++|"")*+)', 1), F.lit('""'), F.lit('"')
    )
    trailing = F.regexp_extract(token, '(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    return (
        F.when(token.isNull() | (token == ""), F.lit(None).cast("string"))
        .when(token.startswith('"'), F.concat(quoted_part, trailing))
        .otherwise(token)
    )


def header_names(record: Column) -> Column:
    """array<string>: decoded column names of a header record ('' for an unquoted empty name)."""
    return F.transform(tokens_of(record), lambda t: F.coalesce(field_value(t), F.lit("")))


def first_record(text: Column) -> Column:
    """The raw first record of the text (the header of a CSV file), '' for empty text."""
    return F.regexp_extract(text, f"^({RECORD})", 1)
