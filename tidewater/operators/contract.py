"""Schema contracts: the declared columns of a table, their types, checks and descriptions.

A contract is what a pipeline promises about the rows it loads. It compiles to a Spark schema for
the table, to column expressions that coerce delivered text, and to the checks that decide
whether a delivered file may be loaded at all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, _parse_datatype_string

LINEAGE_COLUMN = "file_name"
UNCONVERTED = "_unconverted"
"""Column with the reason why a hook's row can't take its declared types."""
AS_TEXT = "_text_"
"""Prefix of a second column that holds a column's values as text."""
LINEAGE_DESCRIPTION = "Name of the source file that delivered the row."

# Rule names, in the order in which a file is judged: the first one that fails is its reason.
NOT_UTF8 = "not_utf8"
MISSING_COLUMN = "missing_column"
BAD_WIDTH = "bad_width"
NULL_VALUE = "null_value"
BAD_LENGTH = "bad_length"
BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"
RULE_ORDER = (NOT_UTF8, MISSING_COLUMN, BAD_WIDTH, NULL_VALUE, BAD_LENGTH, BAD_DATE, BAD_VALUE)

# Dates are accepted only as a real calendar date written year-month-day and nothing else.
DATE_TEXT = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_PATTERN = "yyyy-M-d"


@dataclass(frozen=True)
class Declared:
    """One declared column: its table name, the header that delivers it, type and checks."""

    name: str
    source: str
    dtype: str = "string"
    description: str = ""
    nullable: bool = False
    optional: bool = False  # files may lack the header; the column is null then
    min_length: int | None = None
    max_length: int | None = None
    metadata: dict = field(default_factory=dict)

    @property
    def spark_type(self) -> DataType:
        return _parse_datatype_string(self.dtype)

    def broken_rule(self, value: Column) -> Column:
        """The rule that a typed value breaks, or null."""
        null = F.when(value.isNull() & F.lit(not self.nullable), F.lit(NULL_VALUE))
        return null if not self.has_length_check else F.coalesce(null, F.when(~self.length_ok(value), F.lit(BAD_LENGTH)))

    @property
    def has_length_check(self) -> bool:
        return self.min_length is not None or self.max_length is not None

    def struct_field(self) -> StructField:
        meta = dict(self.metadata)
        if self.description:
            meta["description"] = self.description
            meta["comment"] = self.description
        return StructField(self.name, self.spark_type, self.nullable, meta)

    def coerce(self, text: Column) -> Column:
        """Typed value of delivered text; null when the text does not convert."""
        if self.dtype == "string":
            return text
        if self.dtype == "date":
            return F.when(F.regexp_like(text, F.lit(DATE_TEXT)), F.try_to_date(text, DATE_PATTERN))
        return text.try_cast(self.spark_type)

    def coerce_rule(self) -> str | None:
        if self.dtype == "string":
            return None
        return BAD_DATE if self.dtype == "date" else BAD_VALUE

    def length_ok(self, value: Column) -> Column:
        n = F.length(value)
        ok = F.lit(True)
        if self.min_length is not None:
            ok = ok & (n >= self.min_length)
        if self.max_length is not None:
            ok = ok & (n <= self.max_length)
        return ok


@dataclass(frozen=True)
class Contract:
    """An ordered set of declared columns with a table description."""

    name: str
    description: str
    columns: tuple[Declared, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def sources(self) -> list[str]:
        return [c.source for c in self.columns]

    def schema(self) -> StructType:
        """The model schema, without the lineage column."""
        return StructType([c.struct_field() for c in self.columns])

    def table_schema(self) -> StructType:
        """The model schema extended with the lineage column, which comes last."""
        fields = list(self.schema().fields)
        fields.append(
            StructField(
                LINEAGE_COLUMN,
                StringType(),
                False,
                {"description": LINEAGE_DESCRIPTION, "comment": LINEAGE_DESCRIPTION},
            )
        )
        return StructType(fields)

    def empty_frame(self, spark: SparkSession, lineage: bool = False) -> DataFrame:
        schema = self.table_schema() if lineage else self.schema()
        return spark.createDataFrame([], schema)

    def broken_files(self, rows: DataFrame) -> DataFrame:
        """Files whose rows break a rule of a declared column: file_name and reason, the first rule by name."""
        rules = [c.broken_rule(F.col(c.name)) for c in self.columns]
        broken = F.coalesce(*([F.col(UNCONVERTED)] if UNCONVERTED in rows.columns else []), *rules)
        return rows.select(LINEAGE_COLUMN, broken.alias("reason")).where("reason is not null").groupBy(LINEAGE_COLUMN).agg(F.min("reason").alias("reason"))

    def column(self, name: str) -> Declared:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def rename_map(self) -> dict[str, str]:
        return {c.source: c.name for c in self.columns}

    def select_declared(self, df: DataFrame) -> DataFrame:
        """Keep the declared columns and the lineage column, in table order; drop the rest.

        Columns of other types, such as text, are converted to the declared ones. If there are any, a column
        `_unconverted` names the rule and the column of a row's first value that doesn't convert.
        """
        missing = [n for n in self.names if n not in df.columns]
        if missing:
            raise ValueError(f"frame lacks declared columns {missing}")
        values, faults = [], []
        for c in self.columns:
            given = [F.col(c.name), *([F.col(AS_TEXT + c.name)] if AS_TEXT + c.name in df.columns else [])]
            if df.schema[c.name].dataType == c.spark_type and len(given) == 1:
                values.append(given[0])
                continue
            value = F.coalesce(*[self.typed(c, x, df) for x in given]).alias(c.name)
            values.append(value)
            fault = F.lit(f"{c.coerce_rule() or BAD_VALUE} in {c.name}")
            faults.append(F.when(F.coalesce(*[x.cast("string") for x in given]).isNotNull() & value.isNull(), fault))
        lineage = [LINEAGE_COLUMN] if LINEAGE_COLUMN in df.columns else []
        return df.select(*values, *lineage, *([F.coalesce(*faults).alias(UNCONVERTED)] if faults else []))

    @staticmethod
    def typed(column: Declared, value: Column, df: DataFrame) -> Column:
        """A value of any type as the column's type, null if it doesn't convert."""
        is_text = isinstance(df.select(value).schema[0].dataType, StringType)
        return column.coerce(value) if is_text else value.try_cast(column.spark_type)


def _optional(name: str, source: str) -> Declared:
    return Declared(name, source, description=f"{source} as delivered, if the file has it.", nullable=True, optional=True)


PERSONAL = {"personal": True}
"""Metadata of columns that tell who somebody is."""

# The customer contract: a customer file must deliver these four headers; the id must be exactly
# 15 characters long; the subscription date must be a real date.
CUSTOMER = Contract(
    name="customers",
    description="One row for each record of the delivered customer files.",
    columns=(
        Declared(
            "customer_id",
            "Customer Id",
            "string",
            "Id of 15 characters; several files, or rows of one file, may hold the same one.",
            min_length=15,
            max_length=15,
            metadata=PERSONAL,
        ),
        Declared(
            "first_name", "First Name", "string", "First name as delivered, neither trimmed nor changed in case.", metadata=PERSONAL
        ),
        Declared(
            "last_name", "Last Name", "string", "Last name as delivered, neither trimmed nor changed in case.", metadata=PERSONAL
        ),
        Declared(
            "subscription_date",
            "Subscription Date",
            "date",
            "Start of the subscription, a real calendar date.",
        ),
    ),
)

# The customer contract with the columns that some sources add. Its rows need a table of their own.
CUSTOMER_WITH_CONTACTS = Contract(
    name="customers_with_contacts",
    description=CUSTOMER.description,
    columns=(*CUSTOMER.columns, _optional("email", "Email"), _optional("country", "Country"), _optional("segment", "Segment")),
)
