"""A data dictionary of stored tables: what their columns were declared to be, and what they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tidewater.io import read_table
from tidewater.jobs.lake_runs import new_lake
from tidewater.operators import ledger as lg
from tidewater.operators.contract import CUSTOMER
from tidewater.plans.pipeline import LEDGER_SCHEMA
from tidewater.sources.tables import ParquetTable, seed

DECLARATIONS = "column_name string, data_type string, nullable boolean, description string, personal boolean, least string, greatest string"


def as_text(value: Column, field: StructField) -> Column:
    """A value as text; times have six decimals."""
    text = value.cast("string")
    if not isinstance(field.dataType, TimestampNTZType):
        return text
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def describe_table(table: ParquetTable) -> DataFrame:
    """One row per column: its declaration, and the number, distinct number and range of its values."""
    rows, fields = table.read(), table.schema.fields
    ends = [as_text(find(f.name), f).alias(f"{label}{k}") for k, f in enumerate(fields) for label, find in (("low", F.min), ("high", F.max))]
    found = rows.agg(F.count("*").alias("rows"), *ends).first()
    declared = [
        (f.name, f.dataType.simpleString(), f.nullable, f.metadata.get("description"), bool(f.metadata.get("personal")), found[f"low{k}"], found[f"high{k}"])
        for k, f in enumerate(fields)
    ]
    texts = rows.select(*[F.col(f.name).cast("string").alias(f.name) for f in fields])
    values = texts.unpivot([], [f.name for f in fields], "column_name", "value").where("value IS NOT NULL").distinct()
    counts = values.groupBy("column_name").agg(F.count("*").alias("distinct_values"))
    joined = table.spark.createDataFrame(declared, DECLARATIONS).join(counts, "column_name", "left").fillna(0, "distinct_values")
    return joined.select(
        "column_name", "data_type", "nullable", "description", "personal", F.lit(found["rows"]).cast("bigint").alias("rows"),
        "distinct_values", "least", "greatest",
    )


def catalogue(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """The dictionary of tables given by name and location; nothing else about them needs to be known."""
    parts = [
        describe_table(ParquetTable.stored_at(spark, location)).select(F.lit(name).alias("table_name"), "*")
        for name, location in locations.items()
    ]
    return reduce(DataFrame.union, parts)


def lake_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary of the stored customer table and ledger, whose key columns go without a description."""
    lake = new_lake(spark, "catalogue")

    def keys_undescribed(schema: StructType) -> StructType:
        keys = ("file_name", "pipeline_name")
        return StructType([StructField(f.name, f.dataType, f.nullable, {} if f.name in keys else f.metadata) for f in schema.fields])

    tables = {
        "customers": (CUSTOMER.table_schema(), "file_name", read_table(spark, folder, "silver_customers")),
        "meta_processed_files": (LEDGER_SCHEMA, "pipeline_name", lg.latest_entries(read_table(spark, folder, "processed_files"))),
    }
    places = {name: f"{lake.silver_root}/{name}" for name in tables}
    for name, (schema, part, rows) in tables.items():
        seed(ParquetTable(spark, places[name], keys_undescribed(schema), (part,)), rows).forget()
    return catalogue(spark, places)
