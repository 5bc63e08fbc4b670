"""The customer contract's schemas, empty frames, and table creation with descriptions."""

import pytest
from pyspark.sql.types import DateType, StringType

from tidewater.jobs import lake_runs
from tidewater.operators.contract import CUSTOMER, LINEAGE_COLUMN
from tidewater.plans import pipeline as pl


def test_model_schema_types_and_descriptions(spark):
    schema = CUSTOMER.schema()
    assert schema.names == ["customer_id", "first_name", "last_name", "subscription_date"]
    assert [f.dataType for f in schema.fields] == [StringType(), StringType(), StringType(), DateType()]
    assert not any(f.nullable for f in schema.fields)
    for f, declared in zip(schema.fields, CUSTOMER.columns):
        assert f.metadata["description"] == declared.description
        assert f.metadata["comment"] == declared.description


def test_table_schema_adds_lineage_last_and_leaves_model_alone(spark):
    before = CUSTOMER.schema()
    extended = CUSTOMER.table_schema()
    assert extended.names == before.names + [LINEAGE_COLUMN]
    lineage = extended[LINEAGE_COLUMN]
    assert lineage.dataType == StringType() and not lineage.nullable
    assert lineage.metadata["description"]
    assert CUSTOMER.schema() == before


def test_empty_frames(spark):
    plain = CUSTOMER.empty_frame(spark)
    with_lineage = CUSTOMER.empty_frame(spark, lineage=True)
    assert plain.count() == 0 and with_lineage.count() == 0
    assert plain.schema.names == CUSTOMER.names
    assert with_lineage.schema.names == CUSTOMER.names + [LINEAGE_COLUMN]


def test_create_table_exists_ok_and_comments(spark):
    lake = lake_runs.new_lake(spark, "create")
    table = lake.table(CUSTOMER).create(exists_ok=True)
    assert table.read().count() == 0
    rows = spark.createDataFrame(
        [("ABCDEFGHIJKLMNO", "Ann", "Lee", None, "a.csv")],
        "customer_id string, first_name string, last_name string, subscription_date date, file_name string",
    )
    table.replace_partitions(rows)

    again = lake.table(CUSTOMER).create(exists_ok=True)
    assert again.read().count() == 1
    with pytest.raises(FileExistsError):
        lake.table(CUSTOMER).create(exists_ok=False)

    comments = {c.name: c.description for c in spark.catalog.listColumns(table.name)}
    for declared in CUSTOMER.columns:
        assert comments[declared.name] == declared.description
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table.name}").collect()}
    assert described["Comment"] == CUSTOMER.description

    partitions = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table.name}").collect()]
    assert partitions == ["file_name=a.csv"]


def test_ledger_created_empty_and_partitioned_by_pipeline(spark):
    lake = lake_runs.new_lake(spark, "ledger-init")
    pl.init_tables(lake, pl.Pipeline("P1"))
    ledger = lake.ledger()
    assert ledger.read().count() == 0
    assert ledger.read().columns == ["file_name", "file_version", "processed_at", "pipeline_name"]
    assert ledger.partition_by == ("pipeline_name",)
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {ledger.name}").collect()}
    assert described["Comment"] == pl.LEDGER_DESCRIPTION
