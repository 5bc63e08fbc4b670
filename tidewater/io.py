"""Reading the input tables a job is given."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mounted(path: str) -> str:
    """The plain path of a folder that every machine mounts.

    Landing, listings and maintenance open files themselves, so any other storage is refused before
    something is written.
    """
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):", path)
    if scheme and scheme[1] != "file":
        raise ValueError(f"{path}: a lake needs a folder mounted on every machine, not {scheme[1]} storage")
    return "/" + path[len("file:") :].lstrip("/") if scheme else path
