"""Event logs whose lines hold all values as text, loaded into a typed table."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tidewater.operators.contract import Contract, Declared
from tidewater.plans import pipeline as pl

EVENTS = Contract(
    "events",
    "One row for each line of the delivered event logs.",
    (
        Declared("event_id", "event_id", "bigint", "Number of the event."),
        Declared("ts", "ts", "timestamp_ntz", "When it happened.", nullable=True),
        Declared("user_id", "user_id", "bigint", "Who caused it.", nullable=True),
        Declared("event_type", "event_type", "string", "What happened.", nullable=True),
        Declared("value", "value", "double", "Measured value.", nullable=True),
        Declared("props", "props", "string", "Further properties as delivered.", nullable=True),
    ),
)


def read_log(file_name: str, content: bytes) -> list[Iterator[dict]]:
    """The lines of one log, with their numbers; each line is a JSON object of text values, without the nulls."""
    lines = (line.removesuffix(b"\n").decode("utf-8") for line in io.BytesIO(content))
    return [(json.loads(line) | {"line_no": str(number)} for number, line in enumerate(lines, 1) if line)]


def load_event_logs(lake: pl.Lake, files: DataFrame, pipeline: str) -> pl.LoadReport:
    """Land event logs (pipeline_name, file_name, content) and load those whose values all convert."""
    return pl.run(lake, pl.Pipeline(pipeline, outputs=(EVENTS,), read_file=read_log), files, raise_on_invalid=False)
