"""Documents delivered as CSV files of any size: landed, judged and loaded piece by piece."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.operators.contract import Contract, Declared
from tidewater.plans import pipeline as pl
from tidewater.sources import bronze

DOCUMENTS = Contract(
    "documents",
    "Texts with their language and origin.",
    (
        Declared("doc_id", "doc_id", "bigint", "Number of the document."),
        Declared("text", "text", "string", "The text, line breaks and white space as delivered.", nullable=True),
        Declared("lang", "lang", "string", "Language code.", nullable=True),
        Declared("source", "source", "string", "Where the text was found.", nullable=True),
        Declared("n_chars", "n_chars", "bigint", "Characters of the text.", nullable=True),
    ),
)


def load_document_files(lake: pl.Lake, files: DataFrame, pipeline: str) -> pl.LoadReport:
    """Land document files given by path (pipeline_name, file_name, source_path) and load the sound ones.

    No file is ever held whole. A file with one bad record reaches the table with none of its rows; the report names
    it and the reason.
    """
    bronze.land_paths(files, lake.bronze_root)
    p = pl.Pipeline(pipeline, contract=DOCUMENTS, outputs=(DOCUMENTS,), large_file_bytes=0)
    return pl.incremental_load(lake, p, raise_on_invalid=False)
