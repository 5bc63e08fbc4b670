"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack a corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of the tables.
`run` writes each stage's result to the shared checkpoint folder and reads it again for the next one, so a
lost executor costs one stage's missing tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, packing, repeats, similarity, toxicity
from tidewater.llm.queries import table, tokenizer_file
from tidewater.plans.pipeline import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of the labelled ones."""
    scored = toxicity.score_toxicity(docs, table(spark, sf_dir, "labels"), score_column="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of runs of lines; those of which only white space is left go.

    A document that loses lines gets a new `n_chars`; all others, null texts included, stay as they are.
    """
    cut = repeats.remove_repeated_lines(docs, removed_column="_removed")
    whole = F.col("_removed") == 0
    left = cut.where(whole | F.col("text").rlike(r"[^\x09-\x0D\x20]"))
    n_chars = F.when(whole, F.col("n_chars")).otherwise(F.length("text").cast("bigint"))
    return left.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word sequences."""
    groups = similarity.similar_documents(docs, size=5, share=0.8)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(similarity.listed(others), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens: one row per piece of a document, with its token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
