"""The corpus operators over whole tables: each query takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    alignment,
    bpe,
    credentials,
    decontamination,
    language_model,
    licences,
    neighbours,
    packing,
    repeats,
    similarity,
    toxicity,
)
from tidewater.plans.pipeline import scratch_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows by inner product for every vector whose id is divisible by 20."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids never teaches the model."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, folder, "labels").where(~fold)
    scores = toxicity.score_toxicity(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' findings, and all spans."""

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    found = credentials.find_secrets(table(spark, folder, "documents"))
    known = F.filter("found", lambda x: x["kind"] != "learned")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence that each document is, and those that its lines state."""
    return licences.find_licences(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and which."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences that repeat a passage of an earlier one."""
    return repeats.remove_repeated_sentences(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of runs of lines."""
    return repeats.remove_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "removed")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus; a seventh of the ids never teaches it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = language_model.score_texts(table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("teaches")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similarity.similar_documents(table(spark, folder, "documents"), size=3, share=0.9)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: the number of its tokens, and digests of its ids and decoded text."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = table(spark, folder, "documents").select("doc_id", bpe.encode("text", vocabulary).alias("tokens"))
    return encoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("tokens", vocabulary).cast("binary"), 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how common these links are in the corpus."""
    names = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = alignment.align_texts(table(spark, folder, "documents"), *names)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    written = scratch_folder(spark, "aligned")
    found.withColumn("groups_sha256", digest).drop("groups").write.parquet(written)
    return alignment.count_links(spark.read.parquet(written), alignment.cuts_of(*names).second.get_piece_size())
