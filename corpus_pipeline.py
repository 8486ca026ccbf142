"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes each
stage's result as Parquet and reads it again, so a later stage starts from stored rows.
All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from riverbed.llm.common import new_folder, read


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects; it learns from all labels."""
    scored = toxicity.score_toxicity(docs, read(spark, folder, "labels"), F.lit(True), into="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.REJECT_SCORE).drop("_toxicity")


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: three-word shingles, at most two differing bits."""
    return simhash.keep_one_of_each(docs, shingle=3, most_bits=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents in which a passage of the benchmark occurs."""
    return decontaminate.remove_contaminated(docs, read(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, with the byte offset after each token."""
    encoded = bpe.encode_texts(docs, bpe.ranks_file())
    return encoded.select("doc_id", "lang", "source", F.floor(F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                          F.col("tokens.ids").alias("token_ids"), F.col("tokens.ends").alias("token_ends"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_folder(spark, "pipeline")
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
