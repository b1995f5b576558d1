"""Prepare a training corpus: from raw documents to token ids.

Toxic documents go, one of each group of near copies stays, documents that hold benchmark questions go,
personal data is taken out, and the texts left are encoded. Every stage reads what the one before it
wrote, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.benchmarks import drop_benchmark_items
from feedloom.llm.encoding import encoder
from feedloom.llm.near_duplicates import drop_near_duplicates
from feedloom.llm.personal_data import sanitise
from feedloom.llm.tables import read_table
from feedloom.llm.toxicity import drop_toxic
from feedloom.llm.vocabulary import default_vocabulary
from feedloom.session import ensure_checkpoint_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of each text, and whether decoding them gives the text back."""
    encode = encoder(spark, default_vocabulary())
    ids = docs.select("doc_id", "lang", "source", "text", encode("text").alias("e")).select("*", "e.*")
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("decodes_exactly"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("benchmark_decontamination", without_benchmark_questions),
    ("personal_data", without_personal_data),
    ("token_encoding", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Their results are kept below the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
