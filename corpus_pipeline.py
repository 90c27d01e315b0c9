"""Turns a table of raw documents into packed training sequences.

Run it from Python with ``run(spark, folder)``. Every stage writes its result
as Parquet to the shared checkpoint folder, and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from odoflow.llm.credentials import scan_secrets
from odoflow.llm.mixing import mix_documents
from odoflow.llm.packing import pack_documents
from odoflow.llm.quality import keep_good
from odoflow.llm.similarity_join import keep_one_of_each_group
from odoflow.llm.staging import staged


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or are outliers in their language and source."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group with similar 5-word shingles."""
    return keep_one_of_each_group(docs, size=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by the names of their kinds."""
    redacted = scan_secrets(docs).withColumn("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and lay them into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of an export folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
