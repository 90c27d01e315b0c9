"""One job per corpus operator: read the tables of an export folder, apply the operator, return its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from odoflow.llm import (chat, credentials, licenses, mixing, packing, quality, ranked_search, repeated_text, similarity_join,
                         sketch_duplicates, topk, training_order)
from odoflow.session import checkpoint_root, fresh_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation, rendered once per speaker with that speaker as the assistant."""
    return chat.rotate_perspectives(_table(spark, source_dir, "conversations"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences whose notices the documents carry."""
    return licenses.scan_licenses(_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their 3-word shingles."""
    return similarity_join.near_duplicate_groups(_table(spark, source_dir, "documents"), size=3, percent=90)


def training_order_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the tokenised corpus in training order to a new folder beside the checkpoints; lists its records."""
    path = fresh_path(checkpoint_root(spark), "training-order")
    training_order.write_training_order(_table(spark, source_dir, "documents"), path)
    return training_order.read_training_order(spark, path).select(
        "slot", "shard", "position", "sequence_id", F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    return topk.top_products(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 20-word passages that stand earlier in the corpus."""
    return repeated_text.remove_repeated_passages(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def credential_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials per document: counts of the three strong kinds and where all reported parts stand."""
    found = credentials.scan_secrets(_table(spark, source_dir, "documents").select("doc_id", "text"))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.KINDS[:3]],
        F.sha2(_span_list(of_kind(*credentials.KINDS[:3])), 256).alias("base_sha256"), _span_list(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, source_dir, "documents")).drop("text_key")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix to the sources' target weights takes."""
    return mixing.plan_mix(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to judge by hand whether they give it away."""
    return ranked_search.rank_documents(_table(spark, source_dir, "benchmark"), _table(spark, source_dir, "documents"))


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their 4-word shingles, and the one of each to keep."""
    return sketch_duplicates.sketch_duplicate_groups(_table(spark, source_dir, "documents"), size=4, percent=80)
