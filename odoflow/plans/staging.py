"""Intermediate tables that several later steps read, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from odoflow.session import checkpoint_root, fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's checkpoint folder and read it back.

    This cuts the lineage: later steps reread the files instead of computing
    ``df`` again, also after executors are lost.
    """
    spark = df.sparkSession
    path = fresh_path(checkpoint_root(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
