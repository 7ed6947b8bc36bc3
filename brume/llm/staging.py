"""Intermediate tables, written once and read many times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brume.session import scratch_dir


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet in the shared scratch folder and reads it back.

    Later steps then neither recompute it nor depend on the executors that made it,
    and adaptive execution sees its true size.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
