"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume import schemas


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """``{folder}/{name}.parquet`` projected onto its declared schema.

    A missing table is an error. Columns are selected and cast by name, so the
    scan reads only declared columns and extra ones are ignored.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The location registry, every row as it stands (``NA`` is a country code)."""
    return read_table(spark, folder, "sites", schemas.SITES)


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """A registry kept as one JSON array of ``{ville, pays, lat, lon}`` objects.

    A missing file is an error, and so is one that isn't such an array.
    """
    return spark.read.schema(schemas.SITES).option("multiLine", True).option("mode", "FAILFAST").json(path)


def scan_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All landed copies ``(source_path, slug, day, landed_at, body)``."""
    return read_table(spark, folder, "raw_documents", schemas.RAW_DOCUMENTS)

