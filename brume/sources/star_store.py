"""The star's storage: three Parquet tables per version, switched by a commit log.

``write`` stages dimensions, then facts, in a new version folder; only then is
the version committed, so readers see either the old star or the new one, never
a mix, and a load stopped part-way leaves nothing visible. A table is never
replaced while it is read: every version is a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brume import schemas
from brume.sources import versions

TABLE_ORDER = ["dim_ville", "dim_temps", "fact_aqi"]


@dataclass
class Star:
    """The three star tables as DataFrames."""

    dim_ville: DataFrame
    dim_temps: DataFrame
    fact_aqi: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_ville": self.dim_ville, "dim_temps": self.dim_temps, "fact_aqi": self.fact_aqi}


def empty_star(spark: SparkSession) -> Star:
    """Absent tables read as empty tables of the fixed schema."""
    return Star(*[spark.createDataFrame([], schemas.STAR_TABLES[n]) for n in TABLE_ORDER])


def star_from_tables(spark: SparkSession, folder: str, prefix: str = "prior_") -> Star:
    """A star kept as ``{prefix}dim_ville`` etc. Parquet tables in one folder."""
    from brume.sources.tables import read_table

    return Star(*[read_table(spark, folder, prefix + n, schemas.STAR_TABLES[n]) for n in TABLE_ORDER])


class StarStore:
    """Versioned star tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, version: str) -> Star:
        base = versions.version_path(self.root, version)
        return Star(*[
            self.spark.read.schema(schemas.STAR_TABLES[n]).parquet(f"{base}/{n}") for n in TABLE_ORDER
        ])

    def current_version(self) -> str | None:
        return versions.current_version(self.spark, self.root)

    def current(self) -> Star:
        """The latest complete star; an empty star when none was committed."""
        version = self.current_version()
        return empty_star(self.spark) if version is None else self._read(version)

    def stage(self, name: str, table: DataFrame, version: str) -> DataFrame:
        """Writes one table of an uncommitted version and returns it read back."""
        path = f"{versions.version_path(self.root, version)}/{name}"
        table.select(*schemas.STAR_TABLES[name].fieldNames()).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(schemas.STAR_TABLES[name]).parquet(path)

    def publish(self, version: str, staged: dict[str, DataFrame]) -> dict[str, int]:
        """Commits a version whose three tables are all staged; returns row counts."""
        counts = {n: staged[n].count() for n in TABLE_ORDER}
        versions.commit(self.spark, self.root, version, counts)
        return counts

    def write(self, star: Star) -> tuple[str, dict[str, int]]:
        """Stages dimensions, then facts, then commits; returns the version and counts."""
        version = versions.new_version()
        staged = {n: self.stage(n, t, version) for n, t in star.tables().items()}
        return version, self.publish(version, staged)
