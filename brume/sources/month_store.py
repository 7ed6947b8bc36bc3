"""A star whose instants and facts are stored by month, so that a load writes only what it changes.

The commit log of ``versions`` names the current folder of each part: a part is a whole table,
or one month of a table. A new version holds only the parts that changed; all others stay
where an earlier version wrote them. Readers see a version's parts all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from brume import schemas
from brume.sources import versions
from brume.sources.star_store import Star

#: Month of facts whose instant is unknown.
NO_MONTH = 0
_LAST_ID = "last_id:"


def month_of(instant: str = "timestamp_utc") -> Column:
    """The UTC month of an instant as one number such as 202503."""
    return F.coalesce(F.year(instant) * 100 + F.month(instant), F.lit(NO_MONTH)).cast("int")


class MonthStore:
    """Versioned star tables under one root folder, instants and facts split by month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def parts(self) -> dict[str, tuple[str, int]]:
        """Each part with its current version and row count: one entry per table and month."""
        try:
            log = self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if versions.missing(error):
                return {}
            raise
        latest = log.groupBy("part").agg(F.max(F.struct("version", "row_count")).alias("at"))
        return {r["part"]: (r["at"]["version"], r["at"]["row_count"]) for r in latest.collect()}

    def last_id(self, name: str) -> int:
        """The greatest id that a table by month ever gave out."""
        return self.parts().get(_LAST_ID + name, ("", 0))[1]

    def table(self, name: str, schema: StructType, months: list[int] | None = None) -> DataFrame:
        """A table, or some of its months; only their folders are read. Empty when none was committed."""
        parts = self.parts()
        if months is None:
            names = [p for p in parts if p == name or p.startswith(f"{name}/")]
        else:
            names = [p for p in (f"{name}/month={m}" for m in months) if p in parts]
        paths = [f"{versions.version_path(self.root, parts[n][0])}/{n}" for n in names]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def current(self) -> Star:
        """The latest complete star."""
        return Star(*[self.table(n, schema) for n, schema in schemas.STAR_TABLES.items()])

    def stage(self, name: str, table: DataFrame, version: str) -> DataFrame:
        """Writes a whole table of an uncommitted version and returns it read back."""
        path = f"{versions.version_path(self.root, version)}/{name}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def stage_months(self, name: str, rows: DataFrame, version: str) -> dict[str, int]:
        """Writes the months of a table (column ``month``) in an uncommitted version; returns their row counts.

        A large month is written by several tasks, and small ones share a task.
        """
        path = f"{versions.version_path(self.root, version)}/{name}"
        rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)
        schema = StructType(rows.schema.fields)
        sizes = self.spark.read.schema(schema).parquet(path).groupBy("month").count().collect()
        return {f"{name}/month={r['month']}": r["count"] for r in sizes}

    def publish(self, version: str, parts: dict[str, int], last_ids: dict[str, int] | None = None) -> None:
        """Makes the parts of a version current, all at once."""
        ids = {_LAST_ID + name: last for name, last in (last_ids or {}).items()}
        versions.commit(self.spark, self.root, version, parts | ids)

    def seed(self, star: Star) -> None:
        """Stores an existing star, split by the month of its instants."""
        version = versions.new_version()
        parts = {"dim_ville": self.stage("dim_ville", star.dim_ville, version).count()}
        times = star.dim_temps.withColumn("month", month_of())
        months = times.groupBy("temps_id").agg(F.max("month").alias("month"))
        dated = star.fact_aqi.join(months, "temps_id", "left").fillna(NO_MONTH, "month")
        parts |= self.stage_months("dim_temps", times, version)
        parts |= self.stage_months("fact_aqi", dated.select(*schemas.FACT_AQI.fieldNames(), "month"), version)
        last = {"dim_temps": star.dim_temps.agg(F.max("temps_id")), "fact_aqi": star.fact_aqi.agg(F.max("fact_id"))}
        self.publish(version, parts, {n: row.first()[0] or 0 for n, row in last.items()})
