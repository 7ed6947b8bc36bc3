"""Incremental refresh: newly landed documents folded into the star as a stream.

No watermark is set and any lateness is accepted: the star and a table of
winning readings are the stream's state, kept by month in a versioned store. Each
micro-batch folds its readings into their own months and publishes a new version
that holds only what changed and whose commit records the batch id, so a replayed batch (after a
stop in the middle of writing) is recognised and skipped, and an interrupted
one leaves no visible trace and is simply redone.

Winning reading per (ville, instant): greatest (source_path, landed_at, pos)
over every accepted copy seen so far. A reading that beats the stored winner
updates or inserts the fact of its (ville, pays, instant); the city's
coordinates follow its latest instant; nothing is deleted.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from brume import schemas
from brume.functions.timefmt import parse_utc_timestamp
from brume.operators import documents as D
from brume.operators import star as S
from brume.plans.load_months import stage_merge
from brume.session import materialize
from brume.sources import versions
from brume.sources.month_store import MonthStore, month_of
from brume.sources.star_store import Star

ORIGIN = ("source_path", "landed_at", "pos")
WINNER_FIELDS = [
    ("ville", T.StringType()), ("timestamp_utc", T.TimestampType()), ("source_path", T.StringType()),
    ("landed_at", T.TimestampType()), ("pos", T.IntegerType()), ("pays", T.StringType()),
    ("latitude", T.DoubleType()), ("longitude", T.DoubleType()), ("aqi", T.IntegerType()),
    *[(m, T.DoubleType()) for m in schemas.MEASURES],
]
WINNERS = T.StructType([T.StructField(n, t, True) for n, t in WINNER_FIELDS])
WINNER_COLUMNS = [n for n, _ in WINNER_FIELDS]
PLACES = T.StructType([f for f in WINNERS.fields if f.name in ("ville", "pays", "timestamp_utc", *ORIGIN, "latitude", "longitude")])


class RefreshState:
    """The star, the winning readings and the cities' latest places, versioned together.

    Instants, facts and winners are stored by month, so a micro-batch reads and writes only
    the months of its readings.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = MonthStore(spark, root)
        self.root = self.store.root

    def seed(self, prior: Star) -> None:
        """Starts the refresh from an existing star, with no winners yet."""
        if not self.store.parts():
            self.store.seed(prior)

    def batch_done(self, batch_id: int, stream: str = "") -> bool:
        return f"batch:{stream}:{batch_id}" in self.store.parts()

    def fold(self, docs: DataFrame, batch_id: int, stream: str = "") -> None:
        """Folds one micro-batch of landed copies into a new committed version.

        ``stream`` names the checkpoint that counts the batches: a new checkpoint
        starts at 0 again, and its batches must not pass for finished ones.
        """
        if self.batch_done(batch_id, stream):
            return
        version = versions.new_version()
        parts = {f"batch:{stream}:{batch_id}": 0}
        copies = docs.select("source_path", "landed_at", "body")
        parsed = materialize(D.parse_variant(copies, keys=("source_path", "landed_at")), "parsed-batch")
        D.rejects_of(parsed).withColumn("batch_id", F.lit(batch_id)).write.parquet(
            f"{versions.version_path(self.root, version)}/rejects")
        flat = D.readings_of(parsed, carry=("landed_at",)).filter(F.col("ville").isNotNull())
        flat = flat.withColumn("timestamp_utc", parse_utc_timestamp("timestamp_utc"))
        incoming = flat.withColumn("fresh", F.lit(True)).select(*WINNER_COLUMNS, "fresh")
        months = [r["month"] for r in incoming.select(month_of().alias("month")).distinct().collect()]

        old = self.store.table("winners", WINNERS, months).withColumn("fresh", F.lit(False))
        payload = [c for c in WINNER_COLUMNS if c not in ("ville", "timestamp_utc", *ORIGIN)]
        # An old winner stays when the same copy arrives again.
        best = F.max(F.struct(*ORIGIN, (~F.col("fresh")).alias("held"), *payload)).alias("_w")
        merged = old.unionByName(incoming).groupBy("ville", "timestamp_utc").agg(best).select(
            "ville", "timestamp_utc", "_w.*", month_of().alias("month"))
        merged = materialize(merged, "winners")
        changed = merged.where("NOT held")
        grown = [r["month"] for r in changed.select("month").distinct().collect()]
        if grown:
            winners = merged.where(F.col("month").isin(grown)).select(*WINNER_COLUMNS, "month")
            parts |= self.store.stage_months("winners", winners, version)
            source = changed.select(*schemas.CLEAN_TYPED.fieldNames())
            places = materialize(self._places(changed), "places")
            parts["places"] = self.store.stage("places", places, version).count()
            staged = stage_merge(self.store, version, source, places.where("moved"))
            parts |= staged.parts
            self.store.publish(version, parts, staged.last_ids)
        else:
            self.store.publish(version, parts)

    def _places(self, changed: DataFrame) -> DataFrame:
        """The coordinates of each city's latest reading so far; ``moved`` marks cities of this batch."""
        order = ["timestamp_utc", *ORIGIN, "latitude", "longitude"]
        seen = self.store.table("places", PLACES).select("ville", "pays", *order, F.lit(False).alias("moved"))
        both = seen.unionByName(changed.select("ville", "pays", *order, F.lit(True).alias("moved")))
        return both.groupBy("ville", "pays").agg(F.max(F.struct(*order)).alias("_l"), F.bool_or("moved").alias("moved")).select(
            "ville", "pays", "_l.*", "moved")


def start_refresh(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str,
                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the refresh over a folder of landed copies (Parquet, ``RAW_DOCUMENTS`` schema).

    The file source tracks which files were read in ``checkpoint_dir``; together
    with the per-batch commit in the store, each file is folded exactly once.
    """
    state = RefreshState(spark, state_root)
    reader = spark.readStream.schema(schemas.RAW_DOCUMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)

    def fold(docs: DataFrame, batch_id: int) -> None:
        named = json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
        state.fold(docs, batch_id, named)

    writer = stream.writeStream.foreachBatch(fold).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refreshed_star(spark: SparkSession, state_root: str) -> DataFrame:
    """The refreshed star joined into readings, as a load reports it."""
    star = MonthStore(spark, state_root).current()
    return S.star_readings(star.dim_ville, star.dim_temps, star.fact_aqi)
