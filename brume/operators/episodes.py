"""Episodes of bad air: unbroken runs of bad readings in each city's history.

A city's history is cut into months, so one city with most readings still spreads over many
tasks. What a month needs to know of the time before it is the last reading of the month
before, and how many episodes began by then; that is one row per city and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brume.session import materialize

BAD = 4
WORST = 5
MAX_GAP = "INTERVAL 2 HOURS"


def pollution_episodes(readings: DataFrame) -> DataFrame:
    """One row per run of readings with index 4 or 5, each at most two hours after the one before.

    ``readings``: clean rows with the instant parsed, one per city, country and instant. Those
    without a city, or with an index outside 1 to 5, are ignored and end no episode; any other
    reading between two bad ones does. Columns: ``ville``, ``pays``, ``first_at``, ``last_at``,
    ``readings``, ``peak_aqi`` and ``max_pm2_5`` (null when no reading has a value).
    """
    usable = readings.where(F.col("ville").isNotNull() & F.col("aqi").between(1, WORST)).select(
        "ville", "pays", "timestamp_utc", "aqi", "pm2_5", F.date_trunc("month", "timestamp_utc").alias("block"))
    inside = Window.partitionBy("ville", "pays", "block").orderBy("timestamp_utc")
    before = F.lag(F.struct(F.col("timestamp_utc").alias("at"), F.col("aqi").alias("aqi"))).over(inside)
    rows = materialize(usable.withColumn("before", before), "readings-by-month")

    def begins(previous: str):
        """A bad reading begins an episode unless a bad one came shortly before it."""
        continued = (F.col(f"{previous}.aqi") >= BAD) & (F.col("timestamp_utc") <= F.col(f"{previous}.at") + F.expr(MAX_GAP))
        return (F.col("aqi") >= BAD) & ~F.coalesce(continued, F.lit(False))

    ends = rows.groupBy("ville", "pays", "block").agg(
        F.min(F.struct("timestamp_utc", "aqi")).alias("first"), F.max(F.struct(F.col("timestamp_utc").alias("at"), "aqi")).alias("last"),
        F.count_if(begins("before") & F.col("before").isNotNull()).alias("later"))
    months = Window.partitionBy("ville", "pays").orderBy("block")
    borders = ends.withColumn("previous", F.lag("last").over(months)).select("*", "first.*").withColumn("starts", begins("previous"))
    total = F.sum(F.col("later") + F.col("starts").cast("int")).over(months.rowsBetween(Window.unboundedPreceding, -1))
    borders = materialize(
        borders.select(F.col("ville").alias("of"), F.col("pays").alias("land"), F.col("block").alias("month"), "previous",
                       F.coalesce(total, F.lit(0)).alias("earlier")), "month-borders")

    same = (F.col("ville") == F.col("of")) & F.col("pays").eqNullSafe(F.col("land")) & (F.col("block") == F.col("month"))
    joined = rows.join(borders, same).withColumn("before", F.coalesce("before", "previous"))
    number = F.col("earlier") + F.sum(begins("before").cast("int")).over(inside)
    return joined.withColumn("episode", number).where(F.col("aqi") >= BAD).groupBy("ville", "pays", "episode").agg(
        F.min("timestamp_utc").alias("first_at"), F.max("timestamp_utc").alias("last_at"), F.count(F.lit(1)).alias("readings"),
        F.max("aqi").alias("peak_aqi"), F.max("pm2_5").alias("max_pm2_5")).drop("episode")
