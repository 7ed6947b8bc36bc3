"""Reports over the clean table and the star.

Both aggregate before they join or shuffle: partial aggregation reduces a
dominant city to one row per task and day before the exchange, and names are
attached to the few aggregated rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.functions.timefmt import parse_utc_timestamp


def _known(c: str) -> Column:
    """A stored measure with NaN read as missing."""
    return F.when(~F.isnan(c), F.col(c))


def daily_city_summary(dim_ville: DataFrame, dim_temps: DataFrame, fact: DataFrame) -> DataFrame:
    """Per city and UTC date: readings, mean and max index, mean PM2.5 and PM10.

    Facts are keyed to their date, aggregated per (city id, date), and only then
    joined to the city names. Facts without both dimension rows are left out.
    """
    dated = fact.join(dim_temps.select("temps_id", "date"), "temps_id")
    per_day = dated.groupBy("ville_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.avg(_known("pm2_5")).alias("mean_pm2_5"),
        F.avg(_known("pm10")).alias("mean_pm10"),
    )
    return per_day.join(dim_ville.select("ville_id", "nom", "pays"), "ville_id").select(
        "nom", "pays", "date", "readings", "mean_aqi", "max_aqi", "mean_pm2_5", "mean_pm10"
    )


def daily_coverage(clean: DataFrame) -> DataFrame:
    """Per city, country and UTC date of the clean table: readings, distinct hours, first and last instant.

    An hourly collector should cover 24 hours a day; fewer hours show gaps.
    """
    ts = parse_utc_timestamp("timestamp_utc")
    rows = clean.filter(F.col("ville").isNotNull()).select(
        "ville", "pays", "timestamp_utc", F.to_date(ts).alias("date"), F.hour(ts).alias("_h"))
    return rows.groupBy("ville", "pays", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("_h").alias("hours_covered"),
        F.min("timestamp_utc").alias("first"),
        F.max("timestamp_utc").alias("last"),
    )
