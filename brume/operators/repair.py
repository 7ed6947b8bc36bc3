"""Repairing a star in which cities or instants were stored several times.

Duplicate dimension rows are mapped to the one that survives, and facts follow that map. The
city map is small (one row per stored city) and adaptive execution broadcasts it after
measuring it; facts are exchanged once to the map of instants and once to their new key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume import schemas
from brume.operators.star import FACT_VALUES, time_attributes
from brume.session import materialize
from brume.sources.star_store import Star

#: A country code that earlier loads mistook for a missing value.
LOST_COUNTRY = "NA"


@dataclass
class Repair:
    """The repaired star, and the facts set aside because their city or instant is missing."""

    star: Star
    orphans: DataFrame


def _known(measure: str):
    return F.when(~F.isnan(measure), F.col(measure)).alias(measure)


def restore_countries(dim_ville: DataFrame, locations: DataFrame) -> DataFrame:
    """Gives a city without country the code ``NA`` if the registry lists its name under ``NA`` and never without one."""
    lost = locations.groupBy(F.col("ville").alias("nom")).agg(
        (F.coalesce(F.bool_or(F.col("pays") == LOST_COUNTRY), F.lit(False)) & ~F.bool_or(F.col("pays").isNull())).alias("_lost"))
    pays = F.when(F.col("pays").isNull() & F.col("_lost"), F.lit(LOST_COUNTRY)).otherwise(F.col("pays"))
    return dim_ville.join(lost.where("_lost"), "nom", "left").withColumn("pays", pays).select(*schemas.DIM_VILLE.fieldNames())


def repair_star(prior: Star, locations: DataFrame) -> Repair:
    """Merges repeated cities and instants, re-points their facts, and turns NaN into missing values.

    Cities equal in name and country (nulls equal) become the one with the greatest id, and
    instants likewise; calendar columns are derived anew. Of several facts that then share a
    city and an instant, the one with the greatest earlier (city id, fact id) stays whole.
    Dimension rows without an id, a name or an instant are left out. Repairing again changes
    nothing, and the result breaks no constraint.
    """
    cities = restore_countries(prior.dim_ville, locations).where("ville_id IS NOT NULL AND nom IS NOT NULL")
    survivors = F.max(F.struct("ville_id", "latitude", "longitude")).alias("_s")
    merged = cities.groupBy("nom", "pays").agg(survivors, F.collect_set("ville_id").alias("_ids"))
    merged = materialize(merged.select("_s.ville_id", "nom", "pays", "_s.latitude", "_s.longitude", "_ids"), "repaired-cities")
    city_map = merged.select(F.explode("_ids").alias("old_ville"), F.col("ville_id").alias("new_ville"))

    instants = prior.dim_temps.where("temps_id IS NOT NULL AND timestamp_utc IS NOT NULL")
    # Ids of one instant are few: one for each load that stored it.
    last = instants.groupBy("timestamp_utc").agg(F.max("temps_id").alias("temps_id"), F.collect_set("temps_id").alias("_ids"))
    last = materialize(last, "repaired-instants")
    time_map = last.select(F.explode("_ids").alias("old_temps"), F.col("temps_id").alias("new_temps"))
    dim_temps = time_attributes(last).join(last.select("timestamp_utc", "temps_id"), "timestamp_utc")

    f = prior.fact_aqi
    mapped = f.join(city_map, f["ville_id"] == city_map["old_ville"], "left").join(time_map, f["temps_id"] == time_map["old_temps"], "left")
    mapped = materialize(mapped.drop("old_ville", "old_temps"), "mapped-facts")
    found = F.col("new_ville").isNotNull() & F.col("new_temps").isNotNull() & F.col("fact_id").isNotNull()
    best = F.max(F.struct("ville_id", "fact_id", *FACT_VALUES)).alias("_b")
    facts = mapped.where(found).groupBy("new_ville", "new_temps").agg(best).select(
        "_b.fact_id", F.col("new_ville").alias("ville_id"), F.col("new_temps").alias("temps_id"), *[f"_b.{c}" for c in FACT_VALUES])
    facts = facts.select("fact_id", "ville_id", "temps_id", "aqi", *[_known(m) for m in schemas.MEASURES])
    star = Star(merged.drop("_ids"), dim_temps.select(*schemas.DIM_TEMPS.fieldNames()), facts)
    return Repair(star, mapped.where(~found).select(*schemas.FACT_AQI.fieldNames()))
