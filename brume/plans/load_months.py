"""Loading clean rows into a star kept by month: only months that change are read and written."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume import schemas
from brume.operators import audit
from brume.operators import star as S
from brume.operators.numbering import rank_rows
from brume.session import materialize
from brume.sources import versions
from brume.sources.month_store import NO_MONTH, MonthStore, month_of

REPORT = "annee int, mois int, inserted bigint, changed bigint, unchanged bigint"


@dataclass
class StagedMerge:
    """A merge that is written but not yet published: its parts, last ids, and fact counts by month."""

    parts: dict[str, int]
    last_ids: dict[str, int]
    counts: dict[int, tuple[int, int, int]]


def _compared(old: DataFrame, incoming: DataFrame) -> DataFrame:
    """Facts after the merge, with ``state`` inserted, changed or unchanged; NaN equals NaN."""
    t, s = old.alias("t"), incoming.withColumn("_src", F.lit(True)).alias("s")
    same_key = (F.col("t.ville_id") == F.col("s.ville_id")) & (F.col("t.temps_id") == F.col("s.temps_id"))
    src, tgt = F.col("s._src").isNotNull(), F.col("t.fact_id").isNotNull()
    same = F.lit(True)
    for c in S.FACT_VALUES:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    state = F.when(~tgt, "inserted").when(src & ~same, "changed").otherwise("unchanged")
    return t.join(s, same_key, "full").select(
        "t.fact_id", *[F.coalesce(f"t.{c}", f"s.{c}").alias(c) for c in ("ville_id", "temps_id")],
        *[F.when(src, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in S.FACT_VALUES],
        F.coalesce("t.month", "s.month").alias("month"), state.alias("state"),
    )


def _dated(store: MonthStore, months: list[int]) -> DataFrame:
    """The stored facts of some months with their ``month``."""
    times = store.table("dim_temps", schemas.DIM_TEMPS, months).select("temps_id", month_of().alias("month"))
    return store.table("fact_aqi", schemas.FACT_AQI, months).join(times, "temps_id").select(*schemas.FACT_AQI.fieldNames(), "month")


def stage_merge(store: MonthStore, version: str, source: DataFrame, locations: DataFrame) -> StagedMerge:
    """Writes the tables and months that ``source`` changes, as parts of an uncommitted version.

    ``source``: typed clean rows, one per city, country and instant. A fact's month follows from
    its instant, so the rows meet the stored instants and facts of their own months alone. The
    rows that the merge brings in are audited; what was stored earlier isn't judged again.
    """
    months = [r["month"] for r in source.select(month_of().alias("month")).distinct().collect()]
    villes = S.upsert_locations(store.table("dim_ville", schemas.DIM_VILLE), locations)
    dim_ville = store.stage("dim_ville", villes.table, version)
    parts, last_ids = {"dim_ville": dim_ville.count()}, {}

    old_times = store.table("dim_temps", schemas.DIM_TEMPS, months)
    last = store.last_id("dim_temps")
    new_times = materialize(S.insert_new_times(old_times, source, last).inserted, "new-instants")
    dim_temps = old_times.unionByName(new_times)
    grown = [r["month"] for r in new_times.select(month_of().alias("month")).distinct().collect()]
    if grown:
        parts |= store.stage_months("dim_temps", dim_temps.withColumn("month", month_of()).where(F.col("month").isin(grown)), version)
        last_ids["dim_temps"] = last + new_times.count()

    keyed = S.join_time_key(S.join_location_key(source, dim_ville), dim_temps, carry=("timestamp_utc",))
    incoming = keyed.withColumn("month", month_of()).drop("timestamp_utc")
    merged = materialize(_compared(_dated(store, months), incoming), "merged-facts")
    states = merged.groupBy("month").pivot("state", ["inserted", "changed", "unchanged"]).count().fillna(0).collect()
    counts = {r["month"]: (r["inserted"], r["changed"], r["unchanged"]) for r in states}
    touched = [m for m, (inserted, changed, _) in counts.items() if inserted or changed]
    if touched:
        last = store.last_id("fact_aqi")
        new = merged.where("state = 'inserted'").drop("fact_id", "state")
        new = materialize(rank_rows(new, [F.col("ville_id"), F.col("temps_id")], "fact_id", start=last), "new-facts")
        kept = merged.where((F.col("state") != "inserted") & F.col("month").isin(touched)).drop("state")
        facts = kept.unionByName(new)
        audit.assert_changes_valid(
            # A changed fact keeps its id and key, so only inserted rows can bring a violation in.
            {"dim_ville": villes.inserted, "dim_temps": new_times, "fact_aqi": new},
            {"dim_ville": dim_ville, "dim_temps": dim_temps, "fact_aqi": facts},
        )
        parts |= store.stage_months("fact_aqi", facts, version)
        last_ids["fact_aqi"] = last + sum(inserted for inserted, _, _ in counts.values())
    return StagedMerge(parts, last_ids, counts)


def load_changed_months(clean: DataFrame, store: MonthStore, order: tuple[str, ...] = ()) -> DataFrame:
    """Merges typed clean rows into the store and reports what each month gained.

    The result is that of ``load.load_star``. A month in which nothing is inserted or changed
    stays as it is, unwritten. A stopped load leaves the earlier star current, and a repeated
    one writes no facts.

    Returns ``(annee, mois, inserted, changed, unchanged)`` for every month with facts; the
    counts of untouched months come from the commit log.
    """
    version = versions.new_version()
    source = materialize(S.load_source(clean, order), "load-source")
    staged = stage_merge(store, version, source, S.distinct_locations(source))
    store.publish(version, staged.parts, staged.last_ids)
    sizes = {int(p.split("=")[1]): rows for p, (_, rows) in store.parts().items() if p.startswith("fact_aqi/")}
    report = [(m // 100, m % 100, *staged.counts.get(m, (0, 0, rows))) for m, rows in sizes.items() if m != NO_MONTH]
    return store.spark.createDataFrame(report, REPORT)
