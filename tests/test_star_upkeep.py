"""Repair, reconciliation, gaps and episodes on hand-written rows, and their laws on the test tables."""

import datetime as dt
import json
import os

import pytest

from brume import schemas
from brume.operators import star as S
from brume.operators.episodes import pollution_episodes
from brume.operators.reconcile import reconcile
from brume.operators.repair import repair_star
from brume.plans import catalog
from brume.sources.star_store import Star
from brume.sources.tables import scan_locations

T = dt.datetime(2025, 1, 31, 22)
HOUR = dt.timedelta(hours=1)
NAN = float("nan")


def _rows(df):
    def norm(v):
        return "nan" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _fact(fact_id, ville_id, temps_id, aqi, co=1.0):
    return (fact_id, ville_id, temps_id, aqi, co, *[0.0] * 7)


def _clean(spark, rows):
    """Clean rows from (ville, pays, instant, aqi, pm2_5)."""
    return spark.createDataFrame([(v, p, 1.0, 2.0, t, a, 1.0, 0.0, 0.0, 0.0, 0.0, pm, 0.0, 0.0) for v, p, t, a, pm in rows], schemas.CLEAN_TYPED)


def test_repair_merges_cities_and_instants(spark):
    sites = spark.createDataFrame([("Windhoek", "NA", 0.0, 0.0), ("Both", "NA", 0.0, 0.0), ("Both", None, 0.0, 0.0)], schemas.SITES)
    villes = spark.createDataFrame(
        [(1, "Windhoek", None, 1.0, 1.0), (2, "Windhoek", None, 2.0, 2.0), (3, "Windhoek", "NA", 3.0, None), (4, "Both", None, 4.0, 4.0),
         (5, "Paris", "FR", 5.0, 5.0)], schemas.DIM_VILLE)
    times = S.time_attributes(spark.createDataFrame([(T,), (T + HOUR,)], "timestamp_utc timestamp"))
    temps = times.selectExpr("hour(timestamp_utc) AS temps_id", "*").union(times.where("heure = 22").selectExpr("50", "*"))
    facts = spark.createDataFrame(
        [_fact(1, 1, 22, 1), _fact(2, 2, 50, None, NAN), _fact(3, 1, 23, 3), _fact(4, 4, 22, 4), _fact(5, 9, 22, 5), _fact(6, 4, 99, 6)], schemas.FACT_AQI)
    found = repair_star(Star(villes, temps, facts), sites)
    assert _rows(found.star.dim_ville) == [(3, "Windhoek", "NA", 3.0, None), (4, "Both", None, 4.0, 4.0), (5, "Paris", "FR", 5.0, 5.0)]
    assert {(r.fact_id, r.ville_id, r.temps_id, r.aqi, r.co) for r in found.star.fact_aqi.collect()} == {
        (2, 3, 50, None, None), (3, 3, 23, 3, 1.0), (4, 4, 50, 4, 1.0)}
    assert {r.fact_id for r in found.orphans.collect()} == {5, 6}


def test_reconcile_names_the_columns_that_differ(spark):
    clean = _clean(spark, [("A", None, T, 1, 1.0), ("A", "NA", T, 1, 1.0), ("B", "FR", T, None, 2.0), ("C", "FR", T, 2, None), ("D", "FR", T, 1, 1.0), (None, "FR", T, 1, 1.0)])
    stored = clean.where("ville != 'D' AND pays IS DISTINCT FROM 'NA'").withColumnRenamed("ville", "nom")
    more = stored.where("nom = 'B'").selectExpr("* EXCEPT (aqi, pm2_5)", "3 AS aqi", "double(null) AS pm2_5")
    changed = stored.where("nom = 'C'").selectExpr("* EXCEPT (pm2_5)", "0D AS pm2_5")
    star = stored.where("nom != 'C'").unionByName(more).unionByName(changed).unionByName(stored.where("nom = 'A'").selectExpr("* EXCEPT (nom)", "'E' AS nom"))
    assert _rows(reconcile(clean, star)) == [
        ("A", "NA", T, "missing", []), ("B", "FR", T, "changed", ["aqi", "pm2_5"]), ("C", "FR", T, "changed", ["pm2_5"]),
        ("D", "FR", T, "missing", []), ("E", None, T, "extra", [])]


def test_no_reading_is_missing_after_a_load(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    star = catalog.rebuild_and_load(spark, folder)
    from brume.plans.clean import typed_clean

    found = reconcile(typed_clean(catalog.rebuild_clean(spark, folder)), star).where("status != 'extra'")
    assert found.count() == 0


def _episodes(rows):
    """Runs found by walking each city's readings in order."""
    found, last = [], {}
    for v, p, t, a, pm in sorted((r for r in rows if r[0] is not None and r[3] in range(1, 6)), key=lambda r: (r[0], r[1] or "", r[2])):
        before = last.get((v, p))
        if a >= 4 and before and before[1] >= 4 and t - before[0] <= 2 * HOUR:
            found[-1][3:] = [t, found[-1][4] + 1, max(found[-1][5], a), max((x for x in (found[-1][6], pm) if x is not None), default=None)]
        elif a >= 4:
            found.append([v, p, t, t, 1, a, pm])
        last[v, p] = t, a
    return sorted(map(tuple, found), key=repr)


def test_episodes_cross_months_and_end_at_gaps(spark, data_dir):
    levels = [4, 5, None, 5, 0, 4, 3, 4, 4, 1, 5]
    rows = [("A", p, T + i * HOUR, a, None if i % 3 else float(i)) for p in (None, "NA") for i, a in enumerate(levels)]
    rows += [("A", None, T + 30 * HOUR, 5, 1.0), ("A", None, T + 32 * HOUR, 4, None), ("A", None, T + 35 * HOUR, 4, 2.0), (None, "NA", T, 5, 1.0)]
    rows += [("B", "FR", dt.datetime(2025, m, 1), 5, 1.0) for m in range(1, 13)]
    assert _rows(pollution_episodes(_clean(spark, rows))) == _episodes(rows)
    folder = os.path.join(data_dir, "sf0.01")
    from brume.plans.clean import typed_clean

    clean = typed_clean(catalog.rebuild_clean_by_country(spark, folder)).select("ville", "pays", "timestamp_utc", "aqi", "pm2_5")
    assert _rows(catalog.pollution_episodes(spark, folder)) == _episodes([tuple(r) for r in clean.collect()])
