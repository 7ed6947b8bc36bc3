"""The streaming refresh ends where the rules say, for any split and after restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from brume.operators import documents as D
from brume.sources.star_store import empty_star
from brume.streaming import refresh


def _expected(spark, raw_path):
    """Winner per (ville, instant) over every accepted copy, by (path, landed_at, pos)."""
    copies = D.parse_variant(spark.read.parquet(raw_path), keys=("source_path", "landed_at"))
    flat = D.readings_of(copies, carry=("landed_at",)).where("ville IS NOT NULL").collect()
    best = {(r.ville, r.timestamp_utc): r for r in sorted(flat, key=lambda r: (r.source_path, r.landed_at, r.pos))}
    return {(r.ville, r.pays, r.timestamp_utc): r for r in best.values()}


def _pieces(spark, raw_path, target, n, raw=None):
    raw = spark.read.parquet(raw_path) if raw is None else raw
    cuts = raw.select(F.unix_micros("landed_at").alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *sorted(set(int(c) for c in cuts)), None]
    t = F.unix_micros("landed_at")
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= t > lo
        if hi is not None:
            cond &= t <= hi
        yield raw.filter(cond).coalesce(1)


def _facts(spark, state_root):
    got = refresh.refreshed_star(spark, state_root).select(
        "nom", "pays", F.date_format("timestamp_utc", "yyyy-MM-dd'T'HH:mm:ss").alias("ts"), "aqi", "co", "nh3"
    ).collect()
    return {(r.nom, r.pays, r.ts + "+00:00"): r for r in got}


def test_refresh_equals_rules_after_stop_and_late_data(spark, data_dir, scratch):
    raw_path = os.path.join(data_dir, "sf0.001", "raw_documents.parquet")
    state_root, landing, ckpt = (os.path.join(scratch, p) for p in ("state", "landing", "ckpt"))
    refresh.RefreshState(spark, state_root).seed(empty_star(spark))
    pieces = list(_pieces(spark, raw_path, landing, 4))
    for p in pieces[:2]:
        p.write.mode("append").parquet(landing)
    refresh.start_refresh(spark, landing, state_root, ckpt, files_per_batch=1).awaitTermination()
    for p in pieces[2:]:
        p.write.mode("append").parquet(landing)
    refresh.start_refresh(spark, landing, state_root, ckpt, files_per_batch=1).awaitTermination()
    refresh.start_refresh(spark, landing, state_root, ckpt, files_per_batch=1).awaitTermination()

    expected = _expected(spark, raw_path)
    got = _facts(spark, state_root)
    assert set(got) == set(expected)
    for k, r in expected.items():
        assert got[k].aqi == r["aqi"] and got[k].co == r["co"] and got[k].nh3 == r["nh3"], k

    star = refresh.MonthStore(spark, state_root).current()
    assert star.fact_aqi.count() == star.fact_aqi.select("ville_id", "temps_id").distinct().count()
    assert star.dim_ville.count() == star.dim_ville.select("nom", "pays").distinct().count()


def test_replayed_batch_is_skipped(spark, data_dir, scratch):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "raw_documents.parquet"))
    state = refresh.RefreshState(spark, os.path.join(scratch, "state"))
    state.seed(empty_star(spark))
    state.fold(raw, 0)
    n = state.store.current().fact_aqi.count()
    parts = state.store.parts()
    state.fold(raw, 0)
    assert state.store.parts() == parts
    state.fold(raw, 1)
    assert state.store.current().fact_aqi.count() == n
    assert all(state.store.parts()[p] == at for p, at in parts.items())  # copies seen before change no part


def test_new_checkpoint_on_existing_state_loads_new_documents(spark, data_dir, scratch):
    raw_path = os.path.join(data_dir, "sf0.001", "raw_documents.parquet")
    state_root = os.path.join(scratch, "state")
    refresh.RefreshState(spark, state_root).seed(empty_star(spark))
    for i, piece in enumerate(_pieces(spark, raw_path, None, 2)):
        landing = os.path.join(scratch, f"landing-{i}")
        piece.write.parquet(landing)
        refresh.start_refresh(spark, landing, state_root, os.path.join(scratch, f"ckpt-{i}")).awaitTermination()
    assert set(_facts(spark, state_root)) == set(_expected(spark, raw_path))


def test_each_rejected_copy_is_quarantined_once(spark, data_dir, scratch):
    from brume.sources import versions
    from brume.streaming import quarantine

    raw = spark.read.parquet(os.path.join(data_dir, "odd", "raw_documents.parquet"))
    landing, root, ckpt = (os.path.join(scratch, p) for p in ("landing", "rejects", "ckpt"))
    commit = versions.commit
    for i, piece in enumerate(_pieces(spark, None, None, 3, raw)):
        piece.write.mode("append").parquet(landing)
        if i == 1:  # copies of the first piece arrive again, and the batch stops before its commit
            raw.where(raw.landed_at <= raw.agg(F.min("landed_at")).first()[0] + F.expr("INTERVAL 90 DAYS")).write.mode("append").parquet(landing)
            versions.commit = lambda *args: 1 / 0
            with pytest.raises(Exception):
                quarantine.start_quarantine(spark, landing, root, ckpt).awaitTermination()
            versions.commit = commit
        quarantine.start_quarantine(spark, landing, root, ckpt).awaitTermination()
    found = quarantine.quarantined(spark, root)
    rows = found.orderBy("landed_at").collect()
    judged = D.judge_copies(raw).where("reason IS NOT NULL").select("source_path", "landed_at", "reason").distinct()
    assert sorted((r.source_path, r.landed_at, r.reason) for r in rows) == sorted(map(tuple, judged.collect()))
    assert [r.batch_id for r in rows] == sorted(r.batch_id for r in rows) and rows[-1].batch_id == 2
    latest = raw.groupBy("source_path").agg(F.max("landed_at").alias("landed_at")).join(found, ["source_path", "landed_at"])
    assert {r.source_path for r in latest.collect()} == {r.source_path for r in D.reject_documents(raw).collect()}
