"""Merges into the star: inserts, updates, replays, ids and the audit."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brume import schemas
from brume.operators import star as S
from brume.operators.numbering import rank_rows
from brume.sources.star_store import empty_star

T1 = dt.datetime(2026, 1, 1, 0, 0, 0)
T2 = dt.datetime(2026, 1, 1, 1, 0, 0)


def _clean(spark, rows):
    return spark.createDataFrame(rows, schemas.CLEAN_TYPED)


def _row(ville, pays, lat, ts, aqi=1, co=1.0):
    """A made-up clean reading for the tests."""
    return (ville, pays, lat, 2.0, ts, aqi, co, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)


def _facts(star):
    return {(r.ville_id, r.temps_id): r for r in star.fact_aqi.collect()}


def test_nan_kept_until_overwritten(spark):
    prior = empty_star(spark)
    target = spark.createDataFrame([(1, 1, 1, 2, float("nan"), *[1.0] * 7)], schemas.FACT_AQI)
    src = spark.createDataFrame([(1, 2, 3, 1.0, *[1.0] * 7)],
                                "ville_id BIGINT, temps_id BIGINT, aqi INT, " +
                                ", ".join(f"{m} DOUBLE" for m in schemas.MEASURES))
    merged = S.upsert_facts(target, src).table.orderBy("fact_id").collect()
    assert merged[0].co != merged[0].co and merged[1].fact_id == 2
    assert prior.fact_aqi.count() == 0


def test_rank_rows_consecutive_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = rank_rows(df.repartition(13), [F.col("k").asc()], "r", start=100).collect()
    assert sorted(r.r for r in ranked) == list(range(101, 5101))
    assert all(r.r == r.k + 101 for r in ranked)


def test_new_instants_are_spread_over_tasks(spark):
    instants = spark.range(100_000).select(F.timestamp_seconds("id").alias("timestamp_utc"))
    target = S.time_attributes(instants.where("unix_seconds(timestamp_utc) % 2 = 0")).selectExpr("unix_seconds(timestamp_utc) AS temps_id", "*")
    new = S.insert_new_times(target, instants).new_keys
    tasks = new.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 50_000
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
