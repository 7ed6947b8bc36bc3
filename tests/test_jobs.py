"""Whole jobs over the test tables: round trips and replays."""

import os

from pyspark.sql import functions as F

from brume.plans import catalog


def _rows(df):
    def norm(v):
        return "nan" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_export_reads_back_equal_to_clean_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    assert _rows(catalog.write_clean_csv(spark, folder)) == _rows(catalog.rebuild_clean(spark, folder))


def test_interrupted_and_replayed_load_equals_one_load(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    assert _rows(catalog.load_star_rerun(spark, folder)) == _rows(catalog.load_star(spark, folder))


def test_rebuild_and_load_contains_every_located_clean_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    star = catalog.rebuild_and_load(spark, folder)
    clean = catalog.rebuild_clean(spark, folder).filter(F.col("ville").isNotNull())
    keys = star.select(F.col("nom").alias("ville"), "pays",
                       F.date_format("timestamp_utc", "yyyy-MM-dd'T'HH:mm:ss").alias("t"))
    want = clean.select("ville", "pays", F.substring("timestamp_utc", 1, 19).alias("t"))
    cond = [want.ville == keys.ville, want.pays.eqNullSafe(keys.pays), want.t == keys.t]
    assert want.join(keys, cond, "left_anti").count() == 0
    assert star.count() == star.select("fact_id").distinct().count()


def test_sorted_clean_table_is_numbered_in_export_order(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = catalog.sort_chronological(spark, folder).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.timestamp_utc, r.ville is None, r.ville or "") for r in rows]
    assert keys == sorted(keys)
