"""The star kept by month equals the star that is written whole, and unchanged months stay in place."""

import datetime as dt
import os

import pytest

from brume import schemas
from brume.operators import star as S
from brume.plans import catalog, load_months
from brume.sources.clean_export import scan_clean_csv_lines
from brume.sources.month_store import MonthStore
from brume.sources.star_store import star_from_tables


def _rows(df):
    def norm(v):
        return "nan" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_equals_whole_star_and_repeats_write_nothing(spark, data_dir, scratch, scale):
    folder = os.path.join(data_dir, scale)
    store = MonthStore(spark, scratch)
    store.seed(star_from_tables(spark, folder))
    lines = scan_clean_csv_lines(spark.read.parquet(os.path.join(folder, "clean_csv_lines.parquet")))
    order = ("file_name", "line_no")
    report = load_months.load_changed_months(lines, store, order).collect()
    star = store.current()
    assert _rows(S.star_readings(star.dim_ville, star.dim_temps, star.fact_aqi)) == _rows(catalog.load_star(spark, folder))
    counts = {r["table_name"]: r for r in catalog.upsert_change_counts(spark, folder).collect()}
    assert sum(r.inserted for r in report) == counts["fact_aqi"]["new"]
    assert sum(r.inserted + r.changed + r.unchanged for r in report) == star.fact_aqi.count()

    before = {p: v for p, v in store.parts().items() if p.startswith("fact")}
    again = load_months.load_changed_months(lines, store, order).collect()
    assert {p: v for p, v in store.parts().items() if p.startswith("fact")} == before
    assert all(r.inserted == r.changed == 0 for r in again)


def _clean(rows):
    return [(v, "FR", 1.0, 2.0, t, 1, co, *[1.0] * 7) for v, t, co in rows]


def test_only_the_months_of_a_batch_are_written(spark, scratch):
    store = MonthStore(spark, scratch)
    jan, feb = dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1)
    first = spark.createDataFrame(_clean([("A", jan, 1.0), ("A", feb, None)]), schemas.CLEAN_TYPED)
    assert _rows(load_months.load_changed_months(first, store)) == [(2025, 1, 1, 0, 0), (2025, 2, 1, 0, 0)]
    january = store.parts()["fact_aqi/month=202501"]
    second = spark.createDataFrame(_clean([("A", jan, 1.0), ("A", feb, 3.0), ("B", feb, float("nan"))]), schemas.CLEAN_TYPED)
    assert _rows(load_months.load_changed_months(second, store)) == [(2025, 1, 0, 0, 1), (2025, 2, 1, 1, 0)]
    assert store.parts()["fact_aqi/month=202501"] == january
    assert _rows(load_months.load_changed_months(second, store)) == [(2025, 1, 0, 0, 1), (2025, 2, 0, 0, 2)]
