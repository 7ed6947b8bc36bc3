"""Jobs over the test tables equal their DuckDB reference queries, value for value."""

import datetime as dt
import math
import os

import duckdb
import pytest

from brume.plans import catalog
from brume.plans.reference_sql import BY_JOB


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        # Twelve significant digits: sums may differ in the last bits by summation order.
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(BY_JOB))
def test_job_equals_reference_sql(spark, data_dir, scale, job):
    folder = os.path.join(data_dir, scale)
    got = getattr(catalog, job)(spark, folder)
    cur = _duck(folder).execute(BY_JOB[job])
    names = [d[0] for d in cur.description]
    assert sorted(names) == sorted(got.columns)
    idx = [names.index(c) for c in got.columns]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=repr)
    actual = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=repr)
    assert len(actual) == len(expected)
    assert actual == expected
