"""Instant text, calendar fields, and the clean CSV export read and written."""

import csv
import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brume import schemas
from brume.functions.timefmt import instant_to_iso, parse_utc_timestamp
from brume.operators import star as S
from brume.sources import clean_export

UTC = dt.timezone.utc


def test_weekday_and_calendar_in_utc(spark):
    df = spark.createDataFrame([("2024-01-05T23:59:59+00:00",), ("2024-01-06T00:00:00+00:00",)], "t STRING")
    dim = S.build_time_dimension(df.select(parse_utc_timestamp("t").alias("timestamp_utc")))
    rows = {r.timestamp_utc.replace(tzinfo=None).isoformat(): r for r in dim.collect()}
    fri, sat = rows["2024-01-05T23:59:59"], rows["2024-01-06T00:00:00"]
    assert (fri.jour_semaine, fri.est_weekend, fri.date, fri.heure) == ("Vendredi", False, dt.date(2024, 1, 5), 23)
    assert (sat.jour_semaine, sat.est_weekend, sat.date, sat.heure) == ("Samedi", True, dt.date(2024, 1, 6), 0)


def test_parse_offsets_and_fractions(spark):
    texts = ["2026-07-25T08:22:07+00:00", "2026-07-25T08:22:07Z", "2026-07-25T10:22:07+02:00",
             "2026-07-25T08:22:07.5+00:00", "2026-07-25T08:22:07.123456+00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select(F.unix_micros(parse_utc_timestamp("t")).alias("u")).collect()
    base = int(dt.datetime(2026, 7, 25, 8, 22, 7, tzinfo=UTC).timestamp()) * 1_000_000
    assert [r.u for r in got] == [base, base, base, base + 500_000, base + 123_456]
    back = df.select(instant_to_iso(parse_utc_timestamp("t")).alias("s")).collect()
    assert back[0].s == "2026-07-25T08:22:07+00:00" and back[4].s == "2026-07-25T08:22:07.123456+00:00"


def test_unparseable_instant_stops_the_job(spark):
    df = spark.createDataFrame([("yesterday",)], "t STRING")
    with pytest.raises(Exception):
        df.select(parse_utc_timestamp("t")).collect()


def _lines(spark, rows):
    header = ",".join(schemas.CLEAN_COLUMNS)
    data = [("f.csv", 1, header)] + [("f.csv", i + 2, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, schemas.CSV_LINES)


def test_csv_fields_quotes_nulls_and_whole_aqi(spark):
    # Made-up export lines for the test.
    rows = ['"Gekset, Kerfaz",NA,49.0,-172.75,2026-01-01T00:00:00+00:00,2.0,1.5,,3,4,5,6,7,8',
            ',FR,1,2,2026-01-01T00:00:00.250000+00:00,,,,,,,,,',
            '"Say ""hi""",,1e-4,0,2026-01-01T01:00:00+00:00,3,0,0,0,0,0,0,0,0']
    got = clean_export.scan_clean_csv_lines(_lines(spark, rows)).orderBy("line_no").collect()
    assert got[0].ville == "Gekset, Kerfaz" and got[0].pays == "NA" and got[0].aqi == 2 and got[0].no is None
    assert got[1].ville is None and got[1].aqi is None and got[1].timestamp_utc.microsecond == 250000
    assert got[2].ville == 'Say "hi"' and got[2].pays is None and got[2].latitude == 1e-4


def test_csv_fractional_aqi_is_an_error(spark):
    rows = ['A,FR,1,2,2026-01-01T00:00:00+00:00,2.5,1,1,1,1,1,1,1,1']
    with pytest.raises(Exception):
        clean_export.scan_clean_csv_lines(_lines(spark, rows)).collect()


def test_csv_lines_equal_python_csv_reader(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01", "clean_csv_lines.parquet")
    got = clean_export.scan_clean_csv_lines(spark.read.parquet(path)).toPandas()
    pdf = pd.read_parquet(path).drop_duplicates(["file_name", "line_no"])
    pdf = pdf[pdf.line_no > 1]
    assert len(got) == len(pdf)
    exp = {}
    for f, n, line in zip(pdf.file_name, pdf.line_no, pdf.line):
        exp[(f, n)] = next(csv.reader([line]))
    for r in got.itertuples():
        fields = exp[(r.file_name, r.line_no)]
        assert (r.ville if r.ville is not None else "") == fields[0]
        assert (r.pays if r.pays is not None else "") == fields[1]
        for i, c in enumerate(["latitude", "longitude"], start=2):
            v = getattr(r, c)
            assert (fields[i] == "" and pd.isna(v)) or float(fields[i]) == v
        assert (fields[5] == "" and pd.isna(r.aqi)) or int(float(fields[5])) == r.aqi
        for i, m in enumerate(schemas.MEASURES, start=6):
            v = getattr(r, m)
            assert (fields[i] == "" and pd.isna(v)) or float(fields[i]) == v


def test_export_round_trip_and_empty_write_keeps_export(spark, scratch):
    # Made-up clean rows for the test: a comma, quotes, padding, NA, nulls and extreme doubles.
    rows = [("Gekset, Kerfaz", "NA", 49.0316, -172.7515, "2026-01-01T00:00:00+00:00", 2, 0.0001, None,
             1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
            ("  Quote \"q\"", None, None, None, "2026-01-01T00:00:00+00:00", None, 1e300, -0.0,
             1.0, 2.0, 3.0, 4.0, 5.0, 6.0)]
    clean = spark.createDataFrame(rows, schemas.CLEAN)
    root = os.path.join(scratch, "export")
    first = clean_export.write_clean_csv(clean, root)
    assert first is not None
    back = clean_export.read_current_export(spark, root)
    back = back.select(*[instant_to_iso(c).alias(c) if c == "timestamp_utc" else F.col(c)
                         for c in schemas.CLEAN_COLUMNS])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)
    assert clean_export.write_clean_csv(spark.createDataFrame([], schemas.CLEAN), root) is None
    assert clean_export.read_current_export(spark, root).count() == 2


def test_missing_export_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        clean_export.read_current_export(spark, os.path.join(scratch, "nothing"))
