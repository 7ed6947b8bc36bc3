"""Document rules, explosion and keep-last, on hand-written documents and the test tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from brume import schemas
from brume.functions.json_rules import _judged_entries, typed_entries
from brume.operators import documents as D

T0 = dt.datetime(2026, 1, 1)

ENTRY = '{"main":{"aqi":2},"components":{"co":1.5,"no":0,"no2":3,"o3":4,"so2":5,"pm2_5":6,"pm10":7,"nh3":8},"dt":%s}'
META = '"_meta":{"ville":"Paris","pays":"FR","lat":48.85,"lon":2.35}'

# Made-up documents for the test, each paired with whether it must be accepted.
EDGE_DOCS = {
    "three_entries": ('{"list":[%s,%s,{"main":{"aqi":1}}],%s}' % (ENTRY % 10, ENTRY % 0, META), True),
    "list_missing": ('{%s}' % META, True),
    "list_empty": ('{"list":[],%s}' % META, True),
    "meta_missing": ('{"list":[%s]}' % (ENTRY % 10), True),
    "pollutant_missing": ('{"list":[{"main":{},"components":{"co":1},"dt":5}],%s}' % META, True),
    "unknown_keys": ('{"cod":"200","coord":{"lon":0,"lat":0},"list":[%s],%s,"debug":"x"}' % (ENTRY % 7, META), True),
    "meta_null": ('{"list":[%s],"_meta":null}' % (ENTRY % 10), False),
    "list_null": ('{"list":null,%s}' % META, False),
    "entry_null": ('{"list":[%s,null],%s}' % (ENTRY % 10, META), False),
    "timed_components_null": ('{"list":[%s,{"main":{"aqi":1},"components":null,"dt":9}],%s}' % (ENTRY % 10, META), False),
    "timed_main_null": ('{"list":[{"main":null,"components":{},"dt":9}],%s}' % META, False),
    "untimed_components_null": ('{"list":[%s,{"main":{"aqi":1},"components":null}],%s}' % (ENTRY % 10, META), True),
    "truncated": ('{"list":[%s' % (ENTRY % 10), False),
    "array_root": ('[%s]' % (ENTRY % 10), False),
    "empty": ("", False),
    "dt_text": ('{"list":[%s],%s}' % (ENTRY % '"10"', META), False),
    "dt_millis": ('{"list":[%s],%s}' % (ENTRY % 1767225600000, META), False),
    "dt_fraction": ('{"list":[%s],%s}' % (ENTRY % 10.5, META), False),
    "measure_text": ('{"list":[{"main":{"aqi":1},"components":{"co":"1.5"},"dt":3}],%s}' % META, False),
    "city_number": ('{"list":[%s],"_meta":{"ville":12345}}' % (ENTRY % 10), False),
    "city_null": ('{"list":[%s],"_meta":{"ville":null,"pays":"FR"}}' % (ENTRY % 10), True),
    "second_object": ('{"list":[%s],%s}{"list":[]}' % (ENTRY % 10, META), True),
    "aqi_out_of_range": ('{"list":[{"main":{"aqi":9},"components":{},"dt":1}],%s}' % META, True),
    "repeated_keys": ('{"x":1,"x":2,"list":null,"list":[%s],%s}' % (ENTRY % 10, META), True),
    "indented": ('{\n  "list": [\n    %s\n  ],\n  %s\n}\n' % (ENTRY % 10, META), True),
}


def _docs(spark, items):
    rows = [(f"X/X_current_{name}.json", T0, body) for name, (body, _) in items.items()]
    return spark.createDataFrame(rows, "source_path STRING, landed_at TIMESTAMP, body STRING")


def test_edge_documents_accepted_or_rejected_whole(spark):
    got = {r.source_path: r.accepted for r in D.parse_documents(_docs(spark, EDGE_DOCS)).collect()}
    for name, (_, accepted) in EDGE_DOCS.items():
        assert got[f"X/X_current_{name}.json"] is accepted, name


def test_repeated_keys_and_line_ends_reach_the_export_unchanged(spark, scratch):
    from brume.sources import clean_export

    body = '{"list":[{"dt":5,"dt":6,"main":{"aqi":1,"aqi":3},"components":{"co":1,"co":null}}],"_meta":{"ville":"x","ville":"A\\nB\\r, \\"C\\""}}'
    clean = D.clean_table(_docs(spark, {"odd": (body, True)}))
    row = clean.first()
    assert (row.ville, row.aqi, row.co, row.timestamp_utc) == ('A\nB\r, "C"', 3, None, "1970-01-01T00:00:06+00:00")
    clean_export.write_clean_csv(clean, scratch)
    back = clean_export.read_current_export(spark, scratch)
    assert [(r.ville, r.aqi, r.co) for r in back.collect()] == [(row.ville, 3, None)]


def test_rejects_carry_a_reason_and_partition_paths(spark):
    docs = _docs(spark, EDGE_DOCS)
    rejects = D.reject_documents(docs).collect()
    accepted = D.parse_documents(docs).filter("accepted").count()
    assert all(r.reason for r in rejects)
    assert len(rejects) + accepted == len(EDGE_DOCS)


def test_explode_keeps_untimed_entries_and_filter_drops_them(spark):
    docs = _docs(spark, {"three_entries": EDGE_DOCS["three_entries"]})
    entries = D.explode_measurements(docs).orderBy("pos").collect()
    assert [e.pos for e in entries] == [0, 1, 2]
    assert [e.dt for e in entries] == [10, 0, None]
    timed = D.filter_timed(D.explode_measurements(docs)).collect()
    assert sorted(e.dt for e in timed) == [0, 10]
    assert entries[0].no == 0.0 and entries[0].co == 1.5


def test_missing_meta_gives_null_location(spark):
    docs = _docs(spark, {"meta_missing": EDGE_DOCS["meta_missing"]})
    row = D.readings(docs).first()
    assert row.ville is None and row.latitude is None
    assert row.timestamp_utc == "1970-01-01T00:00:10+00:00"


def test_keep_last_prefers_later_path_then_later_entry(spark):
    a = '{"list":[%s],%s}' % (ENTRY % 100, META)
    b = '{"list":[%s],%s}' % ((ENTRY % 100).replace('"aqi":2', '"aqi":5'), META)
    two = '{"list":[%s,%s],%s}' % (ENTRY % 200, (ENTRY % 200).replace('"co":1.5', '"co":null'), META)
    rows = [("Paris/Paris_current_20260101T000000Z.json", T0, a),
            ("Paris/Paris_history_2026-01-01.json", T0, b),
            ("Paris/Paris_current_20260101T000500Z.json", T0, two)]
    raw = spark.createDataFrame(rows, "source_path STRING, landed_at TIMESTAMP, body STRING")
    clean = {r.timestamp_utc: r for r in D.clean_table(raw).collect()}
    assert clean["1970-01-01T00:01:40+00:00"].aqi == 5
    assert clean["1970-01-01T00:03:20+00:00"].co is None


def test_latest_copy_per_path_wins(spark):
    old = '{"list":[%s],%s}' % (ENTRY % 100, META)
    new = '{"list":[%s],%s}' % ((ENTRY % 100).replace('"aqi":2', '"aqi":4'), META)
    rows = [("P/P_history_2026-01-01.json", T0, old),
            ("P/P_history_2026-01-01.json", T0 + dt.timedelta(days=3), new),
            ("P/P_history_2026-01-01.json", T0, old)]
    raw = spark.createDataFrame(rows, "source_path STRING, landed_at TIMESTAMP, body STRING")
    assert D.latest_copies(raw).count() == 1
    assert D.clean_table(raw).first().aqi == 4


def test_epoch_text_is_utc_with_offset(spark):
    rows = [(0,), (1767225600,), (-62135596800,), (253402300799,)]
    df = spark.createDataFrame(rows, "dt BIGINT")
    got = [r.iso for r in D.epoch_iso_pairs(df).orderBy("dt").collect()]
    assert got == ["0001-01-01T00:00:00+00:00", "1970-01-01T00:00:00+00:00",
                   "2026-01-01T00:00:00+00:00", "9999-12-31T23:59:59+00:00"]


# Made-up landed copies for the test: (path, days after T0 at which the copy landed, body).
LANDED = [
    ("Oslo/Oslo_current_20260101T100000Z.json", 0,
     '{"coord":{"lat":9,"lon":9},"list":[{"main":{"aqi":2},"components":{"co":1.5,"no":0,"pm10":7},"dt":1767261600}],'
     '"_meta":{"ville":"Oslo","pays":"NO","lat":59.9,"lon":10.7,"collected_at":"2026-01-01T10:00:03+00:00"}}'),
    ("Oslo/Oslo_current_20260101T100500Z.json", 0,
     '{"list":[{"main":{"aqi":3},"components":{"co":2},"dt":1767261600},{"main":{"aqi":4},"components":{"co":null},"dt":1767261900}],'
     '"_meta":{"ville":"Oslo","pays":"NO","lat":59.9,"lon":10.7}}'),
    ("Oslo/Oslo_history_2026-01-01.json", 1, '{"list":[{"main":{"aqi":1},"dt":1767261900},{"main":{"aqi":5},"dt":1767265200}],"_meta":{"ville":"Oslo"}}'),
    ("Oslo/Oslo_history_2026-01-01.json", 2, '{"list":[{"components":{"nh3":0.25},"dt":1767261900},{"dt":null}],"_meta":{"ville":"Oslo","pays":"NO"}}'),
    ("Walvis/Walvis_current_20260101T100000Z.json", 0, '{"list":[{"main":{"aqi":1},"dt":0}],"_meta":{"ville":"Walvis","pays":"NA"}}'),
    ("Walvis/Walvis_current_20260101T110000Z.json", 3, '{"list":[{"main":{"aqi":1},"dt":0}],"_meta":{"ville":"Walvis","pays":7}}'),
    ("x/x_current_20260101T100000Z.json", 0, '{"list":[{"main":{"aqi":1},"dt":-1}]}'),
]
CLEAN_ROWS = [
    ("Oslo", "NO", 59.9, 10.7, "2026-01-01T10:00:00+00:00", 3, 2.0, None, None, None, None, None, None, None),
    ("Oslo", "NO", None, None, "2026-01-01T10:05:00+00:00", None, None, None, None, None, None, None, None, 0.25),
    ("Walvis", "NA", None, None, "1970-01-01T00:00:00+00:00", 1, None, None, None, None, None, None, None, None),
    (None, None, None, None, "1969-12-31T23:59:59+00:00", 1, None, None, None, None, None, None, None, None),
]


def test_clean_table_of_landed_copies(spark):
    rows = [(path, T0 + dt.timedelta(days=day), body) for path, day, body in LANDED]
    raw = spark.createDataFrame(rows, "source_path STRING, landed_at TIMESTAMP, body STRING")
    assert D.clean_table(raw).columns == schemas.CLEAN_COLUMNS
    assert sorted(map(tuple, D.clean_table(raw).collect()), key=repr) == sorted(CLEAN_ROWS, key=repr)
    snapshots = D.union_feeds(D.readings(raw)).where("source_path LIKE '%_current_%'")
    assert sorted((r.ville or "", r.timestamp_utc[11:19], r.aqi) for r in snapshots.collect()) == [
        ("", "23:59:59", 1), ("Oslo", "10:00:00", 2), ("Oslo", "10:00:00", 3), ("Oslo", "10:05:00", 4), ("Walvis", "00:00:00", 1)]


def test_clean_table_does_not_depend_on_partitioning(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "raw_documents.parquet"))
    a = D.clean_table(raw).collect()
    b = D.clean_table(raw.repartition(7)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_country_in_key_keeps_both_countries(spark):
    a = '{"list":[%s],"_meta":{"ville":"Nova","pays":"BR"}}' % (ENTRY % 50)
    b = '{"list":[%s],"_meta":{"ville":"Nova","pays":"PT"}}' % (ENTRY % 50)
    raw = spark.createDataFrame([("Nova/Nova_current_1.json", T0, a), ("Nova/Nova_current_2.json", T0, b)],
                                "source_path STRING, landed_at TIMESTAMP, body STRING")
    assert D.clean_table(raw).count() == 1
    assert D.clean_table(raw).first().pays == "PT"
    assert D.clean_table(raw, keys=("ville", "pays", "timestamp_utc")).count() == 2


def test_coverage_summary_of_nothing(spark):
    empty = spark.createDataFrame([], schemas.CLEAN)
    row = D.coverage_summary(empty).first()
    assert (row.readings, row.cities, row.first, row.last) == (0, 0, None, None)


def test_daily_coverage_counts_hours(spark):
    from brume.operators import reports

    rows = [("Paris", "FR", 1.0, 2.0, t, 1, *[1.0] * 8) for t in (
        "2026-01-01T00:05:00+00:00", "2026-01-01T00:55:00+00:00", "2026-01-01T13:00:00+00:00",
        "2026-01-02T00:00:00+00:00")] + [(None, "FR", 1.0, 2.0, "2026-01-01T01:00:00+00:00", 1, *[1.0] * 8)]
    clean = spark.createDataFrame(rows, schemas.CLEAN)
    got = {r.date: r for r in reports.daily_coverage(clean).collect()}
    first = got[dt.date(2026, 1, 1)]
    assert (first.readings, first.hours_covered, first.first, first.last) == (
        3, 2, "2026-01-01T00:05:00+00:00", "2026-01-01T13:00:00+00:00")
    assert got[dt.date(2026, 1, 2)].hours_covered == 1 and len(got) == 2


def test_bodies_are_read_once_and_not_exchanged(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "raw_documents.parquet"))
    plan = D.clean_table(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert not [line for line in plan.splitlines() if "Exchange" in line and "body" in line]


def test_one_pass_outcomes_equal_separate_results(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "raw_documents.parquet"))
    parsed = D.parse_variant(raw)
    out = D.outcomes(parsed)
    rejects = out.filter("reason IS NOT NULL").select("source_path", "reason")
    flat = out.filter("reason IS NULL").select(*D.FLAT_COLUMNS)
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, D.rejects_of(parsed).collect()))
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted(map(tuple, D.readings_of(parsed).collect()), key=repr)


def test_sound_lists_are_typed_like_single_entries(spark):
    # Made-up entries for the test, many of them mistyped on purpose.
    fine = '{"dt":7,"main":{"aqi":2},"components":{"co":1,"no":2.5,"o3":1e3}}'
    odd = [
        "", "null", "3", '{"main":{"aqi":2}}', '{"dt":8}', '{"dt":7.0}', '{"dt":9,"main":null}', '{"dt":9,"components":4}',
        '{"dt":9,"main":{"aqi":"2"}}', '{"dt":9,"main":{"aqi":3000000000}}', '{"dt":9,"components":{"co":"1"}}', '{"dt":9,"components":{"co":null}}',
        '{"dt":9,"components":{"new":1}}', '{"main":{"aqi":"x"}}', fine.replace("2.5", "-0.00"), fine.replace(":7", ":999999999999"),
    ]
    lists = [f"[{fine}]", *(f"[{fine},{o}]" if o else "[]" for o in odd), "null", "{}"]
    docs = spark.createDataFrame([(f'{{"list":{x}}}',) for x in lists], "body string").withColumn("doc", F.parse_json("body"))
    docs = docs.select("body", F.variant_get("doc", "$.list", "variant").alias("lst"), F.try_variant_get("doc", "$.list", "array<variant>").alias("entries"))
    for row in docs.select("body", typed_entries().alias("typed"), _judged_entries("entries").alias("judged")).collect():
        assert row["typed"] == row["judged"], row["body"]
