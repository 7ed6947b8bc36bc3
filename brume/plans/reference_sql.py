"""Reference SQL (DuckDB) for the jobs of ``catalog``, used as independent tests.

Each constant is a query over the input tables registered as views under their
names (``sites``, ``clean_csv_lines``, ``prior_dim_ville`` ...), in a UTC
session, and returns what the job of the same purpose returns.
"""

MEASURE_LIST = "co, no, no2, o3, so2, pm2_5, pm10, nh3"

# The location registry as it stands.
REGISTRY = "SELECT ville, pays, lat, lon FROM sites"

# Default backfill: every registry row for each day of [2026-10-03, 2027-01-01).
BACKFILL_REQUESTS = """
SELECT s.ville, s.pays, s.lat, s.lon, CAST(d AS DATE) AS day,
       CAST(epoch(CAST(d AS DATE)) AS BIGINT) AS start_epoch,
       CAST(epoch(CAST(d AS DATE)) AS BIGINT) + 86400 AS end_epoch
FROM sites s, range(DATE '2026-10-03', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
"""

# Both key maps of the warehouse in one listing.
DIMENSION_KEYS = """
SELECT 'ville' AS dim, ville_id AS id, nom, pays, CAST(NULL AS TIMESTAMPTZ) AS timestamp_utc FROM prior_dim_ville
UNION ALL
SELECT 'temps', temps_id, NULL, NULL, timestamp_utc FROM prior_dim_temps
"""

# Facts joined to both dimensions; stored NaN (tested by its text) reads as NULL.
STAR_READINGS = f"""
SELECT f.fact_id, v.nom, v.pays, v.latitude, v.longitude, t.timestamp_utc, t.date, t.heure, t.jour_semaine,
       t.est_weekend, t.mois, t.annee, f.aqi,
       {", ".join(f"CASE WHEN lower(CAST(f.{m} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE f.{m} END AS {m}" for m in MEASURE_LIST.split(", "))}
FROM prior_fact_aqi f
JOIN prior_dim_ville v ON f.ville_id = v.ville_id
JOIN prior_dim_temps t ON f.temps_id = t.temps_id
"""

_RULES = [
    ("dim_ville", "not_null:ville_id", "SELECT ville_id AS id FROM prior_dim_ville WHERE ville_id IS NULL"),
    ("dim_ville", "not_null:nom", "SELECT ville_id FROM prior_dim_ville WHERE nom IS NULL"),
    *[("dim_temps", f"not_null:{c}", f"SELECT temps_id FROM prior_dim_temps WHERE {c} IS NULL")
      for c in ["temps_id", "timestamp_utc", "date", "heure", "jour_semaine", "est_weekend", "mois", "annee"]],
    ("fact_aqi", "not_null:fact_id", "SELECT fact_id FROM prior_fact_aqi WHERE fact_id IS NULL"),
    ("fact_aqi", "not_null:ville_id", "SELECT fact_id FROM prior_fact_aqi WHERE ville_id IS NULL"),
    ("fact_aqi", "not_null:temps_id", "SELECT fact_id FROM prior_fact_aqi WHERE temps_id IS NULL"),
    ("dim_ville", "unique:ville_id", "SELECT ville_id FROM prior_dim_ville WHERE ville_id IN "
     "(SELECT ville_id FROM prior_dim_ville WHERE ville_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("dim_ville", "unique:nom,pays", "SELECT ville_id FROM prior_dim_ville WHERE (nom, pays) IN "
     "(SELECT (nom, pays) FROM prior_dim_ville WHERE nom IS NOT NULL AND pays IS NOT NULL "
     "GROUP BY nom, pays HAVING count(*) > 1)"),
    ("dim_temps", "unique:temps_id", "SELECT temps_id FROM prior_dim_temps WHERE temps_id IN "
     "(SELECT temps_id FROM prior_dim_temps WHERE temps_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("dim_temps", "unique:timestamp_utc", "SELECT temps_id FROM prior_dim_temps WHERE timestamp_utc IN "
     "(SELECT timestamp_utc FROM prior_dim_temps WHERE timestamp_utc IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("fact_aqi", "unique:fact_id", "SELECT fact_id FROM prior_fact_aqi WHERE fact_id IN "
     "(SELECT fact_id FROM prior_fact_aqi WHERE fact_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
    ("fact_aqi", "unique:ville_id,temps_id", "SELECT fact_id FROM prior_fact_aqi WHERE (ville_id, temps_id) IN "
     "(SELECT (ville_id, temps_id) FROM prior_fact_aqi WHERE ville_id IS NOT NULL AND temps_id IS NOT NULL "
     "GROUP BY ville_id, temps_id HAVING count(*) > 1)"),
    ("fact_aqi", "fk:ville_id", "SELECT fact_id FROM prior_fact_aqi WHERE ville_id IS NOT NULL AND ville_id NOT IN "
     "(SELECT ville_id FROM prior_dim_ville WHERE ville_id IS NOT NULL)"),
    ("fact_aqi", "fk:temps_id", "SELECT fact_id FROM prior_fact_aqi WHERE temps_id IS NOT NULL AND temps_id NOT IN "
     "(SELECT temps_id FROM prior_dim_temps WHERE temps_id IS NOT NULL)"),
]

# Every offending row per audited rule.
VIOLATION_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, CAST(id AS BIGINT) AS id FROM ({q}) x(id)" for t, r, q in _RULES)

# Violation counts per rule, zeros included.
CONSTRAINT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, (SELECT count(*) FROM ({q}) x) AS violations" for t, r, q in _RULES)

_CSV_ROWS_CTE = f"""
lines AS (
  SELECT file_name, line_no, any_value(line) AS line FROM clean_csv_lines WHERE line_no > 1 GROUP BY 1, 2
),
split AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, ''))
           AS v
  FROM lines
),
csv_rows AS (
  SELECT file_name, line_no, v[1] AS ville, v[2] AS pays, CAST(v[3] AS DOUBLE) AS latitude,
         CAST(v[4] AS DOUBLE) AS longitude, CAST(v[5] AS TIMESTAMPTZ) AS timestamp_utc,
         CAST(CAST(v[6] AS DOUBLE) AS INTEGER) AS aqi,
         {", ".join(f"CAST(v[{i}] AS DOUBLE) AS {m}" for i, m in enumerate(MEASURE_LIST.split(", "), start=7))}
  FROM split
)"""

# Typed rows of the exported clean CSV text.
CSV_ROWS = f"WITH {_CSV_ROWS_CTE}\nSELECT * FROM csv_rows"

# Exported rows without a city.
UNLOCATED_ROWS = f"""WITH {_CSV_ROWS_CTE}
SELECT file_name, line_no, pays, latitude, longitude, timestamp_utc, aqi, {MEASURE_LIST}
FROM csv_rows WHERE ville IS NULL"""

_LOAD_CTE = f"""{_CSV_ROWS_CTE},
source AS (
  SELECT * FROM csv_rows WHERE ville IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ville, pays, timestamp_utc ORDER BY file_name DESC, line_no DESC) = 1
),
locations AS (
  SELECT ville, pays, latitude, longitude FROM source
  QUALIFY row_number() OVER (PARTITION BY ville, pays ORDER BY timestamp_utc DESC) = 1
),
dim_ville AS (
  SELECT t.ville_id, t.nom, t.pays,
         CASE WHEN l.ville IS NOT NULL THEN l.latitude ELSE t.latitude END AS latitude,
         CASE WHEN l.ville IS NOT NULL THEN l.longitude ELSE t.longitude END AS longitude
  FROM prior_dim_ville t
  LEFT JOIN locations l ON t.nom IS NOT DISTINCT FROM l.ville AND t.pays IS NOT DISTINCT FROM l.pays
  UNION ALL
  SELECT (SELECT coalesce(max(ville_id), 0) FROM prior_dim_ville)
           + row_number() OVER (ORDER BY l.ville, l.pays NULLS LAST),
         l.ville, l.pays, l.latitude, l.longitude
  FROM locations l
  WHERE NOT EXISTS (SELECT 1 FROM prior_dim_ville t
                    WHERE t.nom IS NOT DISTINCT FROM l.ville AND t.pays IS NOT DISTINCT FROM l.pays)
),
new_instants AS (
  SELECT DISTINCT timestamp_utc FROM source
  WHERE timestamp_utc NOT IN (SELECT timestamp_utc FROM prior_dim_temps)
),
dim_temps AS (
  SELECT temps_id, timestamp_utc, date, heure, jour_semaine, est_weekend, mois, annee FROM prior_dim_temps
  UNION ALL
  SELECT (SELECT coalesce(max(temps_id), 0) FROM prior_dim_temps) + row_number() OVER (ORDER BY timestamp_utc),
         timestamp_utc,
         CAST(timezone('UTC', timestamp_utc) AS DATE),
         CAST(hour(timezone('UTC', timestamp_utc)) AS INTEGER),
         ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(timezone('UTC', timestamp_utc))],
         isodow(timezone('UTC', timestamp_utc)) >= 6,
         CAST(month(timezone('UTC', timestamp_utc)) AS INTEGER),
         CAST(year(timezone('UTC', timestamp_utc)) AS INTEGER)
  FROM new_instants
),
ville_keys AS (SELECT nom, pays, max(ville_id) AS ville_id FROM dim_ville GROUP BY nom, pays),
keyed AS (
  SELECT k.ville_id, s.* FROM source s
  JOIN ville_keys k ON s.ville IS NOT DISTINCT FROM k.nom AND s.pays IS NOT DISTINCT FROM k.pays
),
incoming AS (
  SELECT k.ville_id, t.temps_id, k.aqi, {", ".join("k." + m for m in MEASURE_LIST.split(", "))}
  FROM keyed k JOIN dim_temps t ON k.timestamp_utc = t.timestamp_utc
),
fact_aqi AS (
  SELECT f.fact_id, f.ville_id, f.temps_id,
         {", ".join(f"CASE WHEN i.ville_id IS NOT NULL THEN i.{c} ELSE f.{c} END AS {c}"
                    for c in ["aqi", *MEASURE_LIST.split(", ")])}
  FROM prior_fact_aqi f
  LEFT JOIN incoming i ON f.ville_id = i.ville_id AND f.temps_id = i.temps_id
  UNION ALL
  SELECT (SELECT coalesce(max(fact_id), 0) FROM prior_fact_aqi) + row_number() OVER (ORDER BY i.ville_id, i.temps_id),
         i.ville_id, i.temps_id, i.aqi, {", ".join("i." + m for m in MEASURE_LIST.split(", "))}
  FROM incoming i
  WHERE NOT EXISTS (SELECT 1 FROM prior_fact_aqi f WHERE f.ville_id = i.ville_id AND f.temps_id = i.temps_id)
)"""

# The city dimension after merging the export's locations.
UPSERTED_LOCATIONS = f"WITH {_LOAD_CTE}\nSELECT * FROM dim_ville"

# The time dimension after inserting the export's new instants.
INSERTED_TIMES = f"WITH {_LOAD_CTE}\nSELECT * FROM dim_temps"

# Load-source rows keyed by city.
LOCATION_KEYED = f"""WITH {_LOAD_CTE}
SELECT ville_id, ville, pays, latitude, longitude, timestamp_utc, aqi, {MEASURE_LIST} FROM keyed"""

# Load-source rows keyed by city and instant.
TIME_KEYED = f"WITH {_LOAD_CTE}\nSELECT * FROM incoming"

# The fact table after merging the export's readings.
UPSERTED_FACTS = f"WITH {_LOAD_CTE}\nSELECT * FROM fact_aqi"

# The star after the load, joined.
LOADED_STAR = f"""WITH {_LOAD_CTE}
SELECT f.fact_id, f.ville_id, f.temps_id, v.nom, v.pays, v.latitude, v.longitude, t.timestamp_utc, t.date, t.heure,
       t.jour_semaine, t.est_weekend, t.mois, t.annee, f.aqi, {", ".join("f." + m for m in MEASURE_LIST.split(", "))}
FROM fact_aqi f JOIN dim_ville v ON f.ville_id = v.ville_id JOIN dim_temps t ON f.temps_id = t.temps_id"""

# Keys a load inserts, matches and leaves untouched, per star table.
CHANGE_COUNTS = f"""WITH {_LOAD_CTE}
SELECT 'dim_ville' AS table_name,
       (SELECT count(*) FROM locations l WHERE NOT EXISTS (SELECT 1 FROM prior_dim_ville t
          WHERE t.nom IS NOT DISTINCT FROM l.ville AND t.pays IS NOT DISTINCT FROM l.pays)) AS new,
       (SELECT count(*) FROM locations l WHERE EXISTS (SELECT 1 FROM prior_dim_ville t
          WHERE t.nom IS NOT DISTINCT FROM l.ville AND t.pays IS NOT DISTINCT FROM l.pays)) AS matched,
       (SELECT count(*) FROM prior_dim_ville t WHERE NOT EXISTS (SELECT 1 FROM locations l
          WHERE t.nom IS NOT DISTINCT FROM l.ville AND t.pays IS NOT DISTINCT FROM l.pays)) AS untouched
UNION ALL
SELECT 'dim_temps',
       (SELECT count(*) FROM new_instants),
       (SELECT count(DISTINCT timestamp_utc) FROM source WHERE timestamp_utc IN (SELECT timestamp_utc FROM prior_dim_temps)),
       (SELECT count(*) FROM prior_dim_temps WHERE timestamp_utc NOT IN (SELECT timestamp_utc FROM source))
UNION ALL
SELECT 'fact_aqi',
       (SELECT count(*) FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM prior_fact_aqi f
          WHERE f.ville_id = i.ville_id AND f.temps_id = i.temps_id)),
       (SELECT count(*) FROM incoming i WHERE EXISTS (SELECT 1 FROM prior_fact_aqi f
          WHERE f.ville_id = i.ville_id AND f.temps_id = i.temps_id)),
       (SELECT count(*) FROM prior_fact_aqi f WHERE NOT EXISTS (SELECT 1 FROM incoming i
          WHERE f.ville_id = i.ville_id AND f.temps_id = i.temps_id))
"""

# Daily figures per city from the star; NaN measures (tested by their text) count as missing.
DAILY_CITY_SUMMARY = """
SELECT v.nom, v.pays, t.date, count(*) AS readings, avg(f.aqi) AS mean_aqi, max(f.aqi) AS max_aqi,
       avg(CASE WHEN lower(CAST(f.pm2_5 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE f.pm2_5 END) AS mean_pm2_5,
       avg(CASE WHEN lower(CAST(f.pm10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE f.pm10 END) AS mean_pm10
FROM prior_fact_aqi f
JOIN prior_dim_temps t ON f.temps_id = t.temps_id
JOIN prior_dim_ville v ON f.ville_id = v.ville_id
GROUP BY f.ville_id, v.nom, v.pays, t.date
"""

# Which job each reference query checks.
BY_JOB = {
    "scan_locations": REGISTRY,
    "plan_backfill": BACKFILL_REQUESTS,
    "scan_dimension_keys": DIMENSION_KEYS,
    "star_to_readings": STAR_READINGS,
    "constraint_violation_rows": VIOLATION_ROWS,
    "check_constraints": CONSTRAINT_COUNTS,
    "scan_clean_csv": CSV_ROWS,
    "unlocated_readings": UNLOCATED_ROWS,
    "upsert_locations": UPSERTED_LOCATIONS,
    "insert_new_times": INSERTED_TIMES,
    "join_location_key": LOCATION_KEYED,
    "join_time_key": TIME_KEYED,
    "upsert_facts": UPSERTED_FACTS,
    "load_star": LOADED_STAR,
    "upsert_change_counts": CHANGE_COUNTS,
    "daily_city_summary": DAILY_CITY_SUMMARY,
}
