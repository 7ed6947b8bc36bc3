"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight pollutant measures of a reading, in export column order.
MEASURES = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# French weekday names, Monday first, as stored in the time dimension.
WEEKDAYS_FR = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]

# The fourteen columns of the clean table, in export order.
CLEAN_COLUMNS = ["ville", "pays", "latitude", "longitude", "timestamp_utc", "aqi", *MEASURES]

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITES = _struct(("ville", _S), ("pays", _S), ("lat", _D), ("lon", _D))

RAW_DOCUMENTS = _struct(
    ("source_path", _S), ("slug", _S), ("day", T.DateType()),
    ("landed_at", T.TimestampType()), ("body", _S),
)

LANDED = _struct(("source_path", _S), ("slug", _S), ("day", T.DateType()), ("body", _S))

RESPONSES = _struct(
    ("ville", _S), ("pays", _S), ("kind", _S), ("day", T.DateType()),
    ("collected_at", T.TimestampType()), ("body", _S), ("error", _S),
)

CSV_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S))

# Clean rows with the instant as text, as exported.
CLEAN = _struct(
    ("ville", _S), ("pays", _S), ("latitude", _D), ("longitude", _D),
    ("timestamp_utc", _S), ("aqi", _I), *[(m, _D) for m in MEASURES],
)

# Clean rows with the instant parsed, as loaded.
CLEAN_TYPED = _struct(
    ("ville", _S), ("pays", _S), ("latitude", _D), ("longitude", _D),
    ("timestamp_utc", T.TimestampType()), ("aqi", _I), *[(m, _D) for m in MEASURES],
)

DIM_VILLE = _struct(
    ("ville_id", _L), ("nom", _S), ("pays", _S), ("latitude", _D), ("longitude", _D),
)

DIM_TEMPS = _struct(
    ("temps_id", _L), ("timestamp_utc", T.TimestampType()), ("date", T.DateType()),
    ("heure", _I), ("jour_semaine", _S), ("est_weekend", T.BooleanType()),
    ("mois", _I), ("annee", _I),
)

FACT_AQI = _struct(
    ("fact_id", _L), ("ville_id", _L), ("temps_id", _L), ("aqi", _I),
    *[(m, _D) for m in MEASURES],
)

REQUEST_PLAN = _struct(
    ("ville", _S), ("pays", _S), ("lat", _D), ("lon", _D), ("day", T.DateType()),
    ("start_epoch", _L), ("end_epoch", _L),
)

STAR_TABLES = {"dim_ville": DIM_VILLE, "dim_temps": DIM_TEMPS, "fact_aqi": FACT_AQI}
