"""Instants as text and calendar attributes.

All functions assume a UTC session (``brume.session.apply_settings``), so that rendering
and calendar fields are those of the instant in UTC, not of the city.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brume.schemas import WEEKDAYS_FR

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range of
# reading times a document may carry.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# ISO date and time, an optional fraction of one to six digits, and an offset.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_iso(dt: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-ddTHH:mm:ss+00:00``; text order equals time order."""
    ts = F.timestamp_seconds(_col(dt))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def instant_to_iso(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``, fraction only when non-zero."""
    t = _col(ts)
    micros = F.unix_micros(t) % 1_000_000
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("+00:00"))


def parse_utc_timestamp(text: Column | str) -> Column:
    """ISO text with an offset to a UTC instant; text that does not parse stops the job."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast("timestamp")).when(
        t.rlike(ISO_WITH_OFFSET), t.cast("timestamp")
    ).otherwise(
        F.raise_error(F.concat(F.lit("not an ISO instant with offset: "), t)).cast("timestamp")
    )


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """UTC date, hour, month and year of an instant."""
    t = _col(ts)
    return {
        "date": F.to_date(t),
        "heure": F.hour(t).cast("int"),
        "mois": F.month(t).cast("int"),
        "annee": F.year(t).cast("int"),
    }


def weekday_columns(ts: Column | str) -> dict[str, Column]:
    """French UTC weekday name and the weekend flag (Samedi, Dimanche)."""
    wd = F.weekday(_col(ts))  # Monday = 0
    names = F.array(*[F.lit(n) for n in WEEKDAYS_FR])
    return {
        "jour_semaine": F.element_at(names, wd + 1),
        "est_weekend": wd >= 5,
    }
