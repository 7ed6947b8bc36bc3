"""Rebuilding the clean table from every landed document."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.operators import documents as D
from brume.session import materialize
from brume.sources import clean_export


log = logging.getLogger(__name__)


@dataclass
class CleanRun:
    """The clean table of a rebuild and what the rebuild reported."""

    clean: DataFrame
    rejects: DataFrame
    export_path: str | None
    summary: dict


def rebuild_clean(raw: DataFrame, export_root: str | None = None, quarantine_root: str | None = None,
                  keys: tuple[str, ...] = ("ville", "timestamp_utc")) -> CleanRun:
    """Idempotent rebuild: clean rows, rejects, optional CSV export and a summary.

    ``raw``: landed copies ``(source_path, landed_at, body)``. Rejected documents
    are written with path and reason to ``quarantine_root`` when given; the job
    never stops for them. The export is written only when there are rows.
    """
    # One parse feeds both outputs. Tables are written, not cached: a cache that stays
    # behind would answer a later rebuild with old rows.
    out = materialize(D.outcomes(D.parse_variant(raw)), "outcomes")
    rejects = out.filter(F.col("reason").isNotNull()).select("source_path", "reason")
    readings = out.filter(F.col("reason").isNull()).select(*D.FLAT_COLUMNS)
    clean = materialize(D.dedup_keep_last(readings, keys=keys), "clean")
    if quarantine_root:
        rejects.withColumn("noted_at", F.current_timestamp()).write.mode("append").parquet(quarantine_root)
    export_path = clean_export.write_clean_csv(clean, export_root) if export_root else None
    row = D.coverage_summary(clean).first()
    summary = row.asDict() if row is not None else {"readings": 0, "cities": 0, "first": None, "last": None}
    log.info("clean table: %(readings)s readings, %(cities)s cities, %(first)s to %(last)s", summary)
    return CleanRun(clean=clean, rejects=rejects, export_path=export_path, summary=summary)


def typed_clean(clean: DataFrame) -> DataFrame:
    """Clean rows with the instant parsed, as a load source."""
    from brume.functions.timefmt import parse_utc_timestamp

    return clean.withColumn("timestamp_utc", parse_utc_timestamp("timestamp_utc"))
