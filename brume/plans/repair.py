"""Repairing a stored star and switching readers to the repaired one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brume.operators import audit
from brume.operators.repair import repair_star
from brume.sources import versions
from brume.sources.star_store import Star, StarStore


def repair_and_publish(prior: Star, locations: DataFrame, store: StarStore, orphans_root: str) -> Star:
    """Writes the repaired tables as a new version and publishes it once all three are complete and valid.

    Facts whose city or instant is missing are written to ``orphans_root``.
    """
    repaired = repair_star(prior, locations)
    repaired.orphans.write.mode("append").parquet(orphans_root)
    version = versions.new_version()
    staged = {name: store.stage(name, table, version) for name, table in repaired.star.tables().items()}
    audit.assert_valid(staged)
    store.publish(version, staged)
    return Star(**staged)
