"""Comparing the warehouse with the clean table, reading by reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.operators.star import FACT_VALUES

KEYS = ["ville", "pays", "timestamp_utc"]


def _differs(c: str) -> Column:
    """Whether any stored value of a column differs from the clean one; nulls are equal to each other only."""
    clean, low, high, filled = (F.col(f"{p}_{c}") for p in ("clean", "low", "high", "filled"))
    return F.when(clean.isNull(), filled > 0).otherwise((filled < F.col("stored")) | (low != clean) | (high != clean))


def reconcile(clean: DataFrame, star: DataFrame) -> DataFrame:
    """``(ville, pays, timestamp_utc, status, changed_columns)`` of every reading on which both sides disagree.

    ``clean``: typed clean rows; those without a city are ignored. ``star``: readings of the
    star (``star_readings`` with NaN read as missing). ``status`` is ``missing`` (only in the
    clean table), ``extra`` (only in the star) or ``changed``, with the columns that differ.
    When the star holds several facts for one reading, a column differs if it does in any.

    Both sides meet in one aggregation that combines before the exchange. A column's least
    and greatest stored value and their number tell whether all of them equal the clean one,
    so neither a join nor a list of facts per reading is needed.
    """
    left = clean.where(F.col("ville").isNotNull()).select(*KEYS, *FACT_VALUES, F.lit(False).alias("_star"))
    right = star.select(F.col("nom").alias("ville"), "pays", "timestamp_utc", *FACT_VALUES, F.lit(True).alias("_star"))
    stored = F.col("_star")
    found = left.unionByName(right).groupBy(*KEYS).agg(
        F.count_if(stored).alias("stored"), F.count_if(~stored).alias("expected"),
        *[a for c in FACT_VALUES for a in (
            F.max(F.when(~stored, F.col(c))).alias(f"clean_{c}"), F.min(F.when(stored, F.col(c))).alias(f"low_{c}"),
            F.max(F.when(stored, F.col(c))).alias(f"high_{c}"), F.count(F.when(stored, F.col(c))).alias(f"filled_{c}"))],
    )
    both = (F.col("stored") > 0) & (F.col("expected") > 0)
    changed = F.array_compact(F.array(*[F.when(both & _differs(c), F.lit(c)) for c in FACT_VALUES]))
    status = F.when(F.col("stored") == 0, "missing").when(F.col("expected") == 0, "extra").when(F.size("changed_columns") > 0, "changed")
    judged = found.withColumn("changed_columns", changed).withColumn("status", status)
    return judged.where("status IS NOT NULL").select(*KEYS, "status", "changed_columns")
