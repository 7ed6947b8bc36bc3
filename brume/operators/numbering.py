"""Consecutive numbering of rows in a total order, without a single-task window.

Rows are range-partitioned on the order (Spark samples the keys, so partitions
are balanced even when the keys cluster), sorted within each partition, and
tagged with ``monotonically_increasing_id``, whose upper bits are the partition
index and lower bits the position in it. Per-partition counts (one number per
partition, so bounded by the partition count) give each partition's offset;
broadcasting that small table turns local positions into global ranks. The tagged rows are checkpointed
first, so a recomputed task can never renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def rank_rows(df: DataFrame, order: list[Column], name: str, start: Column | int = 0) -> DataFrame:
    """Adds ``name`` = ``start`` + 1-based rank of the row under ``order``.

    ``order`` must be total (no ties), as for natural keys; ties would be
    numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rank_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_rank_tag", 33)
    counts = sorted(
        (r["_rank_part"], r["_rank_n"])
        for r in tagged.groupBy(part.alias("_rank_part")).agg(F.count(F.lit(1)).alias("_rank_n")).collect()
    )
    running, rows = 0, []
    for p, n in counts:
        rows.append((p, running))
        running += n
    offsets = spark.createDataFrame(rows, "_rank_part BIGINT, _rank_off BIGINT")
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_rank_part"))
        .withColumn(name, (base + F.col("_rank_off") + F.col("_rank_tag").bitwiseAND(_LOW_BITS) + 1).cast("bigint"))
        .drop("_rank_tag", "_rank_part", "_rank_off")
    )
