"""Groups of rows that are compared with each other, cut so that none is too large for a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.llm.staging import materialize


def comparison_blocks(rows: DataFrame, keys: list[str], member: str, limit: int, weight: Column | None = None) -> DataFrame:
    """Rows of groups with at least two rows, dealt into blocks that hold every pair of a group.

    A group heavier than ``limit`` is cut into tiles by hash of ``member``. Each two tiles
    meet in one block, so a row is repeated once per tile and no pair is lost. Adds ``tile``
    (the row's own), ``tile_a`` and ``tile_b`` (the block's).
    """
    weight = F.lit(1) if weight is None else weight
    groups = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(weight).alias("_weight"))
        .where("_rows > 1")
        .select(*keys, F.ceil(F.col("_weight") / limit).cast("int").alias("_tiles"))
    )
    own = F.pmod(F.xxhash64(member), F.col("_tiles")).cast("int")
    return (
        rows.join(materialize(groups, "groups"), keys)
        .withColumn("tile", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        .withColumn("tile_a", F.least("tile", "_other"))
        .withColumn("tile_b", F.greatest("tile", "_other"))
        .drop("_tiles", "_other")
    )


def blocks(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in their first ``keys`` columns, which are sorted and not null."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
        if held and (values[:, 0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = values[:, -1]
    if held:
        yield pa.Table.from_batches(held)


def list_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return flat.reshape(len(column), -1)


def smallest_connected(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id it is connected to."""
    root = ids.copy()
    while True:
        near = np.where(linked, root, np.iinfo(np.int64).max).min(axis=1)
        lower = np.minimum(root, near)
        if (lower == root).all():
            return root
        root = lower
