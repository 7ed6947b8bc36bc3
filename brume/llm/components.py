"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.staging import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes but the roots.

    Each round hangs every node's larger neighbours on the smallest node near it, then the
    smaller ones, until nothing moves; the number of rounds grows with the logarithm of the
    longest path. Every round is written to the shared folder.
    """
    node, root = F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("root")
    links = materialize(links.where(F.col(a) != F.col(b)).select(node, root).distinct(), "links")
    state = _state(links)
    while True:
        both = links.select(F.col("root").alias("of"), F.col("node").alias("near")).union(links.select("node", "root"))
        nearest = materialize(both.groupBy("of").agg(F.least("of", F.min("near")).alias("least")), "nearest")
        raised = links.join(nearest, links["root"] == nearest["of"]).select("node", F.col("least").alias("root"))
        # Equal rows carry nothing new, and dropping them first lets the next aggregate stay small.
        raised = materialize(raised.distinct(), "links")
        lowest = raised.groupBy("node").agg(F.min("root").alias("least"))
        moved = raised.join(lowest, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = materialize(moved.union(lowest.select("node", "least")).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            return links
