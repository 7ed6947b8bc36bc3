"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, up to ``epochs`` times over. A queued
document finishes at the virtual time at which its source's words so far, divided by the
source's weight, have been served. The mix is everything that finishes before the time at
which the whole budget is served; a source that runs out leaves its share to the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brume.llm.staging import materialize
from brume.operators.numbering import rank_rows

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
EPOCHS = 2
#: The shuffled order of a source is cut into this many slices, so that running sums of a
#: source that holds most rows are spread over as many groups.
_SLICE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def _serving_time(sources: DataFrame, budget: float, epochs: int) -> float:
    """The virtual time at which the sources have served ``budget`` times their words.

    Sources that run out before that time are set apart and the rest is shared again,
    until none runs out. One aggregated row comes back each time.
    """
    time = 0.0
    while True:
        out = F.col("source_size") * epochs <= F.col("weight") * time
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(out, F.col("source_size") * epochs)).alias("served"),
            F.sum(F.when(~out, F.col("weight"))).alias("weight"),
        ).first()
        if not row["all"] or not row["weight"]:
            return time
        later = (budget * row["all"] - (row["served"] or 0)) / row["weight"]
        if later <= time:
            return time
        time = later


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, epochs: int = EPOCHS, seed: int = 7
) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code-point order, null last, take the ``weights`` in turn. The mix holds
    ``budget`` times the words of all documents; no source gives more than ``epochs`` times
    its own. Columns: ``doc_id``, ``size`` (words; 0 for a null text), ``source_size``,
    ``target`` (words due from the document's source), ``taken`` (words of this document in
    the mix, repeats counted), ``finish`` (virtual time at which it is first served) and
    ``lap`` (how much later it is served again).
    The document at which a source reaches its target is taken in part. The order depends
    on ``doc_id`` and ``seed`` alone, so reruns agree.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = materialize(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            order.alias("place"), F.shiftrightunsigned(order, 64 - _SLICE_BITS).alias("slice"),
        ),
        "sizes",
    )
    slices = materialize(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    ranked = rank_rows(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
        [F.col("source").isNull(), F.col("source")], "source_no", start=-1,
    )
    turn = F.array(*(F.lit(float(w)) for w in weights))
    sources = materialize(
        ranked.withColumn("weight", F.get(turn, (F.col("source_no") % len(weights)).cast("int"))), "sources"
    )
    time = _serving_time(sources, budget, epochs)
    target = F.least(F.col("source_size") * F.lit(float(epochs)), F.col("weight") * F.lit(time))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.withColumn("start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
        .alias("s")
        .join(sources.withColumn("target", target).alias("t"), F.expr("s.source <=> t.source"))
        .select(
            F.col("s.source").alias("of"), F.col("slice").alias("at"), "start", "source_size", "weight", "target"
        )
    )
    queue = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("through", F.sum("size").over(queue)).join(
        starts, F.expr("source <=> of AND slice = at"), "left"
    )
    begin = F.col("start") + F.col("through") - F.col("size")
    due = F.round("target").cast("long")
    taken = sum(
        F.greatest(F.lit(0), F.least(F.col("size"), due - begin - F.col("source_size") * k)) for k in range(epochs)
    )
    return placed.select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
        ((begin + F.col("size")) / F.col("weight")).alias("finish"),
        (F.col("source_size") / F.col("weight")).alias("lap"),
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in the order in which they are served, with all their columns.

    A document comes once per time that at least half of it is taken, and not at all
    otherwise, so texts stay whole. Takes the options of ``mix_sources``.
    """
    mixed = mix_sources(docs, **options).where("taken > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    served = mixed.select(
        F.col("doc_id").alias("_id"), "finish", "lap", F.posexplode(F.array_repeat(F.lit(0), times)).alias("_epoch", "_")
    ).select("_id", (F.col("finish") + F.col("_epoch") * F.col("lap")).alias("_finish"))
    return (
        docs.join(materialize(served, "mix"), docs["doc_id"] == F.col("_id"))
        .orderBy("_finish", "_id")
        .select(*docs.columns)
    )
