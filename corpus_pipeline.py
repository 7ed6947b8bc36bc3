"""A text corpus from raw documents to token ids, in stages.

Every stage takes the documents that the one before it kept and returns documents with the
same columns; the last one returns piece ids. Each result is written before the next stage
reads it, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.llm.exact_dedup import group_equal_texts
from brume.llm.mixing import take_mix
from brume.llm.pieces import default_model, encode_texts
from brume.llm.shingle_join import join_similar_texts
from brume.llm.staging import materialize, table
from brume.llm.toxicity import drop_toxic, held_out, train_toxicity

#: Rejecting a document needs more certainty than flagging it.
REJECT_FROM = 0.5


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are likely toxic, by a model of the labelled ones."""
    labels = table(spark, folder, "labels").where(~held_out())
    return drop_toxic(docs, train_toxicity(docs, labels), REJECT_FROM)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id isn't among ``dropped``, which is written first so that its size is known."""
    return docs.join(materialize(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return _without(docs, group_equal_texts(docs).where("NOT kept"))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return _without(docs, join_similar_texts(docs).where("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes the sources by weight, in the order in which to train on them."""
    return take_mix(docs)


def _stored_place() -> Column:
    """A number that sorts rows as they were written: by task, by the task's files, and by row."""
    task, file = (
        F.coalesce(F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long"), F.lit(0))
        for pattern in (r"^part-(\d+)", r"-c(\d+)\.")
    )
    return F.shiftleft(task, 44) + F.shiftleft(file, 32) + F.col("_metadata.row_index")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document; ``place`` sorts them in the order in which ``docs`` were stored.

    Reading a table doesn't keep that order, which is the one to train in. Null and empty texts
    have no ids, and a repeated row is encoded each time.
    """
    keyed = docs.select(F.struct("doc_id", _stored_place().alias("place")).alias("key"), "text")
    return encode_texts(keyed, default_model(), "key").select("key.*", "piece_ids", "n_pieces", "exact")


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop equal texts", drop_equal),
    ("drop similar texts", drop_similar),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
