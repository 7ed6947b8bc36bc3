"""Exact duplicates through chunk recipes.

Each text is cut where its content says so: at the first sentence or line end behind
``MIN_CHUNK`` characters, or after ``MAX_CHUNK``. A chunk's identifier is its SHA-256
digest, so equal chunks get equal identifiers wherever they are met, and a long text is
read once, where it is stored. Only the recipes (ordered identifier lists, about a
twentieth of the text) are compared and exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.llm.staging import materialize

MIN_CHUNK = 512
MAX_CHUNK = 4096
_CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.!?\n])|.{{1,{MAX_CHUNK}}}"


def chunks(text: Column) -> Column:
    """The content-defined chunks of a text, in order; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def recipe(text: Column) -> Column:
    """The ordered identifiers of a text's chunks."""
    return F.transform(chunks(text), lambda c: F.unhex(F.sha2(c, 256)))


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stands for its group of equal texts.

    Columns: ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept``, ``text_sha256``. A null text counts as empty; all empty texts are equal.

    Groups are counted by an aggregate that combines before the exchange, and joined back
    as a table of their own, so one that holds a third of all rows is split by the
    skew join instead of meeting in one task.
    """
    whole = F.coalesce("text", F.lit(""))
    recipes = materialize(
        docs.select("doc_id", F.sha2(whole, 256).alias("text_sha256"), recipe(whole).alias("recipe")), "recipes"
    )
    groups = materialize(
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "equal-texts",
    )
    keep = F.coalesce("keep_id", "doc_id")
    return recipes.join(groups, "recipe", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
