"""The corpus operators applied to whole tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brume.llm.centroids import cluster_vectors
from brume.llm.embedding_dedup import link_near_vectors
from brume.llm.exact_dedup import group_equal_texts
from brume.llm.mixing import mix_sources
from brume.llm.passage_dedup import remove_repeated_passages
from brume.llm.pieces import default_model, encode_texts
from brume.llm.pii import personal_data_report
from brume.llm.quality import judge_quality
from brume.llm.shingle_join import join_similar_texts
from brume.llm.staging import table
from brume.llm.token_alignment import align_tokens, default_models
from brume.llm.toxicity import toxicity_report
from brume.llm.url_filter import judge_urls


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return encode_texts(table(spark, folder, "documents"), default_model())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return judge_urls(table(spark, folder, "pages"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, with the document that stays."""
    return group_equal_texts(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a weighted mix of the sources takes from each document."""
    return mix_sources(table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and the toxic spans of every document."""
    return toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return link_near_vectors(table(spark, folder, "embeddings"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return join_similar_texts(table(spark, folder, "documents"), words=4, percent=85)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good."""
    good = table(spark, folder, "labels").where("quality = 1")
    return judge_quality(table(spark, folder, "documents"), good)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document."""
    return align_tokens(table(spark, folder, "documents"), *default_models())


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of forty centroids for every embedding."""
    return cluster_vectors(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages that occur earlier."""
    return remove_repeated_passages(table(spark, folder, "documents"), with_text=False)
