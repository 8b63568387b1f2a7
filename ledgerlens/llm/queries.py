"""Corpus operators applied to the whole tables of a folder.

Every function takes ``(spark, folder)``; the folder holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, line_dedup, minhash, mixing, neighbours, pii, pseudo_likelihood, quality, simhash
from ledgerlens.sources.tables import table_path

#: A labelled document is good if its prose is and nothing in it is toxic.
GOOD = "quality = 1 AND toxic = 0"

#: Where a document comes from, and the section of that site.
SITE, SECTION = "source", "lang"

#: The mixing tree.  The domain is the letters that a source's name starts with.
MIX_LEVELS = {"domain": r"regexp_extract(source, r'^\D*', 0)", "lang": "lang", "source": "source"}
MIX_WEIGHTS = {"lang": {"en": 4.0, "de": 1.5, "fr": 1.5, "es": 1.0}}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts, with all its scores."""
    docs = table(spark, folder, "documents")
    model = quality.fit_classifier(docs, table(spark, folder, "labels"), GOOD)
    return quality.score_documents(docs, model, SITE, SECTION).where(F.col("quality") >= quality.THRESHOLD)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document that shares most of its word pairs with another."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones."""
    found = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "lines_before", "lines_dropped", "text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in documents, with their place and number of edits."""
    return decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for the target mixture and how often each is used."""
    return mixing.mix(table(spark, folder, "documents"), MIX_LEVELS, MIX_WEIGHTS).select(
        "doc_id", "lang", "source", "epochs")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by fixed forms and by context."""
    return pii.find_personal_data(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of all documents."""
    return pseudo_likelihood.fit_and_score(table(spark, folder, "documents"))
