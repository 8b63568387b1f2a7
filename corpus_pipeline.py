"""Clean a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps
with the columns of ``docs``; the last adds how often each document is used.
``folder`` holds the tables ``documents``, ``labels`` and ``benchmark``.

    spark-submit corpus_pipeline.py <folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, line_dedup, mixing, quality, simhash
from ledgerlens.llm.queries import GOOD, MIX_LEVELS, MIX_WEIGHTS, SECTION, SITE, table
from ledgerlens.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_classifier(docs, table(spark, folder, "labels"), GOOD)
    return quality.keep_good(docs, model, SITE, SECTION)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat earlier ones; a document left without text goes."""
    found = line_dedup.drop_repeated_lines(docs)
    return found.where("lines_dropped = 0 OR trim(text) != ''").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents so that languages and sources meet their target weights."""
    return mixing.mix(docs, MIX_LEVELS, MIX_WEIGHTS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one starts."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
