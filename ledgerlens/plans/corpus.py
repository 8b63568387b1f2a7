"""Sources of a text corpus by the kind of site they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.columns import WHITESPACE_RUN, pct
from ledgerlens.operators.keys import join_on_keys
from ledgerlens.sources.tables import table_path


def domains(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Each source's domain, size, share of its domain and the domain's share of all documents.

    ``sources`` lists the domain of each source and is small.  Sources that it
    lacks form one domain together, which has no name.
    """
    name = F.regexp_replace(F.lower("domain"), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")
    listed = sources.select("source", name.alias("domain"))
    sizes = documents.groupBy("source").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n_chars"), F.lit(0)).alias("chars"))
    sizes = sizes.join(F.broadcast(listed), "source", "left")
    whole = sizes.groupBy("domain").agg(F.sum("documents").alias("_domain"))
    whole = whole.withColumn("_all", F.sum("_domain").over(Window.partitionBy()))
    return join_on_keys(sizes, F.broadcast(whole), ["domain"]).select(
        "source", "domain", "documents", "chars", pct("documents", "_domain").alias("pct_of_domain"), pct("_domain", "_all").alias("domain_pct"))


def corpus_domains(spark: SparkSession, root: str) -> DataFrame:
    """Domain, size and shares of every source of the documents."""
    return domains(*(spark.read.parquet(table_path(root, name)) for name in ("documents", "corpus_sources")))
