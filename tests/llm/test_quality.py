"""Quality scores: held-out accuracy, shrinkage of sites, odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.quality import fit_classifier, keep_good, score_documents

SITE, PATH = "site", "path"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: bad ones hold more of the words that start with b than good ones."""
    rng = random.Random(2)

    def text(good):
        return " ".join(f"{'g' if rng.random() < (0.62 if good else 0.38) else 'b'}{chr(97 + rng.randrange(25))}" for _ in range(25))

    rows = []
    for i in range(3000):
        site = i % 30
        good = rng.random() < (0.95 if site < 15 else 0.15)
        rows.append((i, text(good), f"site{site}", "p", good))
    return spark.createDataFrame(rows, "doc_id long, text string, site string, path string, good boolean").repartition(4)


def test_sites_correct_doubtful_texts(corpus):
    known = corpus.where("doc_id < 1500").select("doc_id", "good")
    model = fit_classifier(corpus.drop("good"), known, "good")
    found = score_documents(corpus, model, SITE, PATH).join(corpus.select("doc_id", "good"), "doc_id").where("doc_id >= 1500")
    right = found.agg(F.avg(((F.col("text_score") > 0.5) == F.col("good")).cast("int")).alias("alone"),
                      F.avg(((F.col("quality") > 0.5) == F.col("good")).cast("int")).alias("both")).first()
    assert right.both > 0.93 and right.both > right.alone


def test_sparse_sites_are_pulled_to_the_global_share(spark, corpus):
    model = fit_classifier(corpus.drop("good"), corpus.select("doc_id", "good"), "good")
    bad = " ".join(f"b{chr(97 + i)}" for i in range(25))
    rare = spark.createDataFrame([(9000, bad, "rare", "p")] + [(9100 + i, bad, "large", "p") for i in range(400)],
                                 "doc_id long, text string, site string, path string")
    scores = score_documents(corpus.drop("good").unionByName(rare), model, SITE, PATH)
    sites = {r.site: r.s for r in scores.join(rare, "doc_id").groupBy("site").agg(F.first("site_score").alias("s")).collect()}
    assert sites["large"] < 0.05 < 0.2 < sites["rare"]


def test_odd_rows(spark, corpus):
    model = fit_classifier(corpus.drop("good"), corpus.select("doc_id", "good"), "good")
    odd = spark.createDataFrame([(1, None, None, None, 1.0), (2, "", "s", "p", 1.0), (2, "", "s", "p", 1.0), (None, "ga gb", "s", "p", None)],
                                "doc_id long, text string, site string, path string, quality double")
    assert score_documents(odd, model, SITE, PATH).count() == 4
    assert keep_good(odd, model, SITE, PATH).columns == odd.columns
    assert score_documents(odd.limit(0), model, SITE, PATH).count() == 0
    neutral = fit_classifier(corpus.drop("good"), corpus.select("doc_id", "good").limit(0), "good")
    assert keep_good(corpus, neutral, SITE, PATH).count() >= 0
