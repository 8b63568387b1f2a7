"""Document quality by hierarchical empirical Bayes.

A document is judged by its own words and by the company it keeps.  A linear
classifier turns the text into log-odds; sites and the paths below them get a
posterior share of good documents from all documents they hold.  Sparse sites
are shrunk towards the global share and sparse paths towards their site, by as
much as the spread between the groups warrants (a beta-binomial prior fitted by
moments).  The path's posterior, without the document's own contribution, is
the prior that the text's evidence is combined with.

Only the classifier is fitted on a sample: ``sample_rows`` labelled documents
at most.  Priors and scores cover every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

SAMPLE_ROWS = 10_000
THRESHOLD = 0.5
SLOTS = 1 << 18
TOKEN = re.compile(rb"[a-z\x80-\xff]+|[^\sa-z\x80-\xff]+")
SHAPES = 7


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression over the distinct tokens of a text and its shape."""

    weights: np.ndarray  # of the token slots
    shape: np.ndarray  # of the standardised shape figures
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    base_rate: float  # share of good documents it was fitted on


def tokens(text: bytes) -> list[bytes]:
    """Words and runs of signs, ASCII letters in lower case."""
    return TOKEN.findall(text.lower())


def shape_of(text: bytes, found: list[bytes]) -> list[float]:
    """Figures that tell prose from noise, whatever its words.

    Shares of capitals, signs, digits and white space among the bytes, the log
    length, the share of tokens equal to the one before, and how far the number
    of distinct tokens stays behind the number of tokens.
    """
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=128) if text else np.zeros(128)
    total = max(1, len(text))
    capitals, digits = counts[65:91].sum(), counts[48:58].sum()
    blank = counts[9:14].sum() + counts[32]
    signs = counts[33:127].sum() - capitals - digits - counts[97:123].sum()
    return [capitals / total, signs / total, digits / total, blank / total, float(np.log1p(len(text))),
            sum(map(eq, found, islice(found, 1, None))) / max(1, len(found)),
            float(np.log((1 + len(found)) / (1 + len(set(found)))))]


def _slot(token: bytes) -> int:
    return zlib.crc32(token) % SLOTS


def fit_classifier(docs: DataFrame, labels: DataFrame, good: str, id_col: str = "doc_id",
                   text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> TextClassifier:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``good`` is an SQL condition on the columns of ``labels``.  Labels for which it
    is NULL are not used.  Without any label the classifier is neutral.
    """
    chosen = (labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.expr(good).alias("good"))
              .where("good IS NOT NULL").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            found = [tokens(x) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted({_slot(t) for t in set(x)}) for x in found], pa.list_(pa.int32())),
                 pa.array([shape_of(*x) for x in zip(texts, found)], pa.list_(pa.float64()))],
                names=["good", "slots", "shape"])

    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("good", "text")
            .mapInArrow(run, "good boolean, slots array<int>, shape array<double>").toArrow())
    return _fit(rows.column("good").to_numpy(zero_copy_only=False).astype(float), rows.column("slots").to_pylist(),
                np.array(rows.column("shape").to_pylist(), dtype=float).reshape(-1, SHAPES))


def _fit(good: np.ndarray, slots: list[list[int]], shape: np.ndarray, steps: int = 30, decay: float = 3e-4,
         rare: int = 4) -> TextClassifier:
    """Adam over the whole sample, each token scaled by how differently the classes use it.

    The scale is the log-ratio of the token's shares in good and bad texts
    (Wang and Manning, "Baselines and Bigrams", 2012); it lets a few telling
    words outweigh many common ones.  Slots seen in fewer than ``rare`` texts
    stay at zero.
    """
    n = len(good)
    base = (good.sum() + 1) / (n + 2)
    bias = float(np.log(base / (1 - base)))
    if not n or not 0 < good.sum() < n:
        return TextClassifier(np.zeros(SLOTS), np.zeros(SHAPES), np.zeros(SHAPES), np.ones(SHAPES), bias, base)
    flat = np.fromiter((s for row in slots for s in row), dtype=np.int64)
    owner = np.repeat(np.arange(n), [len(row) for row in slots])
    common = np.bincount(flat, minlength=SLOTS) >= rare
    flat, owner = flat[common[flat]], owner[common[flat]]
    used = np.bincount(flat, good[owner], SLOTS)
    ratio = np.log((used + 1) / (good.sum() + 2)) - np.log((np.bincount(flat, minlength=SLOTS) - used + 1) / (n - good.sum() + 2))
    strength = ratio[flat]
    mean, scale = shape.mean(axis=0), shape.std(axis=0) + 1e-6
    x = (shape - mean) / scale
    values = np.zeros(SLOTS + SHAPES + 1)
    values[-1] = bias
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        odds = np.bincount(owner, values[flat] * strength, n) + x @ values[SLOTS:-1] + values[-1]
        miss = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - good
        slope = np.concatenate([np.bincount(flat, miss[owner] * strength, SLOTS), x.T @ miss, [miss.sum()]]) / n
        slope[:-1] += decay * values[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        values -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return TextClassifier(values[:SLOTS] * ratio * common, values[SLOTS:-1], mean, scale, float(values[-1]), base)


class _TokenWeights(dict):
    """Weights by token, looked up in the slots once per worker."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        self[token] = value = float(self.weights[_slot(token)])
        return value


def text_odds(docs: DataFrame, model: TextClassifier, site: str, path: str, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """``(doc_id, site, path, odds)``: log-odds of a good text, NULL text counted as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = _TokenWeights(model.weights)
        for batch in batches:
            odds = []
            for value in batch.column(3):
                text = value.as_py() or b""
                found = tokens(text)
                x = (np.array(shape_of(text, found)) - model.mean) / model.scale
                odds.append(model.bias + float(x @ model.shape) + sum(map(weight.__getitem__, set(found))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(odds, pa.float64())],
                                             names=["doc_id", "site", "path", "odds"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.expr(site).cast("string"), F.lit("")).alias("site"),
                       F.coalesce(F.expr(path).cast("string"), F.lit("")).alias("path"),
                       F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, site string, path string, odds double")


def score_documents(docs: DataFrame, model: TextClassifier, site: str, path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(doc_id, text_score, site_score, path_score, quality)``, one row per input row.

    ``text_score`` is the classifier's probability, ``site_score`` and
    ``path_score`` are the posterior shares of good documents and ``quality``
    is the combined probability.  ``site`` and ``path`` are SQL
    expressions; a NULL one counts as one named ''.
    """
    odds = materialize(text_odds(docs, model, site, path, id_col, text_col))
    text_score = 1 / (1 + F.exp(-F.col("odds")))
    paths = materialize(odds.groupBy("site", "path").agg(F.count("*").alias("n"), F.sum(text_score).alias("good")))
    sites = paths.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    rate, site_pull = _spread(sites, "site_n", "site_good")
    _, path_pull = _spread(paths, "n", "good")
    priors = paths.join(sites.withColumn("site_score", (F.col("site_good") + site_pull * rate) / (F.col("site_n") + site_pull)),
                        "site").withColumn("path_score", (F.col("good") + path_pull * F.col("site_score")) / (F.col("n") + path_pull))
    others = ((F.col("path_score") * (F.col("n") + path_pull) - F.col("text_score")) / (F.col("n") + path_pull - 1))
    prior = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), others))
    evidence = F.col("odds") - float(np.log(model.base_rate / (1 - model.base_rate)))
    return (odds.withColumn("text_score", text_score).join(priors, ["site", "path"])
            .select("doc_id", "text_score", "site_score", "path_score",
                    (1 / (1 + F.exp(-(evidence + F.ln(prior / (1 - prior)))))).alias("quality")))


def _spread(groups: DataFrame, n: str, good: str) -> tuple[float, float]:
    """Overall share and the strength of the prior that the groups' spread implies.

    The strength counts documents: a group of that size is pulled half-way.
    It is found by equating the variance between groups with the one that a
    beta-binomial of that strength would show, and lies between 2 and 10,000.
    """
    share = F.col(good) / F.col(n)
    total = groups.agg(F.sum(n).alias("n"), F.sum(good).alias("good"), F.count("*").alias("groups"),
                       F.sum(F.col(n).cast("double") ** 2).alias("squares"), F.sum(F.col(n) * share ** 2).alias("spread")).first()
    if not total["n"]:
        return 0.5, 2.0
    rate = min(1 - 1e-6, max(1e-6, total["good"] / total["n"]))
    between = total["spread"] - total["n"] * rate ** 2
    chance = rate * (1 - rate) * (total["groups"] - 1)
    room = rate * (1 - rate) * (total["n"] - total["squares"] / total["n"]) - chance
    correlation = (between - chance) / room if room > 0 else 0.0
    return rate, float(min(10_000.0, max(2.0, 1 / correlation - 1 if correlation > 0 else 10_000.0)))


def keep_good(docs: DataFrame, model: TextClassifier, site: str, path: str, id_col: str = "doc_id",
              text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` with a quality of ``threshold`` or more, all columns as they were.

    Rows without an id cannot be matched with their score and are left out.
    """
    scores = score_documents(docs, model, site, path, id_col, text_col)
    kept = scores.where(F.col("quality") >= threshold).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi")
