"""Approximate nearest neighbours with balanced posting lists.

Vectors are filed under the centroids they are near to (Chen et al., "SPANN",
2021).  The centroids come from a sample that is halved at the median again
and again, so the lists have about the same length.  A vector on the border
between lists is filed in each of them.  The centroids and a graph that links
each to its nearest ones fit in a worker's memory; a search walks the graph to
the nearest centroids and opens the lists whose centroid is at most some ratio
farther than the nearest one, so a query between many lists opens more of them.
The ratio depends on the vectors: some of the queries are compared with all rows,
and it is the smallest one that finds enough of their true neighbours.  Opened
lists are compared with the queries block by block, in Spark tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import materialize

SAMPLE_ROWS = 50_000
LIST_ROWS = 512
MOST_LISTS = 4096
BORDER_RATIO, BORDER_LISTS = 1.1, 4
FEW_LISTS = 24  # all are opened
SEARCH_WIDTH = 32
RECALL, RECALL_QUERIES = 0.95, 256
BLOCK_ROWS, BLOCK_QUERIES = 4096, 1024


@dataclass(frozen=True)
class Centroids:
    """Centroids of the lists, and for each the numbers of its nearest ones."""

    points: np.ndarray
    near: np.ndarray

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """``(numbers, distances)`` of about the ``width`` nearest centroids, nearest first.

        All vectors walk at once: each looks at the neighbours of the best
        centroids it has seen, until none of them is better.
        """
        width = min(width, len(self.points))
        start = np.unique(np.linspace(0, len(self.points) - 1, max(width, 16)).astype(int))
        best = np.tile(start, (len(vectors), 1))
        best, far = self._nearest(vectors, best, width)
        while True:
            around = np.concatenate([best, self.near[best[:, :max(8, width // 2)]].reshape(len(vectors), -1)], axis=1)
            found, now = self._nearest(vectors, around, width)
            if np.array_equal(found, best):
                return best, far
            best, far = found, now

    def _nearest(self, vectors: np.ndarray, numbers: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.sort(numbers, axis=1)
        far = np.linalg.norm(self.points[numbers] - vectors[:, None], axis=2)
        far[:, 1:][numbers[:, 1:] == numbers[:, :-1]] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(numbers, order, axis=1), np.take_along_axis(far, order, axis=1)


def fit_centroids(sample: np.ndarray, lists: int, degree: int = 16) -> Centroids:
    """Halve the sample along the line between two far points until there are ``lists`` parts."""
    parts = [np.unique(sample, axis=0)]
    rng = np.random.default_rng(3)
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            a = part[np.argmax(np.linalg.norm(part - part[rng.integers(len(part))], axis=1))]
            b = part[np.argmax(np.linalg.norm(part - a, axis=1))]
            for _ in range(4):
                side = np.argsort(part @ (a - b), kind="stable")
                a, b = part[side[len(part) // 2:]].mean(axis=0), part[side[:len(part) // 2]].mean(axis=0)
            halves += [part[side[len(part) // 2:]], part[side[:len(part) // 2]]]
        parts = halves
    points = np.array([part.mean(axis=0) for part in parts], dtype=np.float32)
    near = np.argsort(np.linalg.norm(points[:, None] - points[None], axis=2) if len(points) <= 512 else _square(points), axis=1)
    return Centroids(points, near[:, 1:degree + 1] if len(points) > 1 else near)


def _square(points: np.ndarray) -> np.ndarray:
    norms = (points ** 2).sum(axis=1)
    return norms[:, None] + norms[None] - 2 * points @ points.T


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query.

    ``queries`` is an SQL condition on ``vec_id`` that picks the query rows;
    all other rows are candidates, and so are the other queries.  ``score`` is
    the Euclidean distance in double precision; ties go to the smaller id.
    Vectors that are NULL, all zero or of another length than most, or that
    hold NULL or non-finite numbers, take no part; nor do rows without an id.
    A row that is repeated counts once.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where("vec_id IS NOT NULL AND vector IS NOT NULL").where(sound & F.exists("vector", lambda x: x != 0)))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size, count = sizes or (0, 0)
    rows = rows.where(F.size("vector") == size)
    # of equal vectors only the first k + 1 can be among the k nearest of any query
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    filed = rows.distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow().column("vector")
    sample = np.array(sample.combine_chunks().flatten()).reshape(-1, max(1, size)).astype(np.float32)
    lists = int(min(MOST_LISTS, max(1, count // LIST_ROWS)))
    index = fit_centroids(sample if len(sample) else np.zeros((1, max(1, size)), np.float32), lists)

    schema = "list int, vec_id long, vector array<double>"
    postings = materialize(filed.mapInArrow(_file(index, BORDER_RATIO, BORDER_LISTS), schema))
    # equal query vectors are searched once, under their hash
    asking = rows.where(queries).select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("search"), "vector")
    searches = asking.select(F.col("search").alias("vec_id"), "vector").dropDuplicates(["vec_id"])
    ratio, unit = _opening_ratio(index, filed, postings, searches, k)
    probes = materialize(searches.mapInArrow(_file(index, ratio, None, unit), schema))
    # long lists are dealt to several tasks, and many queries of one list are too
    def blocks(table: DataFrame, size: int, name: str) -> DataFrame:
        return F.broadcast(table.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name)))

    dealt = blocks(postings, BLOCK_ROWS, "parts").join(blocks(probes, BLOCK_QUERIES, "shares"), "list")
    own = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    block = postings.join(F.broadcast(dealt), "list").select("list", "vec_id", "vector", own("parts").alias("part"), every("shares").alias("share"))
    asked = probes.join(F.broadcast(dealt), "list").select("list", "vec_id", "vector", every("parts").alias("part"), own("shares").alias("share"))
    found = block.groupBy("list", "part", "share").cogroup(asked.groupBy("list", "part", "share")).applyInPandas(
        _compare(k + 1), "search long, vec_id long, score double")
    first = Window.partitionBy("search").orderBy("score", "vec_id")
    best = found.distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asking.select("query_id", "search").distinct().join(best, "search").where("vec_id != query_id").withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _opening_ratio(index: Centroids, filed: DataFrame, postings: DataFrame, searches: DataFrame, k: int) -> tuple[float, float]:
    """``(ratio, unit)`` that finds ``RECALL`` of the true neighbours of some of the queries.

    A list is opened if its centroid is at most ``ratio`` times as far as the
    nearest one.  ``unit`` stands for the nearest distance where that is smaller, as it
    is for a query that lies on a centroid.
    """
    if len(index.points) <= FEW_LISTS:
        return np.inf, 1.0
    some = searches.orderBy(F.xxhash64("vec_id"), "vec_id").limit(RECALL_QUERIES).toArrow()
    if not some.num_rows:
        return BORDER_RATIO, 1.0
    vectors = np.array(some.column("vector").combine_chunks().flatten()).reshape(some.num_rows, -1)
    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    # the nearest row of all is the query itself or its copy
    true = materialize(filed.mapInArrow(_compare_all(vectors, k + 1), "query int, vec_id long, score double")
                       .withColumn("place", F.row_number().over(nearest)).where(F.col("place").between(2, k + 1)).select("query", "vec_id"))
    places = postings.select("list", "vec_id").join(F.broadcast(true), "vec_id").select("query", "vec_id", "list").toPandas()
    if not len(places):
        return np.inf, 1.0
    far = np.stack([np.linalg.norm(index.points - vector, axis=1) for vector in vectors])
    least = far.min(axis=1)
    unit = float(np.median(least)) or 1.0
    needed = places.assign(ratio=far[places["query"], places["list"]] / np.maximum(least, unit)[places["query"]])
    needed = np.sort(needed.groupby(["query", "vec_id"])["ratio"].min())
    return max(1.0, float(needed[int(np.ceil(RECALL * len(needed))) - 1]) * 1.001), unit


def _compare_all(queries: np.ndarray, k: int):
    """The ``k`` rows of a partition that are nearest to each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, far = np.zeros((len(queries), 0), dtype=np.int64), np.zeros((len(queries), 0))
        norms = (queries ** 2).sum(axis=1)[:, None]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                vectors = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
                now = norms + (vectors ** 2).sum(axis=1) - 2 * queries @ vectors.T
                far = np.concatenate([far, now], axis=1)
                ids = np.concatenate([ids, np.tile(part.column(0).to_numpy(), (len(queries), 1))], axis=1)
                if far.shape[1] > k:
                    best = np.argpartition(far, k - 1, axis=1)[:, :k]
                    far, ids = np.take_along_axis(far, best, axis=1), np.take_along_axis(ids, best, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(queries), dtype=np.int32), far.shape[1])), pa.array(ids.ravel()),
                                          pa.array(far.ravel())], names=["query", "vec_id", "score"])
    return run


def _file(index: Centroids, ratio: float, most: int | None, unit: float = 0.0):
    """Rows of the lists, at most ``most``, within ``ratio`` of the nearest one's distance or of ``unit``."""
    def lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = most or SEARCH_WIDTH
        while True:
            numbers, far = index.search(vectors, width)
            within = np.isfinite(far) & (far <= ratio * np.maximum(far[:, :1], unit))
            if most or width >= len(index.points) or not within[:, -1].any():
                return numbers, *np.nonzero(within)
            width *= 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = 1024 if most else 16
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                vectors = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1).astype(np.float32)
                numbers, row, column = lists(vectors)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(numbers[row, column].astype(np.int32)), *taken.columns],
                                                 names=["list", "vec_id", "vector"])
    return run


def _compare(k: int):
    def run(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        searches, found, scores = [], [], []
        if len(block) and len(asked):
            ids, vectors = block["vec_id"].to_numpy(), np.stack(block["vector"].to_numpy())
            for search, vector in zip(asked["vec_id"], asked["vector"]):
                score = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
                order = np.lexsort((ids, score))[:k]
                searches.append(np.full(len(order), search))
                found.append(ids[order])
                scores.append(score[order])
        return pd.DataFrame({name: np.concatenate(c) if c else [] for name, c in (("search", searches), ("vec_id", found), ("score", scores))})
    return run
