"""Hard negatives for contrastive training, found with a packed R-tree.

Anchors are compared with rows of their own label for positives, and with rows
of other labels for negatives that score nearly as high as a positive.  A score
is the inner product of vectors rounded to whole numbers, so it is exact.

Rows are packed by Sort-Tile-Recursive (Leutenegger, Lopez and Edgington,
1997): sorted by one coordinate and cut into slabs, each slab sorted by the next
coordinate, and so on, down to pages.  The first cuts come from a sample and
part the table into tiles of bounded size; the rest is packed within a tile.
The boxes around pages form the tree.  A box gives each coordinate's smallest
and largest product with an anchor, hence an interval for every score in it.

A search takes the box with the highest possible score first.  It skips boxes
that hold no wanted label, that lie outside the window of scores, or that stay
strictly below the k-th best score so far.  Anchors search in blocks: a box is
opened for those of them that still need it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import materialize

SCALE = 256
LARGEST = 1 << 28  # of a rounded coordinate, so that scores fit 64 bits
TILE_ROWS, PAGE_ROWS, FAN_OUT = 8192, 128, 8
SAMPLE_ROWS = 50_000
AXES = 3
BLOCK_ANCHORS = 2048
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def tiles(keys: np.ndarray, size: int) -> np.ndarray:
    """Sort-Tile-Recursive order of the rows of ``keys``, whose columns are the coordinates.

    Cutting the order every ``size`` rows gives the pages.
    """
    order = np.argsort(keys[:, 0], kind="stable")
    if keys.shape[1] == 1 or len(keys) <= size:
        return order
    pages = -(-len(keys) // size)
    slab = size * max(1, round(pages ** (1 - 1 / keys.shape[1])))
    return np.concatenate([part[tiles(keys[part, 1:], size)] for part in np.split(order, range(slab, len(order), slab))])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; in floating point where that is exact."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if top < 1 << 53 else a @ b.T


@dataclass
class Asked:
    """Questions: rows of the same or of another label than ``labels``, with a score from ``low`` to ``high``."""

    own: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


@dataclass
class Tree:
    """Packed rows; ``levels`` are the boxes of the pages, then of groups of pages, up to the root."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def pack(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, page: int = PAGE_ROWS) -> Tree:
        axes = np.argsort(-vectors.var(axis=0), kind="stable")[:AXES]
        order = tiles(np.column_stack([labels, vectors[:, axes]]), page)
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        keyed = np.column_stack([labels, vectors])
        low, high = (f.reduceat(keyed, np.arange(0, len(keyed), page)) for f in (np.minimum, np.maximum))
        levels = [(low, high)]
        while len(low) > 1:
            low, high = np.minimum.reduceat(low, np.arange(0, len(low), FAN_OUT)), np.maximum.reduceat(high, np.arange(0, len(high), FAN_OUT))
            levels.append((low, high))
        return cls(ids, labels, vectors, levels)

    def search(self, asked: Asked, k: int, page: int = PAGE_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(question, id, score)`` of the ``k`` best rows for each question; ties go to smaller ids."""
        count = len(asked.labels)
        scores, ids = np.full((count, k), LOWEST), np.full((count, k), HIGHEST)
        positive, negative = np.maximum(asked.vectors, 0), np.minimum(asked.vectors, 0)
        limits = []
        for low, high in self.levels:
            most = products(positive, high[:, 1:]) + products(negative, low[:, 1:])
            least = products(positive, low[:, 1:]) + products(negative, high[:, 1:])
            own = (low[:, 0] <= asked.labels[:, None]) & (asked.labels[:, None] <= high[:, 0])
            only = (low[:, 0] == asked.labels[:, None]) & (asked.labels[:, None] == high[:, 0])
            useful = (own if asked.same_label else ~only) & (most >= asked.low[:, None]) & (least <= asked.high[:, None])
            limits.append(np.where(useful, most, LOWEST))
        queue = [(0, len(self.levels) - 1, 0)]
        while queue:
            _, level, box = heapq.heappop(queue)
            open_for = np.nonzero((limits[level][:, box] > LOWEST) & (limits[level][:, box] >= scores[:, -1]))[0]
            if not len(open_for):
                continue
            if level:
                for child in range(box * FAN_OUT, min((box + 1) * FAN_OUT, limits[level - 1].shape[1])):
                    heapq.heappush(queue, (-int(limits[level - 1][open_for, child].max()), level - 1, child))
                continue
            rows = slice(box * page, (box + 1) * page)
            now = products(asked.vectors[open_for], self.vectors[rows])
            wanted = (self.labels[rows] == asked.labels[open_for, None]) == asked.same_label
            wanted &= (now >= np.maximum(asked.low[open_for], scores[open_for, -1])[:, None]) & (now <= asked.high[open_for, None])
            wanted &= self.ids[rows] != asked.own[open_for, None]
            better = wanted.any(axis=1)
            open_for, now = open_for[better], np.where(wanted[better], now[better], LOWEST)
            now = np.concatenate([scores[open_for], now], axis=1)
            names = np.concatenate([ids[open_for], np.where(wanted[better], self.ids[rows], HIGHEST)], axis=1)
            best = np.lexsort((names, -np.maximum(now, LOWEST + 1)), axis=1)[:, :k]
            scores[open_for], ids[open_for] = np.take_along_axis(now, best, axis=1), np.take_along_axis(names, best, axis=1)
        question, place = np.nonzero(scores > LOWEST)
        return question, ids[question, place], scores[question, place]


def mine(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is an SQL condition on ``vec_id`` that picks the anchors.  Each
    gets its ``positives`` best rows of the same label, and for each of these
    the ``negatives`` best rows of other labels whose score is ``least`` to
    ``most`` percent of the positive's.  Higher scores come first, ties go to
    the smaller id.  Pairs without such a row give none.

    Coordinates are multiplied by 256 and rounded down; those beyond 2^28 count
    as 2^28.  Rows without id or label, with a NULL vector, with NULL or
    non-finite numbers, or with vectors of another length than most take no part.
    A row that is repeated counts once.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    rows = (rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(sound)
            .select("vec_id", "label", F.transform("vector", whole).alias("vector")).distinct())
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size, count = sizes or (0, 0)
    rows = rows.where(F.size("vector") == size)

    tiled = rows.mapInArrow(_into_tiles(*_first_cuts(rows, size, count)), "tile int, vec_id long, label long, vector array<int>")
    # a tile that equal vectors fill is dealt to several tasks
    parts = F.broadcast(tiled.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts")))
    tiled = materialize(tiled.join(parts, "tile").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts"))
    places = tiled.select("tile", "part").distinct()

    anchor = tiled.where(anchors).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("asked_label"),
                                          F.col("vector").alias("asked_vector"))
    near = _best(tiled, places, anchor.select("anchor_id", F.lit(None).cast("long").alias("positive_id"), "asked_label", "asked_vector",
                                              F.lit(LOWEST + 1).alias("low"), F.lit(HIGHEST).alias("high")), True, positives)
    near = materialize(near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # whole numbers from least to most percent of the score, without a product that overflows
    percent = lambda share, up: F.expr(f"positive_score div 100 * {share} + (positive_score % 100 * {share} + {up}) div 100")
    window = near.where("positive_score >= 0").join(anchor, "anchor_id").select(
        "anchor_id", "positive_id", "asked_label", "asked_vector", percent(least, 99).alias("low"), percent(most, 0).alias("high"))
    found = _best(tiled, places, window, False, negatives)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _first_cuts(rows: DataFrame, size: int, count: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Coordinates that part the table into tiles, and the cuts along each, from a sample."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow().column("vector")
    sample = np.array(sample.combine_chunks().flatten(), dtype=np.int64).reshape(-1, max(1, size))
    axes = np.argsort(-sample.var(axis=0), kind="stable")[:AXES] if len(sample) else np.zeros(1, dtype=np.int64)
    slabs = int(np.ceil((max(1, count) / TILE_ROWS) ** (1 / len(axes))))
    return axes, _cuts(sample[:, axes], slabs)


def _cuts(keys: np.ndarray, slabs: int) -> list:
    """Nested cuts: ``[cuts of the first coordinate, cuts within each slab]``."""
    order = np.sort(keys[:, 0])
    cuts = np.unique(order[[len(order) * i // slabs for i in range(1, slabs)]]) if len(order) else order
    if keys.shape[1] == 1:
        return [cuts, None]
    slab = np.searchsorted(cuts, keys[:, 0], "right")
    return [cuts, [_cuts(keys[slab == i, 1:], slabs) for i in range(len(cuts) + 1)]]


def _tile(keys: np.ndarray, cuts: list, slabs: int) -> np.ndarray:
    slab = np.searchsorted(cuts[0], keys[:, 0], "right")
    if cuts[1] is None:
        return slab
    inner = np.zeros(len(keys), dtype=np.int64)
    for i, deeper in enumerate(cuts[1]):
        inner[slab == i] = _tile(keys[slab == i, 1:], deeper, slabs)
    return slab * slabs ** (keys.shape[1] - 1) + inner


def _into_tiles(axes: np.ndarray, cuts: list):
    def deepest(level: list) -> int:
        return max([len(level[0]) + 1, *map(deepest, level[1] or [])])

    slabs = deepest(cuts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            tile = _tile(vectors[:, axes].astype(np.int64), cuts, slabs) if batch.num_rows and vectors.shape[1] else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(tile.astype(np.int32)), *batch.columns], names=["tile", *batch.schema.names])
    return run


def _best(tiled: DataFrame, places: DataFrame, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each question, from the best ones of every tile.

    Questions go to all tiles in blocks of bounded size.
    """
    blocks = max(1, -(-asked.count() // BLOCK_ANCHORS))
    block = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks)).cast("int").alias("asked_block")
    questions = asked.select("*", block).join(F.broadcast(places.groupBy().agg(F.collect_list(F.struct("tile", "part")).alias("places"))))
    questions = questions.select("*", F.inline("places").alias("asked_tile", "asked_part")).drop("places")
    rows = tiled.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = rows.groupBy("tile", "part", "block").cogroup(questions.groupBy("asked_tile", "asked_part", "asked_block")).applyInPandas(
        _search(same_label, k), "anchor_id long, positive_id long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(same_label: bool, k: int):
    def run(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({name: pd.Series(dtype="int64") for name in ("anchor_id", "positive_id", "found_id", "score")})
        matrix = lambda column: np.stack(column.to_numpy()).astype(np.int64)
        tree = Tree.pack(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"]))
        question, ids, scores = tree.search(Asked(
            asked["anchor_id"].to_numpy(), asked["asked_label"].to_numpy(), matrix(asked["asked_vector"]),
            asked["low"].to_numpy(), asked["high"].to_numpy(), same_label), k)
        return pd.DataFrame({"anchor_id": asked["anchor_id"].to_numpy()[question],
                             "positive_id": asked["positive_id"].astype("Int64").array[question], "found_id": ids, "score": scores})
    return run
