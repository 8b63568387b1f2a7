"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the words on both sides of it; the
sum of the conditional log-probabilities scores the document (Salazar et al.,
"Masked Language Model Scoring", 2020).  The network predicts a word's class,
and the corpus counts give the word within its class.

Classes are learnt from context: words that stand between similar neighbours
share one.  They are the leaves of a binary tree whose halves hold about the
same number of running words, so frequent words get classes of their own.  The
network predicts the turns on the way to a leaf (Morin and Bengio,
"Hierarchical Probabilistic Neural Network Language Model", 2005), which keeps
it fast while the number of classes grows with the vocabulary.

The counts of all words are a Spark table.  Workers know the frequent words and
get the others by a join.  Workers train on the masked words of their own
partition, and Spark averages their weights, each weighted by its number of
words, after every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

LEAST_DEPTH = 7
COMMON = 100_000
SIDES = np.array([-2, -1, 1, 2])
HIDDEN = 16
MASKED = 0.15
ROUNDS = 2
BATCH = 1 << 13
STEP = 256
TEXTS = 1000
#: Signs that sum up the words before (first half) and after a word.
SIGNS = np.random.default_rng(5).choice([-1.0, 1.0], size=(1024, 8))
CONTEXT = [f"c{i}" for i in range(SIGNS.shape[1])]


@dataclass(frozen=True)
class Tree:
    """Splits of the context space by node; the children of node ``i`` are ``2 i`` and ``2 i + 1``."""

    depth: int
    directions: np.ndarray
    limits: np.ndarray  # infinite where a node has one child only

    @property
    def kind(self) -> str:
        """Smallest type that holds the number of a class."""
        return "<u2" if self.depth < 16 else "<u4"

    def classes(self, context: np.ndarray) -> np.ndarray:
        """Numbers from 1 of the leaves that rows of mean contexts fall into."""
        node = np.ones(len(context), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + ((context * self.directions[node]).sum(axis=1) > self.limits[node])
        return node - (1 << self.depth) + 1

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Nodes above each class, and the turn there: 1, -1, or 0 where there is no choice."""
        leaf = np.arange((1 << self.depth) - 1, 2 << self.depth)[:, None] >> np.arange(self.depth + 1)
        nodes, turns = leaf[:, 1:], np.where(leaf[:, :-1] & 1, 1, -1)
        turns = np.where(np.isinf(self.limits[nodes]), 0, turns)
        turns[0] = 0  # class 0 pads the ends of a text
        return nodes, turns.astype(np.float32)


@dataclass(frozen=True)
class Vocabulary:
    """All words with their class and count, and the means to spell words never seen."""

    words: DataFrame  # key, group, n
    common: dict[int, tuple[int, int]]  # class and count of the frequent words
    tree: Tree
    totals: np.ndarray  # running words of each class, and one more for words never seen
    letters: np.ndarray  # log-probability of each byte and, last, of the end of a word


@dataclass(frozen=True)
class Model:
    vocabulary: Vocabulary
    weights: np.ndarray


def split_words(text: bytes | None) -> list[bytes]:
    """Words parted by white space, ASCII letters in lower case."""
    return (text or b"").lower().split()


def word_key(word: bytes) -> int:
    """Signed 64-bit hash that stands for a word."""
    key = xxhash.xxh3_64_intdigest(word)
    return key - (1 << 64) if key >> 63 else key


class _Numbered(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _running(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the number of each running word among them, and words by text."""
    known, words = _Numbered(), [split_words(t) for t in texts]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    rows = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=sizes.sum())
    return list(known), rows, sizes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums of the neighbours' signs, and key of the words of a few texts."""
    half = SIGNS.shape[1] // 2
    for batch in batches:
        for at in range(0, batch.num_rows, 4 * TEXTS):
            words, rows, sizes = _running(batch.column(0).slice(at, 4 * TEXTS).to_pylist())
            keys = np.fromiter(map(word_key, words), dtype=np.int64, count=len(words))
            bucket, owner = keys[rows] & 1023, np.repeat(np.arange(len(sizes)), sizes)
            inner = owner[1:] == owner[:-1]
            sums = [np.bincount(rows[1:], SIGNS[bucket[:-1], i] * inner, len(words)) if i < half else
                    np.bincount(rows[:-1], SIGNS[bucket[1:], i] * inner, len(words)) for i in range(2 * half)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.bincount(rows, minlength=len(words))),
                                              *(pa.array(s.astype(np.int64)) for s in sums)], names=["key", "n", *CONTEXT])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean contexts of words, a byte for each part, in one number."""
    for batch in batches:
        means = np.stack([c.to_numpy() for c in batch.columns[2:]], axis=1) / batch.column(1).to_numpy()[:, None]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.rint(127 * means).astype(np.int8).view(np.int64)[:, 0])],
                                         names=["key", "n", "context"])


def _unpacked(context: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(context).view(np.int8).reshape(-1, len(CONTEXT)) / 127


def fit_tree(context: np.ndarray, times: np.ndarray, depth: int) -> Tree:
    """Halve words again and again where their mean contexts differ most."""
    directions, limits = np.zeros((1 << depth, context.shape[1])), np.full(1 << depth, np.inf)
    parts = {1: np.arange(len(context))}
    for node in range(1, 1 << depth):
        part = parts.pop(node, np.zeros(0, dtype=np.int64))
        parts[2 * node] = part
        if len(part) < 2:
            continue
        near, mass = context[part], times[part] / times[part].sum()
        apart = near - mass @ near
        directions[node] = np.linalg.eigh((apart * mass[:, None]).T @ apart)[1][:, -1]
        along = (near * directions[node]).sum(axis=1)
        order = np.argsort(along, kind="stable")
        cuts = np.flatnonzero(np.diff(along[order]) > 1e-9)
        if len(cuts):
            cut = cuts[np.argmin(np.abs(np.cumsum(mass[order])[cuts] - 0.5))]
            limits[node] = (along[order[cut]] + along[order[cut + 1]]) / 2
            parts[2 * node], parts[2 * node + 1] = part[order[:cut + 1]], part[order[cut + 1:]]
    return Tree(depth, directions, limits)


def fit_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count all words of ``text`` and learn their classes."""
    counts = materialize(texts.mapInArrow(_count, "key long, n long, " + ", ".join(c + " long" for c in CONTEXT))
                         .groupBy("key").agg(*(F.sum(c).alias(c) for c in ("n", *CONTEXT)))
                         .mapInArrow(_packed, "key long, n long, context long"))
    depth = max(LEAST_DEPTH, int(np.ceil(np.log2(max(1, counts.count())) / 2)))
    top = counts.orderBy(F.desc("n"), "key").limit(max(COMMON, 8 << depth)).toArrow()
    keys, times, context = (top.column(c).to_numpy() for c in ("key", "n", "context"))
    tree = fit_tree(_unpacked(context), times, depth)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = tree.classes(_unpacked(batch.column(2).to_numpy()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(groups.astype(np.int32)), batch.column(1)], names=["key", "group", "n"])

    words = counts.mapInArrow(run, "key long, group int, n long")
    totals = np.ones((1 << depth) + 1)
    for r in words.groupBy("group").agg(F.sum("n").alias("n")).collect():
        totals[r["group"]] += r["n"]
    common = dict(zip(keys.tolist(), zip(tree.classes(_unpacked(context)).tolist(), times.tolist())))
    return Vocabulary(words, common, tree, totals, _letters(texts))


def _letters(texts: DataFrame) -> np.ndarray:
    """Log-shares of the bytes of all words and of the ends of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(256, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                times += np.bincount(np.frombuffer((text.as_py() or b"").lower(), np.uint8), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256, dtype=np.int32)), pa.array(times)], names=["byte", "n"])

    times = np.ones(257)
    for r in texts.mapInArrow(run, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        times[256 if bytes([r["byte"]]).isspace() else r["byte"]] += r["n"]
    return np.log(times / times.sum())


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", counted: bool = False) -> DataFrame:
    """``(doc_id, classes, value, places, groups)``, one row per input row, written once.

    ``classes`` holds the class of each word, 0 for the rare ones: ``groups``
    has their classes, ``places`` their numbers among the rare words of the
    text.  ``value`` sums the logarithms of the counts.  Words never seen are
    spelled in one of the classes; there are none if the texts were ``counted``.
    """
    common, letters, kind = vocabulary.common, vocabulary.letters, vocabulary.tree.kind
    used = np.flatnonzero(vocabulary.totals > 1).tolist() or [1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                words, rows, sizes = _running(part.column(1).to_pylist())
                keys = list(map(word_key, words))
                found = np.array([common.get(key, (0, 1)) for key in keys], dtype=np.int64).reshape(-1, 2)
                classes, owner = found[rows, 0].astype(kind), np.repeat(np.arange(len(sizes)), sizes)
                starts, rare = np.concatenate([[0], np.cumsum(sizes)]), np.flatnonzero(classes == 0)
                ends = pa.array(np.searchsorted(rare, starts).astype(np.int32))
                spelled = None if counted else pa.ListArray.from_arrays(ends, pa.array(_spelled(words, letters)[rows[rare]]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([classes[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
                     pa.array(np.bincount(owner, np.log(found[rows, 1]), len(sizes)).astype(float)),
                     pa.ListArray.from_arrays(ends, pa.array(np.array(keys, dtype=np.int64)[rows[rare]])),
                     pa.nulls(part.num_rows, pa.list_(pa.float64())) if spelled is None else spelled],
                    names=["doc_id", "classes", "value", "keys", "spelled"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    coded = materialize(rows.mapInArrow(run, "doc_id long, classes binary, value double, keys array<long>, spelled array<double>")
                        .withColumn("row", F.monotonically_increasing_id()))
    if counted:
        rare, group, value = coded.select("row", F.posexplode("keys").alias("place", "key")), F.col("group"), F.ln("n")
    else:
        rare = coded.select("row", F.posexplode(F.arrays_zip("keys", "spelled")).alias("place", "word")).select(
            "row", "place", F.col("word.keys").alias("key"), "word.spelled")
        group = F.coalesce("group", F.element_at(F.lit(used), (F.pmod("key", F.lit(len(used))) + 1).cast("int")))
        value = F.coalesce(F.ln("n"), "spelled")
    joined = (rare.join(vocabulary.words, "key", "left").groupBy("row")
              .agg(F.collect_list(F.struct("place", group.alias("group"))).alias("rare"), F.sum(value).alias("more")))
    return materialize(coded.select("row", "doc_id", "classes", "value").join(joined, "row", "left").select(
        "doc_id", "classes", (F.col("value") + F.coalesce("more", F.lit(0.0))).alias("value"),
        F.col("rare.place").alias("places"), F.col("rare.group").alias("groups")))


def _spelled(words: list[bytes], letters: np.ndarray) -> np.ndarray:
    """Log-probabilities of words letter by letter."""
    ends = np.cumsum([0, *map(len, words)])
    sums = np.concatenate([[0], np.cumsum(letters[np.frombuffer(b"".join(words), np.uint8)])])
    return sums[ends[1:]] - sums[ends[:-1]] + letters[256]


def _padded(part: pa.RecordBatch, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all words with padding between texts; places and text numbers of the words."""
    texts = [np.frombuffer(c, kind) for c in part.column(1).to_pylist()]
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    places = np.arange(len(owner)) + 2 * (owner + 1)
    running = np.concatenate(texts).astype(np.int64) if texts else np.zeros(0, dtype=np.int64)
    rare = part.column(3).value_lengths().fill_null(0).to_numpy()
    at = np.repeat(np.cumsum(rare) - rare, rare) + part.column(3).flatten().to_numpy()
    running[np.flatnonzero(running == 0)[at]] = part.column(4).flatten().to_numpy()
    classes = np.zeros(len(owner) + 2 * (len(texts) + 1), dtype=np.int64)
    classes[places] = running
    return classes, places, owner


def _parts(weights: np.ndarray, classes: int) -> list[np.ndarray]:
    """Input weights by side and class, output weights and bias by node."""
    shapes = ((len(SIDES), classes, HIDDEN), (classes, HIDDEN), (classes,))
    ends = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
    return [weights[a:b].reshape(s) for a, b, s in zip(ends, ends[1:], shapes)]


def _forward(parts: list[np.ndarray], around: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden values for rows of neighbouring classes, output weights of ``nodes`` and the odds to turn right there."""
    inputs, outputs, bias = parts
    hidden = np.tanh(sum(inputs[side][around[:, side]] for side in range(len(SIDES))))
    chosen = outputs[nodes]
    return hidden, chosen, np.clip((chosen @ hidden[:, :, None])[:, :, 0] + bias[nodes], -30, 30)


def log_chances(weights: np.ndarray, tree: Tree, around: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-probability of each target class between its neighbours."""
    (nodes, turns), parts = tree.paths(), _parts(weights, (1 << tree.depth) + 1)
    out = np.zeros(len(target))
    for at in range(0, len(target), BATCH):
        goal = target[at:at + BATCH]
        turn = turns[goal]
        odds = _forward(parts, around[at:at + BATCH], nodes[goal])[2]
        out[at:at + BATCH] = -(np.log1p(np.exp(-turn * odds)) * (turn != 0)).sum(axis=1)
    return out


def _own_copy(weights: np.ndarray) -> np.ndarray:
    """Copy with NumPy's own type object.

    Arrays that were sent to a worker carry an equal but separate one, with
    which ``np.add.at`` takes a path that is many times slower.
    """
    out = np.empty(weights.shape, dtype=np.float32)
    out[:] = weights
    return out


def train(weights: np.ndarray, paths: tuple[np.ndarray, np.ndarray], around: np.ndarray, target: np.ndarray, rate: float) -> np.ndarray:
    """One pass of gradient steps over masked words; returns new weights."""
    weights = _own_copy(weights)
    parts = inputs, outputs, bias = _parts(weights, len(paths[0]))
    units = np.arange(HIDDEN)
    for at in range(0, len(target), STEP):
        near, goal = around[at:at + STEP], target[at:at + STEP]
        nodes, turns = paths[0][goal], paths[1][goal]
        hidden, chosen, odds = _forward(parts, near, nodes)
        miss = (rate / len(goal) * turns / (1 + np.exp(turns * odds))).astype(np.float32)
        back = (miss[:, None] @ chosen)[:, 0] * (1 - hidden ** 2)
        np.add.at(outputs.reshape(-1), (nodes[:, :, None] * HIDDEN + units).ravel(), (miss[:, :, None] * hidden[:, None]).ravel())
        np.add.at(bias, nodes.ravel(), miss.ravel())
        for side in range(len(SIDES)):
            np.add.at(inputs[side].reshape(-1), (near[:, side, None] * HIDDEN + units).ravel(), back.ravel())
    return weights


def _fit_weights(coded: DataFrame, tree: Tree, rounds: int, rate: float, seed: int) -> np.ndarray:
    classes = (1 << tree.depth) + 1
    weights = (0.1 * np.random.default_rng(seed).normal(size=classes * (len(SIDES) * HIDDEN + HIDDEN + 1))).astype(np.float32)
    for number in range(rounds):
        found = coded.mapInArrow(_trainer(tree, weights, rate, seed + number), "words long, weights array<float>")
        means = (found.select("words", F.posexplode("weights").alias("place", "weight")).groupBy("place")
                 .agg((F.sum(F.col("words") * F.col("weight")) / F.sum("words")).alias("weight")).toArrow())
        if means.num_rows:
            weights = weights.copy()
            weights[means.column("place").to_numpy()] = means.column("weight").to_numpy()
    return weights


def _trainer(tree: Tree, start: np.ndarray, rate: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, rng, weights, seen = tree.paths(), np.random.default_rng(seed), start, 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                classes, places, _ = _padded(batch.slice(at, TEXTS), tree.kind)
                masked = rng.permutation(places[rng.random(len(places)) < MASKED])
                weights = train(weights, paths, classes[masked[:, None] + SIDES], classes[masked], rate / (1 + seen / 100_000))
                seen += len(masked)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([weights], pa.list_(pa.float32()))], names=["words", "weights"])
    return run


def fit(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS, rate: float = 1.0, seed: int = 11) -> Model:
    """Count words and train the network on all texts."""
    return _fit(docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text")), rounds, rate, seed)[0]


def _fit(docs: DataFrame, rounds: int = ROUNDS, rate: float = 1.0, seed: int = 11) -> tuple[Model, DataFrame]:
    vocabulary = fit_vocabulary(docs.select(F.col("text").cast("binary").alias("text")))
    coded = encode(docs, vocabulary, counted=True)
    return Model(vocabulary, _fit_weights(coded, vocabulary.tree, rounds, rate, seed)), coded


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, words, log_likelihood, per_word)``, one row per input row.

    A text without words, or NULL, has a likelihood of 0 and no ``per_word``.
    """
    return _score(encode(docs, model.vocabulary, id_col, text_col), model)


def fit_and_score(docs: DataFrame) -> DataFrame:
    """``score`` of ``docs`` under a model of the same texts, which are read into classes once."""
    model, coded = _fit(docs)
    return _score(coded, model)


def _score(coded: DataFrame, model: Model) -> DataFrame:
    weights, tree, totals = model.weights, model.vocabulary.tree, np.log(model.vocabulary.totals)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                classes, places, owner = _padded(part, tree.kind)
                chances = log_chances(weights, tree, classes[places[:, None] + SIDES], classes[places]) - totals[classes[places]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.bincount(owner, minlength=part.num_rows)),
                     pa.array(part.column(2).to_numpy() + np.bincount(owner, chances, part.num_rows))], names=["doc_id", "words", "log_likelihood"])

    return coded.mapInArrow(run, "doc_id long, words long, log_likelihood double").withColumn(
        "per_word", F.expr("log_likelihood / nullif(words, 0)"))
