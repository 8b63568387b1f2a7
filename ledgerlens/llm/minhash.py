"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when their sets of word shingles overlap enough
(Jaccard similarity).  MinHash signatures agree in each place with that
probability.  Documents that agree in a whole band of places are candidates.

A candidate pair is judged batch by batch (Satuluri and Parthasarathy, "Bayesian
LSH", 2012): after each batch of places the matches so far give a posterior of
the similarity, and a pair leaves as soon as the chance that it is similar enough
falls below a chosen miss probability.  This is part of the join's condition, on
two bits per place, so the join returns survivors only.  They are compared on their
full sets.

Equal sets are one candidate.  Large groups of near copies share their bands with
each other, so their pairs are not looked at one by one.  Each document of a group
is described by where it differs from the group's core, the shingles that most of
its members hold.  Documents with few differences are all similar to the one with
the fewest, whatever the differences are.  Any other similar pair must have
differences in common, and it is found by the first of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from math import comb
from operator import add, and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.membership import split_by_keys
from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialize

PERCENT = 80
WORDS = 2
BANDS, BAND_PLACES = 40, 5
BATCH = 32  # places per 64-bit word of a sketch, which holds two bits of each
MISS = 1e-6
PAIRS_PER_KEY = 4  # pairs for each document of a band up to which they are looked at one by one
CORE_MEMBERS = 128  # members that decide on the core of a group and its usual shingles; other ones change the work, not the links
SPREAD = 16  # parts of a group, so that a large one is not a single task
BLOCK, LEAST_BLOCKS = 1024, 16  # documents in a block when full sets are compared
SKETCH_WORDS = BANDS * BAND_PLACES // BATCH

_random = np.random.default_rng(12)
MULTIPLIERS = _random.integers(1 << 62, size=BANDS * BAND_PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIXER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, words: int = WORDS) -> set[bytes]:
    """Distinct shingles of a UTF-8 text, ASCII letters in lower case and words parted by ASCII white space.

    A text with fewer words than a shingle is one shingle, one without words has none.
    """
    parts = (text or b"").lower().split()
    width = min(words, len(parts))
    return set(map(b" ".join, zip(*(parts[i:] for i in range(width)))))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the hashes under each of the multipliers."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[at:at + 2048, None] * MULTIPLIERS).min(axis=0), out=least)
    return least


def band_keys(places: np.ndarray) -> np.ndarray:
    """One hash per band, different for equal values in different bands."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * MIXER
    for column in places.reshape(BANDS, BAND_PLACES).T:
        keys = (keys ^ (keys >> np.uint64(29))) * MIXER + column
    return keys


def sketch(places: np.ndarray) -> np.ndarray:
    """Two bits of each place, packed into words; places beyond the last full word are left out."""
    bits = ((places * MIXER) >> np.uint64(62))[:len(places) // BATCH * BATCH].reshape(-1, BATCH)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, 2, dtype=np.uint64), axis=1)


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """``(doc_id, n_shingles, set_key, keys, sketch)`` per row."""
    kinds = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("keys", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])

    def one(doc: int, text: bytes | None) -> tuple:
        found = shingle_set(text, words)
        if not found:
            return doc, 0, b"", [], []
        hashes = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found)))
        places = signature(hashes)
        return (doc, len(found), xxhash.xxh3_128_digest(hashes.tobytes()), band_keys(places).view(np.int64),
                sketch(places).view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [one(doc.as_py(), text.as_py()) for doc, text in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds.types)], schema=kinds)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.where("doc_id IS NOT NULL").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, keys array<long>, sketch array<long>")


def least_matches(compared: int, percent: int, miss: float) -> int:
    """Fewest matches of ``compared`` places of two sketches that leave a chance of ``miss`` for a similar pair.

    With all similarities equally likely beforehand, the chance of at least t
    after m of n matches is that of at most m successes in n + 1 trials of
    probability t.  Different values share their two bits once in four times.
    """
    t = percent / 100 + (1 - percent / 100) / 4
    chances = accumulate(comb(compared + 1, m) * t ** m * (1 - t) ** (compared + 1 - m) for m in range(compared + 1))
    return next(m for m, chance in enumerate(chances) if chance >= miss or m == compared)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per input row.

    Documents are linked when ``percent`` of all shingles in either are in both.
    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` tells whether it is the document's own.  NULL, empty and blank texts
    have no shingles and are linked with nothing.  Rows without a ``doc_id`` are
    left out; repeated rows are returned as often as they came.  A pair at the
    limit shares no band once in eight million times.
    """
    marks = materialize(signatures(docs, id_col, text_col, words))
    firsts = materialize(marks.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "keys", "sketch")).alias("one")).select("set_key", F.col("one.doc_id").alias("first"), "one.*").drop("doc_id"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    links = _links(firsts.drop("set_key"), texts, words, percent, miss)
    found = firsts.join(connected_components(links), F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component_id"))
    linked = marks.where("n_shingles > 0").join(found, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = marks.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _links(firsts: DataFrame, texts: DataFrame, words: int, percent: int, miss: float) -> DataFrame:
    """Links ``(a, b)`` that connect all similar candidates."""
    keyed = firsts.select("first", F.explode("keys").alias("key"))
    bands = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("first").alias("order"), "first")).alias("leader"))
    shared = materialize(keyed.join(bands.where("size > 1"), "key"))
    crowded = F.col("size") - 1 > 2 * PAIRS_PER_KEY
    groups = materialize(_groups(shared.where(crowded)))

    marked = firsts.drop("keys").join(groups.groupBy("first").agg(F.collect_set("group").alias("groups")), "first", "left")
    members = shared.where(~crowded).select("key", "first").join(marked, "first")
    others = members.select("key", *(F.col(c).alias(f"{c}_b") for c in marked.columns))
    apart = ~F.coalesce(F.arrays_overlap("groups", "groups_b"), F.lit(False))
    likely = members.join(others, "key").where("first > first_b").where(apart).where(_may_be_similar(percent, miss))
    likely = likely.select(F.col("first").alias("a"), F.col("first_b").alias("b"))
    if not groups.isEmpty():
        found = _pairs_in_groups(groups, _some(texts, groups, "first"), words, percent).distinct()
        one = firsts.select(F.col("first").alias("a"), "n_shingles", "sketch")
        other = one.withColumnsRenamed({"a": "b", "n_shingles": "n_shingles_b", "sketch": "sketch_b"})
        likely = likely.unionByName(found.join(one, "a").join(other, "b").where(_may_be_similar(percent, miss)).select("a", "b"))
    likely = materialize(likely.distinct())
    return materialize(_confirmed(likely, _some(texts, likely.select(F.explode(F.array("a", "b")).alias("end")), "end"), words, percent))


def _some(texts: DataFrame, needed: DataFrame, column: str) -> DataFrame:
    """One text for each needed document, and few others."""
    return split_by_keys(texts, "id", needed, column)[1].dropDuplicates(["id"])


def _groups(shared: DataFrame) -> DataFrame:
    """``(group, first)``: documents that share a band are in a common group.

    A band's group is named by its leader.  The leader is in other bands too, and
    takes its own to the first of their leaders, which leaves few groups per document.
    """
    members = shared.select("first", "leader").distinct()
    moved = members.groupBy(F.col("first").alias("old")).agg(F.min("leader").alias("new"))
    return members.join(moved, F.col("leader.first") == F.col("old")).select(F.col("new.first").alias("group"), "first").distinct()


def _pairs_in_groups(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all similar documents of each group.

    Let a document lack r shingles of a core of c and have i others, and let its
    distance be 100 r + percent i.  Two documents with k differences in common are
    similar if their distances add up to at most (100 - percent) c + (100 + percent) k.
    """
    sets = texts.mapInArrow(_hashed_sets(words), "first long, shingles array<long>")
    # each part of a group chooses its own few members, before they have their sets, so a large group doesn't meet in one task
    parts = groups.withColumn("part", F.pmod(F.xxhash64("first"), F.lit(SPREAD)))
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy(F.xxhash64("first")))
    members = materialize(parts.withColumn("chosen", place <= CORE_MEMBERS // SPREAD).join(sets, "first"))
    held = members.where("chosen").select("group", F.explode("shingles").alias("shingle")).groupBy("group", "shingle").count()
    cores = held.groupBy("group").agg(F.max("count").alias("most"), F.collect_list(F.when(F.col("count") > 1, F.struct("count", "shingle"))).alias("held")).select(
        "group", F.expr("filter(held, x -> 2 * x.count > most).shingle AS core"), F.expr("filter(held, x -> 2 * x.count <= most).shingle AS usual"))

    # differences are in one order throughout a group, with those last that many documents share: usual shingles, then those of the core
    lacks, more, step = F.size("lacks"), F.size("more"), 100 + percent
    apart = materialize(members.join(_spread(cores), ["group", "part"]).select(
        "group", "part", "first", F.size("core").alias("core"), F.array_except("core", "shingles").alias("lacks"), F.array_except("shingles", "core").alias("more"), "usual")
        .select("group", "part", "first", (100 * lacks + percent * more).alias("distance"), ((100 - percent) * F.col("core")).alias("limit"),
                # a similar document holds `percent` of the shingles, so some beyond the core if that has fewer
                (F.ceil(percent * (F.col("core") - lacks + more) / 100) - F.col("core") + lacks).alias("beyond"), lacks.alias("lacking"),
                F.concat(*map(F.sort_array, (F.array_except("more", "usual"), F.array_intersect("more", "usual"), "lacks"))).alias("differences")))
    nearest = apart.groupBy("group").agg(F.min(F.struct("distance", "first")).alias("nearest"))
    apart = apart.join(_spread(nearest), ["group", "part"])
    is_far = F.col("distance") + F.col("nearest.distance") > F.col("limit")
    near = apart.where(~is_far).select(F.col("first").alias("a"), F.col("nearest.first").alias("b"))

    # with at least n differences in common, the first of them is not among the last n - 1 of either document
    def opened(rows: DataFrame, least: Column) -> DataFrame:
        spare = F.greatest(least - 1, F.when(F.col("beyond") > 0, F.col("lacking") + F.col("beyond") - 1).otherwise(0)).cast("int")
        return rows.withColumn("spare", spare).where("size(differences) > spare").select(
            "group", "first", "distance", "limit", "spare", F.explode(F.expr("slice(differences, 1, size(differences) - spare)")).alias("difference"))

    far = opened(apart.where(is_far), F.ceil((F.col("distance") + F.col("nearest.distance") - F.col("limit")) / step))
    far = far.select("group", "difference", *(F.col(c).alias(f"far_{c}") for c in ("first", "distance", "spare")))
    others = opened(apart, F.floor((F.col("distance") - F.col("nearest.distance")) / step) + 1)
    needed = F.ceil((F.col("distance") + F.col("far_distance") - F.col("limit")) / step) - F.greatest("spare", "far_spare")
    both = (others.join(far, ["group", "difference"]).where("first != far_first")
            .groupBy("group", "first", F.col("far_first").alias("far"), needed.alias("needed")).count().where("count >= needed"))
    return near.unionByName(both.select(F.col("first").alias("a"), F.col("far").alias("b"))).where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _spread(rows: DataFrame) -> DataFrame:
    """Rows of groups, once for each part of a group."""
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))


def _hashed_sets(words: int):
    """Hashes of the shingles of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.fromiter(map(xxhash.xxh64_intdigest, shingle_set(text.as_py(), words)), dtype=np.uint64).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["first", "shingles"])
    return run


def _matches(words: int) -> Column:
    """Number of equal places in the first words of two sketches."""
    def equal(word: int) -> Column:
        apart = F.col("sketch")[word].bitwiseXOR(F.col("sketch_b")[word])
        return F.bit_count(F.bitwise_not(apart.bitwiseOR(F.shiftrightunsigned(apart, 1))).bitwiseAND(F.lit(0x5555555555555555)))
    return reduce(add, map(equal, range(words)))


def _may_be_similar(percent: int, miss: float) -> Column:
    """Whether the set sizes allow for enough overlap and no batch of places rules it out."""
    sizes = 100 * F.least("n_shingles", "n_shingles_b") >= percent * F.greatest("n_shingles", "n_shingles_b")
    batches = (_matches(words) >= least_matches(words * BATCH, percent, miss) for words in range(1, SKETCH_WORDS + 1))
    return reduce(and_, batches, sizes)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full shingle sets overlap enough.

    Documents are dealt into blocks, and a pair belongs to the two blocks of its
    ends.  A text is sent once for each block that holds partners of it, not once
    for each partner, so a large group of near copies stays small on disk.
    """
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().count()
    blocks = max(LEAST_BLOCKS, needed // BLOCK)
    one, other = (F.pmod(F.xxhash64(end), F.lit(blocks)) for end in ("a", "b"))
    dealt = pairs.withColumn("blocks", F.greatest(one, other) * blocks + F.least(one, other))
    ends = dealt.select("blocks", F.explode(F.array("a", "b")).alias("id")).distinct()
    sent = texts.join(ends, "id").select("blocks", F.col("id").alias("a"), F.lit(None).cast("long").alias("b"), "text")
    # a fixed number of partitions: their work lies in the pairs, which are few bytes
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (sent.unionByName(dealt.select("blocks", "a", "b", F.lit(None).cast("binary").alias("text")))
            .repartition(tasks, "blocks").sortWithinPartitions("blocks", F.col("b").asc_nulls_first())
            .mapInArrow(_confirm(words, percent), "a long, b long"))


def _confirm(words: int, percent: int):
    """Compare the pairs of each two blocks, whose texts come first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, known = None, {}
        for batch in batches:
            kept = []
            for row, (blocks, a, b) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:3]))):
                if blocks != now:
                    now, known = blocks, {}
                if b is None:
                    known[a] = shingle_set(batch.column(3)[row].as_py(), words)
                    continue
                both = len(known[a] & known[b])
                if 100 * both >= percent * (len(known[a]) + len(known[b]) - both):
                    kept.append(row)
            yield batch.take(pa.array(kept, pa.int64())).select(["a", "b"])
    return run
