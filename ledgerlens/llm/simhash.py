"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most ``max_bits`` of them.  Comparing all pairs is out of the
question, so the bits are laid out as a ring of segments.  If the whole ring
differs in at most ``t`` bits over ``m`` segments, some segment starts a
chain whose first ``l`` segments differ in at most ``l * t / m`` bits, for
every length ``l`` (Qin and Xiao, "Pigeonring", 2018).  As long as that budget
is below one bit the segments must be equal, which gives an equality key for
the join; longer chains prune the candidates before the full comparison.

Groups of near copies can hold a large share of a corpus.  Fingerprints that
share a key with more than ``pairwise_limit`` others are not compared pair by
pair: each is sent to the points around it, and all that meet at a point are
linked to one of them.  That finds the same components from a number of rows
in proportion to the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.components import connected_components
from ledgerlens.session import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of a UTF-8 text, as an unsigned 64-bit number.

    ASCII letters are lower-cased and words are parted by ASCII white space.
    A bit is set if it is set in more than half of the shingles' XXH64
    values, repeated shingles counted each time.  A text with fewer words
    than a shingle is one shingle; one without words (or NULL) gives 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    width = min(words, len(parts))
    ones, total = np.zeros(BITS, dtype=np.int64), len(parts) - width + 1
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, 1 << 16):
        block = parts[start:start + (1 << 16) + width - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(width))))
        hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` per row, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.where("doc_id IS NOT NULL").mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, segments: int = 5,
                    pairwise_limit: int = 64) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per input row.

    ``fingerprint`` is 16 lowercase hex digits and ``component_id`` the
    smallest ``doc_id`` reachable over links of at most ``max_bits``
    differing bits.  NULL, empty and blank texts have fingerprint zero and
    are linked like any other; rows without a ``doc_id`` are left out;
    repeated rows are returned as often as they came.
    """
    marks = materialize(fingerprints(docs, id_col, text_col, words))
    firsts = materialize(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(links(firsts, max_bits, segments, pairwise_limit))
    found = (firsts.join(groups, F.col("first") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return marks.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one row of each group of near duplicates: its smallest ``doc_id``.

    All columns stay.  Rows without a ``doc_id`` are left out, and of rows
    that repeat a ``doc_id`` one is kept.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns)


def links(firsts: DataFrame, max_bits: int, segments: int, pairwise_limit: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits``.

    ``firsts`` holds each distinct ``fingerprint`` once with the ``first``
    document that has it; links name those documents.
    """
    bounds = [i * BITS // segments for i in range(segments + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(bounds, bounds[1:])]
    equal = (segments - 1) // max_bits if max_bits else segments
    chains = [[_signed(sum(masks[(i + j) % segments] for j in range(length)))
               for length in range(1, segments + 1)] for i in range(segments)]
    keys = F.array(*(F.struct(F.lit(i).alias("start"), _bits("fingerprint", chains[i][equal - 1]).alias("key"))
                     for i in range(segments)))
    keyed = firsts.select("fingerprint", "first", F.inline(keys))
    sizes = keyed.groupBy("start", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(keyed.join(sizes, ["start", "key"]))

    few = shared.where(F.col("size") <= pairwise_limit).select("start", "key", "fingerprint", "first")
    other = few.select("start", "key", F.col("fingerprint").alias("fingerprint2"), F.col("first").alias("first2"))
    apart = F.col("fingerprint").bitwiseXOR(F.col("fingerprint2"))
    within = F.bit_count(apart) <= max_bits
    for length in range(segments - 1, equal, -1):
        ring = F.element_at(F.array(*(F.lit(c[length - 1]) for c in chains)), F.col("start") + 1)
        within = (F.bit_count(apart.bitwiseAND(ring)) <= length * max_bits // segments) & within
    pairs = (few.join(other, ["start", "key"]).where((F.col("fingerprint") < F.col("fingerprint2")) & within)
             .select(F.col("first").alias("a"), F.col("first2").alias("b")))

    many = shared.where(F.col("size") > pairwise_limit).select("fingerprint", "first").distinct()
    return pairs.unionByName(_meeting_points(many, max_bits))


def _meeting_points(firsts: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints by the points that lie between them.

    Two fingerprints within ``inner + outer`` bits share a point at most
    ``inner`` bits from one and ``outer`` from the other.  Linking all that
    reach a point to one that is within ``inner`` of it therefore links no
    pair beyond the limit and leaves no pair within it unconnected.  A point
    is reached by a fixed number of fingerprints at most.
    """
    inner = max_bits // 2
    flips = [(size, _signed(sum(1 << b for b in bits))) for size in range(max_bits - inner + 1)
             for bits in combinations(range(BITS), size)]
    points = F.array(*(F.struct(F.lit(size).alias("steps"), F.lit(mask).alias("flip")) for size, mask in flips))
    reached = firsts.select("fingerprint", "first", F.inline(points)).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"), "first", "steps")
    hub = F.min(F.when(F.col("steps") <= inner, F.col("first"))).over(Window.partitionBy("point"))
    return (reached.withColumn("hub", hub).where(F.col("hub") != F.col("first"))
            .select(F.col("hub").alias("a"), F.col("first").alias("b")))


def _bits(column: str, mask: int) -> Column:
    return F.col(column).bitwiseAND(F.lit(mask))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value
