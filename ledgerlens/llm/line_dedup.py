"""Line de-duplication by a deletion-neighbourhood join.

A line goes when an equal or almost equal line stands earlier in the corpus,
in order of ``doc_id`` and position.  Two lines are almost equal when one word
inserted, deleted or replaced turns one into the other; that holds for lines
of at least ``min_words`` words, shorter ones must be equal word for word.
White space between words does not count, and blank lines always stay.

The join emits for every line the line itself and all variants with one word
deleted, as hashed keys; lines within one edit share a key (Bocek et al.,
"Fast similarity search in large dictionaries", 2007).  Most lines of a corpus
resemble no other, and need no variants: one edit leaves the first or the last
half of the shorter line untouched, so only lines that share a half with
another line are expanded, and only by the words outside that half.  Their
words are fetched in a second reading of the documents, and every pair that
meets is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.membership import hashed_filter, may_contain, split_by_keys
from ledgerlens.session import materialize

MIN_WORDS = 10


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, lines)``: the 0-based numbers of the lines that repeat earlier ones.

    Documents that lose no line are absent.  NULL texts have no lines; rows
    without a ``doc_id`` are passed over; of rows that repeat a ``doc_id``
    the lines count once.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text")).where("doc_id IS NOT NULL")
    lines = materialize(rows.mapInArrow(_line_keys(min_words),
                                        "doc_id long, line int, a long, b long, halves array<long>"))
    equal = (lines.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").select("a", "b", "first"))
    # a line that repeats an almost equal one goes wherever it stands
    almost = _almost_equal(rows, lines, min_words).select("a", "b", F.lit(None).cast("struct<doc_id:long,line:int>").alias("first"))
    marked = equal.unionByName(almost).groupBy("a", "b").agg(
        F.when(F.bool_and(F.col("first").isNotNull()), F.max("first")).alias("first"))
    return (lines.select("doc_id", "line", "a", "b").join(marked, ["a", "b"])
            .where(~F.struct("doc_id", "line").eqNullSafe(F.col("first")))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``docs`` with ``text_col`` rewritten and two more columns.

    ``lines_before`` and ``lines_dropped`` count non-blank and dropped lines.
    A document that loses every line keeps its row with an empty text; a NULL
    text stays NULL.  Existing columns of those two names are replaced.
    """
    found = materialize(repeated_lines(docs, id_col, text_col, min_words))
    whole, cut = split_by_keys(docs.drop("lines_before", "lines_dropped"), id_col, found, "doc_id")
    found = found.select(F.col("doc_id").alias("_dedup_id"), F.col("lines").alias("_dedup_lines"))
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_dedup_lines", i))
    cut = (cut.join(found, F.col(id_col) == F.col("_dedup_id"), "left")
           .withColumn("lines_before", _line_count(text_col))
           .withColumn("lines_dropped", F.coalesce(F.size("_dedup_lines"), F.lit(0)))
           .withColumn(text_col, F.when(F.col("_dedup_lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
           .drop("_dedup_id", "_dedup_lines"))
    return whole.withColumn("lines_before", _line_count(text_col)).withColumn("lines_dropped", F.lit(0)).unionByName(cut)


def _line_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\s][^\n]*")), F.lit(0))


def _numbered(text: bytes | None) -> Iterator[tuple[int, list[bytes]]]:
    for number, line in enumerate((text or b"").split(b"\n")):
        if words := line.split():
            yield number, words


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def _halves(words: list[bytes], min_words: int) -> list[int]:
    """Hashes of the first and the last ``k`` words, for half the length and half of one word less."""
    n = len(words)
    if n < min_words:
        return []
    return [xxhash.xxh3_64_intdigest(b" ".join(part), 2 * k + side) for k in sorted({n // 2, (n - 1) // 2})
            for side, part in enumerate((words[:k], words[n - k:]))]


def _line_keys(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers, digests, keys, ends = [], [], [], [], [0]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for number, words in _numbered(text.as_py()):
                    ids.append(doc)
                    numbers.append(number)
                    digests.append(_digest(words))
                    keys += _halves(words, min_words)
                    ends.append(len(keys))
            pairs = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            keys = pa.array(np.array(keys, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(pairs[:, 0].copy()),
                 pa.array(pairs[:, 1].copy()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys)],
                names=["doc_id", "line", "a", "b", "halves"])
    return run


def _almost_equal(rows: DataFrame, lines: DataFrame, min_words: int) -> DataFrame:
    """``(a, b)`` of the lines with an almost equal, earlier one.

    Lines that meet at a variant are not paired with each other: the earliest
    one of a variant stands for all, since every later line needs only one
    witness.  A template that thousands of lines share costs one row a line.
    """
    shared = (lines.select("a", F.explode("halves").alias("half")).groupBy("half")
              .agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low != high"))
    alike = materialize(
        rows.mapInArrow(_alike_lines(hashed_filter(shared, "half"), min_words),
                        "doc_id long, line int, a long, b long, low int, high int, whole long, words array<long>")
        .groupBy("a", "b", "low", "high", "whole").agg(F.min(F.struct("doc_id", "line")).alias("place"),
                                                       F.any_value("words").alias("words")))
    keys = materialize(alike.select("place.*", "low", "high", "whole", "words").mapInArrow(
        _variants(hashed_filter(alike, "whole")), "doc_id long, line int, key long, kind byte"))
    place = F.struct("doc_id", "line")
    least = [F.min(F.when(F.col("kind") == kind, place)).alias(name) for kind, name in enumerate(("whole", "cut", "replaced"))]
    met = keys.groupBy("key").agg(*least, F.count("*").alias("n")).where("n > 1").drop("n")
    partner = F.when(F.col("kind") == 0, F.col("cut")).when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("replaced"))
    pairs = keys.join(met, "key").select(place.alias("place"), partner.alias("witness")).where("witness < place").distinct()
    return (pairs.join(alike.select("place", "a", "b", "words"), "place")
            .join(alike.select(F.col("place").alias("witness"), F.col("words").alias("other")), "witness")
            .where(_within_one_edit("words", "other")).select("a", "b").distinct())


def _within_one_edit(a: str, b: str) -> Column:
    """Whether the equal start and the equal end of two arrays cover all but one word."""
    def equal(x: Column, y: Column) -> Column:
        parted = F.array_position(F.zip_with(x, y, lambda u, v: ~u.eqNullSafe(v)), True)
        return F.when(parted == 0, F.size(x)).otherwise(parted - 1)

    longest = F.greatest(F.size(a), F.size(b))
    return ((F.abs(F.size(a) - F.size(b)) <= 1)
            & (equal(F.col(a), F.col(b)) + equal(F.reverse(a), F.reverse(b)) >= longest - 1))


BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def variant_keys(words: np.ndarray) -> np.ndarray:
    """Polynomial hashes of a line: whole, then without each of its words.

    The sums before and after the missing word give each hash in one step,
    so a line costs time in proportion to its length.
    """
    powers = np.cumprod(np.full(len(words), BASE), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    return np.concatenate([sums[-1:], sums[:-1] + (sums[-1] - sums[1:]) * UNBASE])


def _alike_lines(halves: np.ndarray, min_words: int):
    """Lines that share a half with another, and the range of words that may differ."""
    word_hash = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, keys, owner = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for number, words in _numbered(text.as_py()):
                    if found := _halves(words, min_words):
                        owner += [len(lines)] * len(found)
                        keys += found
                        lines.append((doc, number, words))
            hit = may_contain(halves, np.array(keys, dtype=np.uint64).view(np.int64))
            owner = np.array(owner, dtype=np.int64)
            out = []
            for at in np.unique(owner[hit]):
                doc, number, words = lines[at]
                first = int(np.searchsorted(owner, at))
                start, end = hit[first], hit[first + 1]  # of the shortest halves
                if len(words) % 2 == 0:
                    start, end = start | hit[first + 2], end | hit[first + 3]
                n, k = len(words), (len(words) - 1) // 2
                hashes = np.fromiter(map(word_hash, words), dtype=np.uint64, count=n)
                a, b = np.frombuffer(_digest(words), dtype="<i8").tolist()
                out.append((doc, number, a, b, 0 if end else k, n if start else n - k,
                            int(variant_keys(hashes)[:1].view(np.int64)[0]), hashes.view(np.int64)))
            yield _batch(out, ALIKE)
    return run


def _variants(wholes: np.ndarray):
    """Keys of the lines without one word.

    Lines of equal length meet where they lack the same word; the number of
    that word is part of the key.  A longer line meets a shorter one at the
    key of the whole shorter line.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, number, low, high, whole, words in zip(*(c.to_pylist() for c in batch.columns[:5]), batch.column(5)):
                cut = variant_keys(words.values.to_numpy().view(np.uint64))[1 + low:1 + high]
                replaced = (cut ^ (cut >> np.uint64(31))) * BASE + np.arange(low, high, dtype=np.uint64)
                cut = np.unique(cut.view(np.int64))
                parts = [np.array([whole]), cut[may_contain(wholes, cut)], replaced.view(np.int64)]
                keys, kinds = np.concatenate(parts), np.repeat(np.arange(3, dtype=np.int8), [len(x) for x in parts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), doc)), pa.array(np.full(len(keys), number, dtype=np.int32)), pa.array(keys),
                     pa.array(kinds)], names=["doc_id", "line", "key", "kind"])
    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


ALIKE = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("low", pa.int32()),
                   ("high", pa.int32()), ("whole", pa.int64()), ("words", pa.list_(pa.int64()))])
