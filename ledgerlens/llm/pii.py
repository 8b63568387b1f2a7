"""Personal data in texts: fixed forms, and identifiers known by their context.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
forms are found by their shape.  They are also the seeds of a bootstrap
(Riloff and Jones, 1999): the words before them become patterns, a pattern is
trusted as far as it stands before known identifiers of one kind, and what
trusted patterns introduce counts as known in the next round.  That finds
identifiers in unusual forms, such as "write to jo (at) mail dot example" or a
phone number without country code.  Patterns and identifiers form a graph that
Spark scores by joins and aggregations; texts are read once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Forms that only a trusted context turns into an identifier.
SPELLED = re.compile(r"(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]{1,63}(?:(?: ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]{2,63})+")
GROUPED = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?![\w-])")

ROUNDS = 3
SMOOTHING = 2.0
TRUSTED = 0.6


def _local_start(text: str, at: int, low: int) -> int:
    """Start of the run of address characters that ends before ``at``, not before ``low``."""
    start = at
    while start > low:
        step = max(low, start - 64)
        start = step + len(text[step:start].rstrip(LOCAL))
        if start > step:
            break
    return start


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the usual forms, leftmost and without overlap within a kind."""
    spans, last = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = _local_start(text, m.start(), last)
            if start < m.start():
                last = m.end()
                spans.append((EMAIL, start, last))
    for m in ADDRESS.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m.group().split("."))):
            spans.append((IP, *m.span()))
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m.group())) <= 19 and _luhn(digits):
            spans.append((CARD, *m.span()))
    for m in DIALLED.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            spans.append((PHONE, *m.span()))
    return spans


def other_forms(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of possible identifiers; numbers have the kind -1, as any may fit."""
    found = []
    if "dot" in text:
        for m in SPELLED.finditer(text):
            start = _local_start(text, m.start(), 0)
            if start < m.start():
                found.append((EMAIL, start, m.end()))
    return found + [(-1, *m.span()) for m in GROUPED.finditer(text)]


def _context(text: str, start: int) -> str:
    """The two words before a place, digits folded; '' at the start of a text."""
    return re.sub(r"[0-9]+", "0", " ".join(text[max(0, start - 60):start].lower().split()[-2:]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key = xxhash.xxh3_64_intdigest
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    for batch in batches:
        rows = []
        for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = value.as_py() or ""
            base = base_spans(text)
            taken = sorted((start, end) for _, start, end in base)
            free = [x for x in other_forms(text) if not any(s < x[2] and x[1] < e for s, e in taken)]
            near = [{"kind": k, "start": s, "end": e, "known": known, "pattern": signed(key(_context(text, s))),
                     "value": signed(key("".join(text[s:e].lower().split())))}
                    for known, group in ((True, base), (False, free)) for k, s, e in group]
            rows.append({"doc_id": doc, "text_key": signed(key(text)), "near": near})
        yield pa.RecordBatch.from_pylist(rows, schema=SCANNED)


SCANNED = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("near", pa.list_(pa.struct(
    [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("pattern", pa.int64()),
     ("value", pa.int64())])))])
SCANNED_DDL = ("doc_id long, text_key long, near array<struct<kind:int,start:int,end:int,known:boolean,"
               "pattern:long,value:long>>")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """One row per input row, with the spans of personal data in its text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the usual forms;
    ``base_sha256`` is the SHA-256 of their spans, written as kind:start:end,
    sorted and joined by commas.  ``spans`` lists all spans that way and
    ``n_by_context`` counts those that only their context gave away.  Places
    are code points, the end exclusive.  A NULL text counts as empty.
    """
    scanned = materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                          .mapInArrow(_scan, SCANNED_DDL))
    found = scanned.select("doc_id", "text_key", F.inline("near"))
    edges = materialize(found.groupBy("pattern", "value", "kind", "known").agg(F.count("*").alias("n")).drop("n"))
    accepted = _bootstrap(edges, rounds)
    extra = (found.where("NOT known").drop("kind").join(accepted, "value").select(
        "doc_id", "text_key", F.struct("kind", "start", "end").alias("span"))
        .groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("extra")))
    base = F.transform(F.filter("near", lambda x: x.known), lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end")))
    rows = scanned.select("doc_id", "text_key", base.alias("base")).join(
        extra.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    extra = F.coalesce("extra", F.array().cast("array<struct<kind:int,start:int,end:int>>"))
    counts = [F.expr(f"CAST(size(filter(base, x -> x.kind = {k})) AS long)").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                       _written(F.concat("base", extra)).alias("spans"), F.size(extra).cast("long").alias("n_by_context"))


def _written(spans):
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.element_at(names, x.kind + 1), x.start.cast("string"), x.end.cast("string"))), ",")


def _bootstrap(edges: DataFrame, rounds: int) -> DataFrame:
    """``(value, kind)`` of the identifiers that trusted patterns introduce.

    A pattern's trust in a kind is the score of the distinct values it
    introduces as that kind, over their number plus a constant: patterns seen
    with few values are not trusted.  A value takes the trust of its best one.
    """
    seeds = edges.where("known").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    unknown = edges.where("NOT known").select("pattern", "value", F.col("kind").alias("shape")).distinct()
    # a value of unusual form that is a seed elsewhere stays one; each value counts once for a pattern
    values = edges.select("pattern", "value").distinct()
    sizes = values.groupBy("pattern").agg(F.count("*").alias("size"))
    scores = seeds
    for _ in range(rounds):
        trust = (values.join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("score"))
                 .join(sizes, "pattern").select("pattern", "kind", (F.col("score") / (F.col("size") + SMOOTHING)).alias("trust"))
                 .where(F.col("trust") >= TRUSTED))
        fits = (F.col("shape") == F.col("kind")) | ((F.col("shape") == -1) & (F.col("kind") != EMAIL))
        found = (unknown.join(trust, "pattern").where(fits).groupBy("value")
                 .agg(F.max(F.struct("trust", "kind")).alias("best")).select("value", "best.kind", F.col("best.trust").alias("score")))
        found = materialize(found.join(seeds.select("value").distinct(), "value", "left_anti"))
        scores = seeds.unionByName(found)
    return found.select("value", "kind")
