"""Benchmark passages in documents, found within an edit distance.

A passage counts as found when at most ``max_edits`` of the item's words are
inserted, deleted or replaced in it.  Edit distance cannot be hashed, Hamming
distance can, so windows and items go through the CGK embedding (Chakraborty,
Goldenberg and Koucky, "Streaming algorithms for embedding and computing edit
distance", 2016): a walk copies the current word and moves on or stays as a
random function of the step and the word decides.  Two texts that differ by few
edits meet again after each one, and their embeddings agree nearly everywhere.

Each repetition draws another walk and samples a few steps of it as a hash.
Repetitions are added until edited copies of the items themselves are found
with the target recall, whatever the number of edits.  Hits are verified by the
exact edit distance.  Items of a few words have no room for edits; equal words
are looked up at once.

Windows have the size of the items, in bands of lengths 15 % apart.  A window
is embedded only if enough of its words occur in the band's items, counted once
for all words and once for those that few items share: every edit costs a
passage one word at most, so a window that lacks more cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII capitals in lower case, other ASCII signs than letters and digits blank
FOLDED = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
MAX_EDITS = 0.2
MIN_WORDS = 5
SAMPLED_STEPS = 3
WALKS = 8
TRIALS = 100  # edited copies for each number of edits, at least
COMMON = 0.02  # share of the items from which a word counts as common
BLOCK_WORDS = 2_000_000
CHUNK_WORDS = 1 << 21


@dataclass(frozen=True)
class Walks:
    """Some repetitions: random walks that are sampled at the same steps."""

    factors: np.ndarray  # odd, by step and walk
    steps: np.ndarray
    mixers: np.ndarray

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> Walks:
        # all 64 bits are random: a word moves on if the product's first bit is set
        odd = lambda *size: rng.integers(1 << 64, size=size, dtype=np.uint64) | np.uint64(1)
        return cls(odd(2 * width, WALKS), np.sort(rng.choice(2 * width, SAMPLED_STEPS, replace=False)), odd(SAMPLED_STEPS))

    def hashes(self, words: np.ndarray, wanted: list[np.ndarray] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Embed the rows of a matrix of word numbers along every walk.

        Returns the row numbers and the hashes after each sampled step.
        ``wanted`` are the sorted hashes of the items after each sampled step;
        a row leaves a walk as soon as its own is not among them.
        """
        count, width = words.shape
        walk, row = np.repeat(np.arange(WALKS), count), np.tile(np.arange(count), WALKS)
        padded = np.zeros((count, width + 1), dtype=np.uint64)
        padded[:, :-1] = words + 1
        flat, at, end = padded.ravel(), row * (width + 1), row * (width + 1) + width
        out, after = walk.astype(np.uint64), []
        for step in range(self.steps[-1] + 1):
            now = flat[at]
            if step == self.steps[len(after)]:
                out = (out ^ (out >> np.uint64(29))) * self.mixers[len(after)] + now
                if wanted is not None:
                    near = wanted[len(after)]
                    passed = near[np.minimum(np.searchsorted(near, out), len(near) - 1)] == out
                    walk, row, out, at, end, now = (x[passed] for x in (walk, row, out, at, end, now))
                after.append(out)
            at = np.minimum(at + ((now * self.factors[step][walk]) >> np.uint64(63)).astype(np.int64), end)
        return row, after


@dataclass(frozen=True)
class Band:
    """Items of nearly the same length and the hashes of their first ``width`` words."""

    width: int
    needed: list[tuple[np.ndarray, int]]  # word numbers that count (as flags), and how many a window needs
    walks: list[Walks]
    hashes: list[list[np.ndarray]]  # sorted, for each of the walks and sampled steps
    items: list[np.ndarray]  # in the order of the last hashes


@dataclass(frozen=True)
class ItemIndex:
    numbers: dict[bytes, int]
    names: list[int]
    words: list[np.ndarray]
    bands: list[Band]
    short: list[tuple[int, dict[int, list[int]]]]  # items of each number of words, by hash


def build_index(items: list[tuple[int, bytes]], max_edits: float = MAX_EDITS, min_words: int = MIN_WORDS,
                recall: float = 0.95, seed: int = 5) -> ItemIndex:
    """Index items; those with fewer than ``min_words`` words are found only without edits."""
    if not 0 <= max_edits <= 0.5:
        raise ValueError("more than half of the words can't be edits")
    numbers: dict[bytes, int] = {}
    names, words = [], []
    for name, text in items:
        found = text.translate(FOLDED).split()
        if found:
            names.append(name)
            words.append(np.array([numbers.setdefault(w, len(numbers) + 1) for w in found], dtype=np.int64))
    short = {}
    for i, w in enumerate(words):
        if len(w) < min_words:
            short.setdefault(len(w), {}).setdefault(int(_run_hashes(w, len(w))[0]), []).append(i)
    widths, width = [], min_words
    while words and width <= max(map(len, words)):
        widths.append(width)
        width = max(width + 1, int(width * 1.15))
    held = np.bincount(np.concatenate([np.zeros(1, np.int64), *map(np.unique, words)]), minlength=len(numbers) + 1)
    common = held > max(1, COMMON * len(words))
    rng, bands = np.random.default_rng(seed), []
    for low, high in zip(widths, [*widths[1:], 1 << 60]):
        members = np.array([i for i, w in enumerate(words) if low <= len(w) < high], dtype=np.int64)
        if len(members):
            bands.append(_band(low, members, words, common, max_edits, recall, rng))
    return ItemIndex(numbers, names, words, bands, sorted(short.items()))


def _band(width: int, members: np.ndarray, words: list[np.ndarray], common: np.ndarray, max_edits: float, recall: float,
          rng: np.random.Generator) -> Band:
    heads = np.stack([words[i][:width] for i in members])
    edits = int(max_edits * max(len(words[i]) for i in members))
    needed = []
    for counted in (np.ones(len(common), dtype=bool), ~common):
        flags = np.zeros(len(common), dtype=bool)
        flags[np.concatenate([words[i] for i in members])] = True
        flags &= counted
        flags[0] = False
        needed.append((flags, int(flags[heads].sum(axis=1).min()) - edits))
    # edited copies of the items, the same number for each number of edits
    trials = np.resize(np.arange(len(members)), (edits + 1, max(TRIALS, len(members))))
    edited = np.stack([_edited(words[members[i]], min(count, int(max_edits * len(words[members[i]]))), width, rng)
                       for count, row in enumerate(trials) for i in row])
    walks, hashes, order, found = [], [], [], np.zeros(trials.shape, dtype=bool)
    while not walks or found.mean(axis=1).min() < recall:
        walks.append(Walks.draw(width, rng))
        _, own = walks[-1].hashes(heads)
        copies = walks[-1].hashes(edited)[1][-1].reshape(WALKS, *trials.shape)
        found |= (copies == own[-1].reshape(WALKS, -1)[:, trials]).any(axis=0)
        ranks = np.argsort(own[-1], kind="stable")
        hashes.append([np.sort(x) for x in own])
        order.append(np.tile(members, WALKS)[ranks])
    return Band(width, needed, walks, hashes, order)


def _edited(words: np.ndarray, edits: int, width: int, rng: np.random.Generator) -> np.ndarray:
    """The first ``width`` words after random edits with foreign words (number 0)."""
    out = list(words)
    for _ in range(edits):
        at = int(rng.integers(len(out)))
        out[at:at + int(rng.integers(2))] = [0] * int(rng.integers(2))
    return np.array([*out, *[0] * width][:width], dtype=np.int64)


def closest_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """``(edits, start, end)`` of the part of ``text`` nearest to ``item`` by edit distance."""
    last = _last_row(item, text, anchored=False)
    end = int(np.argmin(last))
    back = _last_row(item[::-1], text[:end][::-1], anchored=True)
    return int(last[end]), end - int(np.argmin(back)), end


def _last_row(item: np.ndarray, text: np.ndarray, anchored: bool) -> np.ndarray:
    """Edits between ``item`` and each part of ``text`` by its end; anchored parts start at 0."""
    columns = np.arange(len(text) + 1)
    row = columns.copy() if anchored else np.zeros(len(text) + 1, dtype=np.int64)
    for count, word in enumerate(item, 1):
        free = np.concatenate([[count], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        row = np.minimum.accumulate(free - columns) + columns
    return row


def passages(index: ItemIndex, texts: list[bytes], max_edits: float = MAX_EDITS) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text number, item number, edits, start word, end word)``, the nearest passage of each pair."""
    words = [np.array(list(map(index.numbers.get, t.translate(FOLDED).split(), repeat(0))), dtype=np.int64) for t in texts]
    ends = np.cumsum([0, *map(len, words)])
    stream = np.concatenate([*words, np.zeros(max([MIN_WORDS, *(1 + b.width for b in index.bands), *(n for n, _ in index.short)]), np.int64)])
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    known = np.nonzero(stream)[0]
    _find_short(index, stream, ends, best)
    for band in index.bands:
        starts = _dense_starts(band, stream, known)
        for at in range(0, len(starts), 1 << 15):
            _search(index, band, stream, ends, starts[at:at + (1 << 15)], max_edits, best)
    for (text, item), (edits, start, end) in sorted(best.items()):
        yield text, item, edits, start, end


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    hashes = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i].astype(np.uint64)
    return hashes


def _find_short(index: ItemIndex, stream: np.ndarray, ends: np.ndarray, best: dict) -> None:
    """The first place in each text where a short item's words stand in a row."""
    for size, items in index.short:
        hashes = _run_hashes(stream[:max(size, ends[-1])], size)
        starts = np.nonzero(np.isin(hashes, np.array(list(items), dtype=np.uint64)))[0]
        texts = np.searchsorted(ends, starts, "right") - 1
        inside = starts + size <= ends[np.minimum(texts + 1, len(ends) - 1)]
        starts, texts = starts[inside], texts[inside]
        _, first = np.unique(np.column_stack([texts.astype(np.uint64), hashes[starts]]), axis=0, return_index=True)
        for at in first:
            start, text = int(starts[at]), int(texts[at])
            for item in items[int(hashes[start])]:
                if np.array_equal(stream[start:start + size], index.words[item]):
                    best[text, item] = 0, start - int(ends[text]), start + size - int(ends[text])


def _dense_starts(band: Band, stream: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold as many of the items' words as they need.

    Such a window spans that many counted words in a row, so only the few
    places where they lie close together are looked at.
    """
    flags, least = max(band.needed, key=lambda x: x[1] / max(1, np.count_nonzero(x[0])) if x[1] > 0 else -1)
    places = known[flags[stream[known]]]
    if len(places) < least:
        return places[:0]
    first, last = (places[:len(places) - least + 1], places[least - 1:]) if least > 0 else (known, known)
    close = last - first < band.width
    low, high = np.maximum(0, last[close] - band.width + 1), first[close]
    sizes = high - low + 1
    starts = np.unique(np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()))
    for flags, least in band.needed:
        starts = starts[flags[stream[starts[:, None] + np.arange(band.width)]].sum(axis=1) >= least] if least > 0 else starts
    return starts


def _search(index: ItemIndex, band: Band, stream: np.ndarray, ends: np.ndarray, starts: np.ndarray, max_edits: float,
            best: dict) -> None:
    windows = stream[starts[:, None] + np.arange(band.width)]
    pairs: set[tuple[int, int]] = set()
    for walk, hashes, items in zip(band.walks, band.hashes, band.items):
        rows, own = walk.hashes(windows, hashes)
        low, high = np.searchsorted(hashes[-1], own[-1], "left"), np.searchsorted(hashes[-1], own[-1], "right")
        for i, row in enumerate(rows):
            pairs.update((int(item), int(starts[row])) for item in items[low[i]:high[i]])
    checked: dict[tuple[int, int], int] = {}
    for item, start in sorted(pairs):
        text = int(np.searchsorted(ends, start, "right")) - 1
        key, size = (text, item), len(index.words[item])
        if start < checked.get(key, 0) or best.get(key, (1,))[0] == 0:
            continue
        limit = int(max_edits * size)
        low, high = max(ends[text], start - size), min(ends[text + 1], start + 2 * size + limit)
        checked[key] = start + size // 2
        edits, first, last = closest_passage(index.words[item], stream[low:high])
        if edits <= limit:
            best[key] = min(best.get(key, (1 << 60, 0, 0)), (edits, int(low + first - ends[text]), int(low + last - ends[text])))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", max_edits: float = MAX_EDITS,
                  min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, item_id, edits, start, end)`` of the nearest passage per document and item.

    ``start`` and ``end`` are word positions in the document, the end
    exclusive.  The benchmark is sent to the workers in blocks of about
    ``block_words`` words, each searched in all documents.  Items of fewer than
    ``min_words`` words are found only as they are.  Documents and items without
    id or text match nothing; repeated rows count once.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("binary").alias("text")).where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(size // (5 * block_words))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = build_index([(r["item_id"], r["text"]) for r in part], max_edits, min_words)
        hits = rows.mapInArrow(_finder(index, max_edits), "doc_id long, item_id long, edits int, start int, end int")
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "start", "end")).alias("best")).select(
        "doc_id", "item_id", "best.*")


def _finder(index: ItemIndex, max_edits: float):
    def chunks(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[bytes]]]:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(text.as_py())
            size += len(texts[-1]) // 5
            if size >= CHUNK_WORDS:
                yield ids, texts
                ids, texts, size = [], [], 0
        yield ids, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in chunks(batch):
                rows = [(ids[text], index.names[item], edits, start, end)
                        for text, item, edits, start, end in passages(index, texts, max_edits)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 5, PASSAGE.types)],
                    schema=PASSAGE)
    return run


PASSAGE = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()),
                     ("end", pa.int32())])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS, **options) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, all columns as they were.

    Passages of fewer than ``min_words`` words don't count: any text may hold them.
    """
    hits = find_passages(docs, benchmark, id_col, text_col, min_words=min_words, **options)
    hits = hits.where((F.col("edits") > 0) | (F.col("end") - F.col("start") >= min_words))
    return docs.join(hits.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti")
