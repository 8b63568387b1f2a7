"""Token counts that follow edits without encoding texts anew.

Byte-pair encoding never merges across pre-tokens, so a text's count is the sum
over its pre-tokens.  Each document keeps a segment tree over blocks of them,
with characters and tokens summed in every node.  An edit finds its blocks by
descending the character sums, splits the text again from the block before it,
and stops at the first old boundary where the new pre-tokens fall in step with
the old ones: from there on the split cannot differ.  Only the words in between
are encoded, and the sums above the touched blocks are updated.  Blocks that grow
beyond twice their size are split, so later edits there stay cheap.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-token pattern that belongs to the rank files of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a pre-token's end that can still have decided it.
LOOKAHEAD = 2
BLOCK = 32


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_counter(ranks: bytes) -> Callable[[str], int]:
    """Number of tokens of a pre-token, remembered for repeated ones."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encode = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary

    class Counts(dict):
        def __missing__(self, word: str) -> int:
            if len(self) > 400_000:
                self.clear()
            self[word] = count = len(encode(word))
            return count

    return Counts().__getitem__


class SegmentTree:
    """Sums of characters and tokens over blocks."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        fill = [0] * (self.size - len(chars))
        self.blocks = len(chars)
        self.sums = [[0] * self.size + list(x) + fill for x in (chars, tokens)]
        for node in range(self.size - 1, 0, -1):
            for sums in self.sums:
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    def totals(self) -> tuple[int, int]:
        return self.sums[0][1], self.sums[1][1]

    def leaves(self, what: int) -> list[int]:
        return self.sums[what][self.size:self.size + self.blocks]

    def find(self, place: int) -> tuple[int, int]:
        """``(block, start)`` of the block that holds a character, or of the last one."""
        chars, node, start = self.sums[0], 1, 0
        if place >= chars[1]:
            return self.blocks - 1, chars[1] - chars[self.size + self.blocks - 1]
        while node < self.size:
            node *= 2
            if place >= start + chars[node]:
                start += chars[node]
                node += 1
        return node - self.size, start

    def split(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Put new blocks in the place of those from ``first`` to ``last``."""
        leaves = self.leaves(0), self.leaves(1)
        for old, new in zip(leaves, (chars, tokens)):
            old[first:last + 1] = new
        self.__init__(*leaves)

    def put(self, block: int, chars: int, tokens: int) -> None:
        node, change = block + self.size, (chars, tokens)
        change = [new - sums[node] for new, sums in zip(change, self.sums)]
        while node:
            for sums, by in zip(self.sums, change):
                sums[node] += by
            node //= 2


SPLIT = regex.compile(PATTERN)


def _blocks(words: list[str], count: Callable[[str], int]) -> tuple[list[int], list[int]]:
    """Characters and tokens of each block of the words."""
    blocks = [words[i:i + BLOCK] for i in range(0, len(words), BLOCK)] or [[]]
    return [sum(map(len, b)) for b in blocks], [sum(map(count, b)) for b in blocks]


def build(text: str, count: Callable[[str], int]) -> SegmentTree:
    return SegmentTree(*_blocks(SPLIT.findall(text), count))


def edit(text: str, tree: SegmentTree, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
    """Replace ``text[start:end]`` and update the tree; returns the text and the characters encoded.

    Places beyond the text are taken as its end.
    """
    start = min(max(0, start), len(text))
    end = min(max(start, end), len(text))
    changed, shift = text[:start] + new + text[end:], len(new) - (end - start)
    first, low = tree.find(max(0, start - LOOKAHEAD))
    last, at = tree.find(end)
    high = at + tree.sums[0][tree.size + last]
    words, place = [], low
    for found in SPLIT.finditer(changed, low):
        words.append(found.group())
        place = found.end()
        while high + shift < place and last + 1 < tree.blocks:
            last += 1
            high += tree.sums[0][tree.size + last]
        if place == high + shift and high >= end:
            break
    slots = last - first + 1
    if len(words) > 2 * BLOCK * slots:
        tree.split(first, last, *_blocks(words, count))
        return changed, place - low
    for i in range(slots):
        part = words[i * len(words) // slots:(i + 1) * len(words) // slots]
        tree.put(first + i, sum(map(len, part)), sum(map(count, part)))
    return changed, place - low


def with_trees(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Add ``block_chars`` and ``block_tokens``, the leaves of each text's tree (NULL text: empty)."""
    ranks = open(vocabulary, "rb").read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks)
        for batch in batches:
            trees = [build(t.as_py() or "", count) for t in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([t.leaves(i) for t in trees], pa.list_(pa.int32())) for i in (0, 1))],
                names=[*batch.schema.names, "block_chars", "block_tokens"])

    docs = docs.drop("block_chars", "block_tokens")
    return docs.mapInArrow(run, docs.select("*", F.array().cast("array<int>").alias("block_chars"),
                                            F.array().cast("array<int>").alias("block_tokens")).schema)


def recount(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """``(doc_id, tokens_before, tokens_after, chars_after, chars_encoded, block_chars, block_tokens)``.

    ``docs`` has the leaves from :func:`with_trees` and in ``edits_col`` an
    array of ``(start, end, text)``, applied in order, each to the text that
    the ones before it left.  NULL edits and NULL arrays change nothing.
    """
    ranks = open(vocabulary, "rb").read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks)
        for batch in batches:
            rows = []
            for doc, text, chars, tokens, edits in zip(*(c.to_pylist() for c in batch.columns)):
                text, tree, encoded = text or "", SegmentTree(chars, tokens), 0
                before = tree.totals()[1]
                for change in filter(None, edits or []):
                    text, more = edit(text, tree, change["start"] or 0, change["end"] or 0, change["text"] or "", count)
                    encoded += more
                length, after = tree.totals()
                rows.append({"doc_id": doc, "tokens_before": before, "tokens_after": after, "chars_after": length,
                             "chars_encoded": encoded, "block_chars": tree.leaves(0), "block_tokens": tree.leaves(1)})
            yield pa.RecordBatch.from_pylist(rows, schema=COUNTED)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col, "block_chars", "block_tokens", edits_col).mapInArrow(
        run, "doc_id long, tokens_before long, tokens_after long, chars_after long, chars_encoded long, "
             "block_chars array<int>, block_tokens array<int>")


COUNTED = pa.schema([*((name, pa.int64()) for name in ("doc_id", "tokens_before", "tokens_after", "chars_after", "chars_encoded")),
                     ("block_chars", pa.list_(pa.int32())), ("block_tokens", pa.list_(pa.int32()))])
