"""Benchmark passages: edited copies are found and their edits counted exactly."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from ledgerlens.llm.decontamination import FOLDED, build_index, closest_passage, drop_contaminated, find_passages, passages


def text(rng, n, vocabulary=4000):
    return [f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(n)]


def brute(item, words):
    """Edit distance between the item and the nearest part of the words."""
    row = [0] * (len(words) + 1)
    for i, x in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(words, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_closest_passage_is_exact():
    rng = random.Random(4)
    for _ in range(200):
        item, words = [rng.randrange(5) for _ in range(rng.randrange(1, 9))], [rng.randrange(5) for _ in range(rng.randrange(15))]
        edits, start, end = closest_passage(np.array(item), np.array(words, dtype=np.int64))
        assert edits == brute(item, words)
        assert len(item) + len(words[start:end]) >= edits >= abs(len(item) - (end - start))


def test_edited_passages_are_found(spark):
    rng = random.Random(8)
    items = [text(rng, rng.randrange(12, 60)) for _ in range(60)]
    docs, planted = [], {}
    for i in range(400):
        words = text(rng, 300)
        if i % 2:
            item = rng.randrange(60)
            copy = list(items[item])
            for _ in range(rng.randrange(1 + len(copy) // 5)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = ["edit"] * rng.randrange(2)
            words[100:100] = copy
            planted[i] = item
        docs.append((i, " ".join(words).capitalize().replace(" ", ", ", 3)))
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    rows = found.collect()
    pairs = {(r.doc_id, r.item_id) for r in rows}
    assert len(pairs & set(planted.items())) >= 0.95 * len(planted)
    for r in rows:
        words = docs[r.doc_id][1].lower().replace(",", "").split()
        assert r.edits == brute(items[r.item_id], words) <= 0.2 * len(items[r.item_id])


def test_recall_on_benchmark_items_for_every_number_of_edits():
    rng = random.Random(6)
    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "benchmark.parquet")).to_pydict()
    items = [(i, text.encode()) for i, text in zip(table["item_id"], table["text"]) if text]
    words = {i: text.translate(FOLDED).split() for i, text in items}
    vocabulary = sorted({w for ws in words.values() for w in ws}) + [b"foreign"] * 2000
    texts, planted = [], []
    for item, original in words.items():
        for edits in range(int(0.2 * len(original)) + 1):
            copy = list(original)
            for _ in range(edits):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = [rng.choice(vocabulary)] * rng.randrange(2)
            texts.append(b" ".join(rng.choices(vocabulary, k=40) + copy + rng.choices(vocabulary, k=40)))
            planted.append((item, brute(original, texts[-1].split())))
    index = build_index(items)
    found = {(text, index.names[item]): edits for text, item, edits, *_ in passages(index, texts)}
    hits = defaultdict(list)
    for text, (item, edits) in enumerate(planted):
        hits[edits].append(found.get((text, item)) == edits)
    assert len(hits) > 10 and all(np.mean(h) >= 0.9 for h in hits.values()), {e: np.mean(h) for e, h in hits.items()}


def test_short_items_and_short_texts():
    long_item = b" ".join(b"w%d" % i for i in range(30))
    index = build_index([(1, b"Alpha"), (2, b"alpha beta"), (3, b"beta alpha beta gamma"), (4, long_item), (5, b"ALPHA beta!")])
    texts = [b"alpha", b"beta", b"beta alpha, beta gamma alpha beta", b" ".join(long_item.split()[:15]), b"", b"x alpha"]
    found = {(text, index.names[item], edits, start, end) for text, item, edits, start, end in passages(index, texts)}
    assert found == {(0, 1, 0, 0, 1), (2, 1, 0, 1, 2), (2, 2, 0, 1, 3), (2, 5, 0, 1, 3), (2, 3, 0, 0, 4), (5, 1, 0, 1, 2)}
    assert list(passages(build_index([(4, long_item)]), texts[3:4])) == []


def test_odd_rows_and_blocks(spark):
    passage = "the quick brown fox jumps over the lazy dog near the old river bank"
    docs = spark.createDataFrame([(1, f"so {passage} it is", 0), (1, f"so {passage} it is", 0), (2, None, 0), (3, "", 0), (None, passage, 0),
                                  (4, "nothing here", 0)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, passage), (7, passage), (8, None), (None, passage), (9, "two words"), (10, "")],
                                  "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, items).collect()] == [(1, 7, 0, 1, 15)]
    assert [tuple(r) for r in find_passages(docs, items, block_words=5).collect()] == [(1, 7, 0, 1, 15)]
    assert sorted(r.doc_id or 0 for r in drop_contaminated(docs, items).collect()) == [0, 2, 3, 4]
    assert find_passages(docs, items.limit(0)).count() == 0 and find_passages(docs.limit(0), items).count() == 0
    assert build_index([]).bands == []
