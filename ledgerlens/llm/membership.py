"""Fixed-size membership filters for keys that are too many to broadcast.

A filter is a bitmap over hash slots.  It has the same size whatever the
number of keys: a key that is present is always found, an absent one may be,
so callers still compare with the real keys.  A filter that fills up prunes
less, and changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _word_and_bit(key: Column, bits: int) -> tuple[Column, Column]:
    slot = F.pmod(key, F.lit(bits))
    return F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")


def _words(keys: DataFrame, key: Column, bits: int) -> DataFrame:
    word, bit = _word_and_bit(key, bits)
    return (keys.select(word.alias("word"), bit.alias("bit")).groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")))


def hashed_filter(keys: DataFrame, column: str, bits: int = 1 << 26) -> np.ndarray:
    """Filter of a column of 64-bit hashes for use in workers, 8 MB by default."""
    words = _words(keys, F.col(column), bits).toArrow()
    filled = np.zeros(bits // 64, dtype=np.int64)
    filled[words.column("word").to_numpy()] = words.column("mask").to_numpy()
    return filled


def may_contain(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit ``keys`` may be in the filter."""
    slot = keys % (len(filled) * 64)
    return (filled[slot >> 6] >> (slot & 63)) & 1 == 1


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame, key: str, bits: int = 1 << 24) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` is surely not among ``keys``, and the rest.

    Joins that touch few rows of a wide table need to shuffle only the rest.
    The filter is a table of at most ``bits / 64`` rows, which is broadcast.
    """
    word, bit = _word_and_bit(F.xxhash64(F.col(column)), bits)
    masks = F.broadcast(_words(keys, F.xxhash64(key), bits).withColumnsRenamed({"word": "_word", "mask": "_mask"}))
    found = F.coalesce(F.getbit(F.col("_mask"), bit), F.lit(0)) == 1
    marked = rows.join(masks, word == F.col("_word"), "left")
    return marked.where(~found).select(rows.columns), marked.where(found).select(rows.columns)
