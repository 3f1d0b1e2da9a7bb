"""A bit table of keys, to leave out most rows before a shuffle.

The table has a fixed number of bits, whatever the number of keys: a key that was put
in is always found, another one sometimes. An exact join follows wherever it is used.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25


def key_filter(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bit table (2 ** ``bits`` bits) of a column of 64-bit hashes; Spark combines its words."""
    slot = F.shiftrightunsigned(column, 64 - bits)
    words = keys.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int))")).alias("mask"))
    found = words.toArrow()
    table = np.zeros(1 << (bits - 6), dtype=np.int64)
    table[found["word"].to_numpy()] = found["mask"].to_numpy()
    return table.view(np.uint64)


def possible(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit key, whether it may be in the table."""
    slot = keys >> np.uint64(64 - (len(table).bit_length() + 5))
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
