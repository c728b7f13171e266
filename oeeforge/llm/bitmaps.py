"""Sets of hashes as bitmaps of a fixed size, small enough for every task.

A bitmap never misses a member.  It may take another hash for one, more often
the more members it has, so callers use it to leave out work, never to decide.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a bitmap (8 MB).
BITS = 1 << 26


def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the ``hashes`` (64-bit integers) are in the bitmap."""
    at = hashes.view(np.uint64) % np.uint64(BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def among(bits: np.ndarray) -> Callable[[str], Column]:
    """A function on columns of hashes: which are in the bitmap."""
    shared = SparkSession.active().sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def found(hashes: pd.Series) -> pd.Series:
        return pd.Series(has(shared.value, hashes.to_numpy()))

    return found


def bitmap_of(rows: DataFrame, hash: Column | str) -> np.ndarray:
    """The bitmap of all values of ``hash``, a long column without nulls."""
    # BITS divides 2**64, so signed and unsigned hashes have the same remainder.
    place = F.pmod(F.col(hash) if isinstance(hash, str) else hash, F.lit(BITS)) + 1  # Spark's bitmaps count from 1
    parts = rows.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros(BITS // 8, np.uint8)
    for n, bits in parts.collect():  # at most BITS / 32,768 rows of 4 KB
        out[(n - 1) * len(bits) : n * len(bits)] = np.frombuffer(bits, np.uint8)
    return out
