"""A fixed-size filter that tells most rows of a large table that no key matches them.

Looking up a few ids among long texts should not move all texts. The wanted ids set
bits in a bitmap (a Bloom filter), which every task gets; a row whose bits are not all
set is surely not wanted. Other rows may still be false hits, which cost some work and
change no result. The bitmap's size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter (8 MB) and bits set for each id.
FILTER_BITS, HASHES = 1 << 26, 3


def bit_positions(id_col: str) -> Column:
    """The filter's bits for an id, from 1."""
    return F.array(*[F.pmod(F.xxhash64(id_col, F.lit(i)), F.lit(FILTER_BITS)) + 1 for i in range(HASHES)])


def build_filter(ids: DataFrame, id_col: str) -> np.ndarray:
    """The bitmap of all ids: at most ``FILTER_BITS`` bits reach the driver."""
    bit = F.col("bit")
    parts = ids.select(F.explode(bit_positions(id_col)).alias("bit")).groupBy(
        F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in parts.toLocalIterator():
        found[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def maybe_wanted(bitmap: np.ndarray, positions: pd.Series) -> np.ndarray:
    """Which rows of ``bit_positions`` can belong to a wanted id."""
    if not len(positions):
        return np.zeros(0, bool)
    at = np.stack(positions.to_numpy()) - 1
    return ((bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)
