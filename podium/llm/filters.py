"""A filter of fixed size that tells, without a shuffle, which hashes may be in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With very many keys more hashes pass that aren't in the table; none is ever held back.
FILTER_BITS = 1 << 26
_BYTES = 4096  # of each of Spark's bitmaps


def filter_of(keys: DataFrame) -> np.ndarray:
    """The filter of the hashes in the column ``key``."""
    bit = F.col("key").bitwiseAND(FILTER_BITS - 1) + 1  # Spark's bitmaps count from 1
    maps = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.toLocalIterator():
        begin = (row.bucket - 1) * _BYTES
        out[begin:begin + _BYTES] = np.frombuffer(row.map, np.uint8)
    return out


def may_hold(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` may be among the filter's keys."""
    bits = hashes & (FILTER_BITS - 1)
    return (filter_[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1
