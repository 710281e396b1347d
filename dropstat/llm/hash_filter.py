"""A bitmap of hashes, of bounded size whatever the data, that tasks use to skip most rows early.

A filter never rejects a hash it was built from. It lets some others pass, so what it lets
through is always settled by an exact join afterwards: more data makes the filter less
selective, not the result less exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the number of bits: 2**26 bits are 8 MB for the driver and for each Python worker.
FILTER_BITS = 26
#: The same for the largest filter that ``filter_bits`` asks for: 32 MB.
MOST_BITS = 28


def filter_bits(n: int) -> int:
    """The size of a filter that lets one in 16 or fewer other hashes pass, given ``n`` hashes, up to ``MOST_BITS``."""
    return max(16, min(MOST_BITS, (16 * n).bit_length()))


class HashFilter:
    def __init__(self, words: np.ndarray, bits: int):
        self._words, self._bits = words, bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.view(np.uint64) >> np.uint64(64 - self._bits)
        return (self._words[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def hash_filter(hashes: DataFrame, column: str, bits: int = FILTER_BITS):
    """A broadcast ``HashFilter`` of the 64-bit hashes in ``column``.

    The slots are merged by an aggregate, so at most ``2**(bits - 5)`` rows reach the driver.
    """
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    rows = (
        hashes.where(F.col(column).isNotNull())
        .groupBy(F.shiftright(slot, 5).cast("int").alias("at"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(slot, F.lit(32)).cast("int"))).alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << (bits - 5), np.uint32)
    words[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return hashes.sparkSession.sparkContext.broadcast(HashFilter(words, bits))
