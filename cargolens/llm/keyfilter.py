"""A bitmap that tells most absent keys apart, to spare them a shuffle before an exact join."""

import numpy as np
from pyspark.sql import DataFrame, functions as F

BITS = 1 << 27


def bitmap_of(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap of BITS bits (16 MB, whatever the number of keys) in which every key has its bit set."""
    slot = F.pmod(column, F.lit(BITS))
    words = (keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toArrow())
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely absent."""
    slot = keys.astype(np.int64) % BITS
    return (bitmap[slot >> 6] >> (slot & 63) & 1).astype(bool)
