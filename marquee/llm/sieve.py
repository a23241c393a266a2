"""A small bitmap of a large set of keys, sent to workers so that they need not shuffle what has no match."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the largest sieve, as a power of two.
SIEVE_BITS = 28


@dataclass
class Sieve:
    """A bitmap that holds all of a set of keys, and few others while the set is small. A full one only costs time."""

    bits: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: DataFrame) -> Sieve:
        power = min(max((16 * keys.count()).bit_length(), 10), SIEVE_BITS)
        slot = F.shiftrightunsigned("key", 64 - power)
        found = keys.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(63).cast("int").alias("bit")).groupBy("at").agg(
            F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
        bits = np.zeros(1 << (power - 6), np.uint64)
        bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(bits, 64 - power)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(self.shift)
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
