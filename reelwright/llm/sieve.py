"""A Bloom filter built with Spark from a column of hashes and probed with NumPy inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each cell is 64 bits, so the filter size ranges from 512 KiB to 32 MiB.
_MIN_CELLS = 2**16
_MAX_CELLS = 2**22

# The low bits of a hash select its cell. The 6-bit field at each of these offsets selects a bit in that cell.
_BIT_OFFSETS = (34, 40, 46, 52, 58)


def _bit_mask(hash_col: Column) -> Column:
    bit_indices = (
        F.shiftright(hash_col, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        for bit_index in bit_indices
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes, with no false negatives and a low false positive rate."""

    cells: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hashes_col: str) -> BloomFilter:
        """Build a filter from the array column `hashes_col`. `rows` is scanned twice, so it should be materialised.

        The filter has at least one cell per hash, up to its maximum size. Beyond that, the false positive rate grows.
        """
        (n_hashes,) = rows.agg(F.coalesce(F.sum(F.size(hashes_col)), F.lit(0))).first()
        cells = np.zeros(
            min(max(2 ** n_hashes.bit_length(), _MIN_CELLS), _MAX_CELLS), np.int64
        )
        exploded = rows.select(F.explode(hashes_col).alias("hash"))
        hash_value = F.col("hash")
        indices, masks = (
            exploded.groupBy(hash_value.bitwiseAND(len(cells) - 1))
            .agg(F.bit_or(_bit_mask(hash_value)))
            .toArrow()
            .columns
        )
        cells[indices.to_numpy()] = masks.to_numpy()
        return cls(cells)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the 64-bit `hashes` (any shape) that may be in the filter. Most fail the first bit test."""
        flat_hashes, (first_offset, *other_offsets) = (
            hashes.ravel().view(np.int64),
            _BIT_OFFSETS,
        )
        cells = self.cells.take(flat_hashes & (len(self.cells) - 1))
        candidates = np.flatnonzero(cells >> (flat_hashes >> first_offset & 63) & 1)
        for offset in other_offsets:
            candidates = candidates[
                cells[candidates] >> (flat_hashes[candidates] >> offset & 63) & 1 == 1
            ]
        might_contain = np.zeros(len(flat_hashes), bool)
        might_contain[candidates] = True
        return might_contain.reshape(hashes.shape)
