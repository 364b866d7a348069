"""Flat array representation of a batch of texts, for vectorized splitting and hashing without Python loops."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_MIN_POWER_BITS = 19


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs of true values in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self) -> "Units":
        starts, ends = self.runs(self.in_words())
        return Units(
            RollingHash(self.data).of(starts, ends),
            np.searchsorted(starts, self.offsets),
            starts,
            ends,
        )

    def bytes(self) -> "Units":
        positions = np.arange(len(self.data) + 1)
        return Units(self.data, self.offsets, positions[:-1], positions[1:])


@dataclass(frozen=True)
class Units:
    """The words or bytes of ``Texts``: each unit's value and byte range, and the index of each text's first unit."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def window_starts(self, window: int) -> np.ndarray:
        """Return the start index of every sliding window of ``window`` units that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - window + 1, 0)
        )


class RollingHash:
    """Computes position-independent 64-bit polynomial hashes of arbitrary slices of ``values``."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _power_tables(
            max(_MIN_POWER_BITS, len(values).bit_length())
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomials = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix64(
            polynomials + (ends - starts).astype(np.uint64) * _MIX_MULTIPLIERS[0]
        )

    def of_every(self, length: int) -> np.ndarray:
        window_sums = self._sums[length:] - self._sums[:-length]
        return mix64(window_sums * self._inverses[: len(window_sums)])


@lru_cache(maxsize=2)
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 2**64)
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each row index ``i`` repeated ``lengths[i]`` times."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row that contains each of ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1
