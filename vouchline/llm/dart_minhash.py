"""DartMinHash signatures for weighted sets (Christiani, 2020).

Each element maps to a strip of the (weight, rank) plane. Hashing generates a Poisson-distributed number of points,
called *darts*, in each unit square, identically for all sets. A dart hits a set if it lies below the set's weight for
that element. Each dart is also hashed to a signature bucket, and the signature keeps the lowest-ranked hit per bucket.
The probability that two sets agree in a bucket equals their weighted Jaccard similarity.

Rank ranges of doubling size are searched until all k buckets are filled. This takes about k log k darts plus one per
element, whereas classic MinHash takes k hashes per element.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from vouchline.llm.text_arrays import (
    GOLDEN_GAMMA,
    RollingHash,
    Texts,
    mix64,
    lengths_to_row_indices,
    concat_ranges,
)

# CDF of the Poisson distribution with mean 1, scaled to the range of a 64-bit hash.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(15)]) * 2.0**64
).astype(np.uint64)
# Limits the number of darts held in memory at once; each small set generates a few thousand.
_SETS_PER_BATCH = 128


@dataclass(frozen=True)
class WeightedSets:
    """``count`` non-empty sets as parallel arrays of element hash, positive weight and set index, sorted by set."""

    count: int
    elements: np.ndarray
    weights: np.ndarray
    sets: np.ndarray

    def cells(self) -> "WeightedSets":
        """Split each element into cells of weight at most 1. This preserves the similarity between sets."""
        counts = np.ceil(self.weights).astype(np.int64)
        element_idx = lengths_to_row_indices(counts)
        level = concat_ranges(0, counts)
        hashes = mix64(
            self.elements[element_idx] + level.view(np.uint64) * GOLDEN_GAMMA
        )
        return WeightedSets(
            self.count,
            hashes,
            np.minimum(self.weights[element_idx] - level, 1),
            self.sets[element_idx],
        )

    def sizes(self) -> np.ndarray:
        return np.bincount(self.sets, minlength=self.count)


def build_weighted_shingles(texts: Texts, shingle_size: int) -> WeightedSets:
    """Build each text's shingles of ``shingle_size`` words, weighted by frequency. A shorter text yields one shingle."""
    words = texts.words()
    counts = np.maximum(np.diff(words.offsets) - shingle_size + 1, 1)
    starts = concat_ranges(words.offsets[:-1], counts)
    set_ids = lengths_to_row_indices(counts)
    hashes = RollingHash(words.values).of(
        starts, np.minimum(starts + shingle_size, words.offsets[set_ids + 1])
    )
    codes, uniques = pd.factorize(hashes + set_ids.view(np.uint64) * GOLDEN_GAMMA)
    representative_idx = np.empty(len(uniques), np.int64)
    representative_idx[codes] = np.arange(len(codes))
    return WeightedSets(
        len(counts),
        hashes[representative_idx],
        np.bincount(codes),
        set_ids[representative_idx],
    )


def compute_signatures(
    weighted_sets: WeightedSets, signature_length: int
) -> np.ndarray:
    """Return the minimum dart rank per set in each of ``signature_length`` buckets. The rank identifies the dart."""
    cells = weighted_sets.cells()
    min_ranks = np.full((cells.count, signature_length), np.inf)
    batch_offsets = np.searchsorted(
        cells.sets, range(_SETS_PER_BATCH, cells.count, _SETS_PER_BATCH)
    )
    for pending in np.split(np.arange(len(cells.sets)), batch_offsets):
        low, high = 0, 1
        while len(pending):
            square_hashes = mix64(
                (
                    cells.elements[pending, None]
                    + mix64(np.arange(low, high, dtype=np.uint64))
                ).ravel()
            )
            dart_counts = np.searchsorted(_POISSON_CDF, square_hashes)
            square_idx = lengths_to_row_indices(dart_counts)
            dart_hashes = mix64(
                square_hashes[square_idx]
                + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_GAMMA
            )
            cell_idx, rank_offset = np.divmod(square_idx, high - low)
            cell_idx = pending[cell_idx]
            secondary_hashes = mix64(dart_hashes)

            ranks = np.where(
                _to_unit_interval(secondary_hashes) < cells.weights[cell_idx],
                low + rank_offset + _to_unit_interval(dart_hashes),
                np.inf,
            )
            buckets = secondary_hashes.astype(np.uint32) % np.uint32(signature_length)
            np.minimum.at(
                min_ranks.ravel(),
                cells.sets[cell_idx] * signature_length + buckets,
                ranks,
            )

            first_set, last_set = cells.sets[pending[[0, -1]]]
            has_empty_bucket = np.isinf(min_ranks[first_set : last_set + 1]).any(axis=1)
            pending = pending[has_empty_bucket[cells.sets[pending] - first_set]]
            low = high
            high = 2 * high
    return min_ranks


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each one. Different bands never share a dart."""
    dart_hashes = mix64(signatures.view(np.uint64)).reshape(
        len(signatures), num_bands, -1
    )
    return dart_hashes.sum(axis=2).view(np.int64)


def _to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
