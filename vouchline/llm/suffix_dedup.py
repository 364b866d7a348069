"""Byte-level substring deduplication using a suffix array sharded by content.

Identical substrings always land in the same shard (see ``repeats``). Each shard's longest common prefix (LCP) array
is computed from its Burrows-Wheeler transform (BWT) by breadth-first backward extension of suffix intervals (Beller,
Gog, Ohlebusch and Schnattinger, 2013). Level d finds exactly the adjacent suffixes with an LCP of d. The search stops
at the minimum match length, and adjacent suffixes that are still tied at that point start a duplicate substring.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    is_valid_utf8,
    regexp_replace,
    transform,
    unhex,
    when,
)

from vouchline.llm.documents import text_bytes
from vouchline.llm.repeats import (
    SEGMENTS_PER_PART,
    Matcher,
    slice_outside_spans,
    with_repeated_spans,
)
from vouchline.llm.text_arrays import (
    Texts,
    Units,
    lengths_to_row_indices,
    concat_ranges,
)

MIN_BYTES = 400

# Shard alphabet: the end-of-shard sentinel, the text separator, then the 256 byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_part: int = SEGMENTS_PER_PART,
) -> DataFrame:
    """Remove every duplicate substring of at least ``min_bytes`` UTF-8 bytes, including overlapping occurrences.

    Adds ``removed_spans``, the maximal removed spans as byte ranges; ``kept_bytes``, the exact remaining bytes; and
    ``kept_text``, the same content without partial characters at span boundaries. Matches never cross document
    boundaries.

    All occurrences are removed, so no tie-breaking is needed and duplicate rows are all emptied. Nothing is removed
    from null, empty or shorter texts; a null text yields empty results. Other columns and null ids pass through.
    ``segments_per_part`` limits the shard size and does not affect the result.
    """
    spans_df = with_repeated_spans(
        docs, IntervalExpansion(min_bytes, max(1, min_bytes // 4)), segments_per_part
    )
    kept_slices = slice_outside_spans(text_bytes(), col("removed_spans"))
    return spans_df.withColumns(
        {
            "kept_bytes": array_join(kept_slices, "").cast("binary"),
            "kept_text": array_join(transform(kept_slices, _trim_partial_utf8), ""),
        }
    )


def _trim_partial_utf8(piece: Column) -> Column:
    """Strip leading continuation bytes and any incomplete trailing character from ``piece``."""
    partial_char_pattern = "^(?:[89AB].)+|(?:[CD].|E.(?:[89AB].)?|F.(?:[89AB].){0,2})$"
    trimmed = unhex(regexp_replace(F.hex(piece), partial_char_pattern, "")).cast(
        "string"
    )
    return when(is_valid_utf8(piece), piece).otherwise(trimmed)


class IntervalExpansion(Matcher):
    """Finds duplicate byte windows from the LCP of adjacent suffixes."""

    def units(self, texts: Texts) -> Units:
        return texts.bytes()

    def unit_bounds(self, texts: Texts) -> tuple[range, range]:
        return range(len(texts.data)), range(1, len(texts.data) + 1)

    def repeated(self, texts: Texts, units: Units) -> np.ndarray:
        symbols = np.insert(
            texts.data.astype(np.uint16) + _FIRST_BYTE, texts.offsets[1:], _SEPARATOR
        )
        symbols[-1] = _END
        suffix_array = sort_suffixes(symbols, self.window)
        matches_previous = (
            compute_lcp_array(symbols[suffix_array - 1], self.window) == self.window
        )
        is_repeated = np.empty(len(symbols), bool)
        is_repeated[suffix_array] = matches_previous[:-1] | matches_previous[1:]
        return is_repeated[symbols >= _FIRST_BYTE]


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return a suffix array sorted by at least the first ``depth`` symbols, which suffices for a search to that depth.

    Uses prefix doubling, generalised to pack as many ranks as fit into one sort key.
    """
    ranks, prefix_length = symbols.astype(np.int32), 1
    while True:
        bits_per_rank = max(1, int(ranks.max()).bit_length())
        ranks_per_key = 63 // bits_per_rank
        keys = ranks.astype(np.int64)
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= bits_per_rank
            keys[:-offset] |= ranks[offset:]
        suffix_array = np.argsort(keys)
        prefix_length = ranks_per_key * prefix_length
        if prefix_length >= depth:
            return suffix_array
        keys = keys[suffix_array]
        ranks[suffix_array[0]] = 0
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP of suffixes i - 1 and i for i from 0 to n, capped at ``max_lcp``, using only the BWT.

    An interval contains the suffixes that share a prefix. Prepending a symbol to that prefix gives a narrower interval,
    and the first level at which an interval ends at i is the LCP value for i. Only intervals that set a new value are
    extended further.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size, dtype=np.int32)
    # Runs of equal symbols are mapped as a unit, so an interval's cost depends on its run count, not its width.
    is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1], [True]])
    run_ids = np.cumsum(is_run_start, dtype=np.int32) - 1
    run_starts = np.flatnonzero(is_run_start).astype(np.int32)
    run_symbols = bwt[run_starts[:-1]]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for level in range(max_lcp):
        run_counts = run_ids[high - 1] - run_ids[low] + 1
        runs = concat_ranges(run_ids[low], run_counts)
        # Sorting by symbol groups the runs by (symbol, interval) and keeps the new intervals in order.
        order = np.argsort(run_symbols[runs], kind="stable")
        runs = runs[order]
        intervals = lengths_to_row_indices(run_counts)[order]
        symbols = run_symbols[runs]
        boundaries = np.concatenate(
            [
                [True],
                (symbols[1:] != symbols[:-1]) | (intervals[1:] != intervals[:-1]),
                [True],
            ]
        )
        boundaries = np.flatnonzero(boundaries)
        first, last = boundaries[:-1], boundaries[1:] - 1

        high = (
            lf_mapping[
                np.minimum(run_starts[runs[last] + 1], high[intervals[last]]) - 1
            ]
            + 1
        )
        is_unset = lcp[high] == max_lcp
        first, high = first[is_unset], high[is_unset]
        low = lf_mapping[np.maximum(run_starts[runs[first]], low[intervals[first]])]
        lcp[high] = level
        if not len(high):
            break
    return lcp
