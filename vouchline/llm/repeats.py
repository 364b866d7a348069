"""Find duplicate windows in a corpus by co-locating them in one task, without shuffling a row per window.

Winnowing assigns each window an *anchor* (its minimizer): the seed with the lowest hash inside it. The anchor depends
only on the window's content, so identical windows have the same anchor. Consecutive windows with the same anchor form a
*segment*.

1. List all segments by anchor, digest and position. Segments whose anchor occurs only once contain no duplicates.
2. Count and deduplicate identical segments, extracting the bytes of one of each. Matching a million copies therefore
   costs no more than matching two.
3. Group the segments by anchor, and use a ``Matcher`` to find the windows they share.
4. Split hot anchors into parts. The parts then exchange one fingerprint per distinct window, so that duplicates across
   parts are also found.
5. Join the duplicate byte spans back to every occurrence of each segment.

Digests and fingerprints are 64-bit hashes and are compared only within the same 64-bit anchor.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from vouchline.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    let,
    text_bytes,
    join_results,
)
from vouchline.llm.execution import (
    SLICE_BYTES,
    group_bounds,
    interim_tables,
    map_groups,
    map_slices,
    pack_records,
    materialize,
    unpack_records,
)
from vouchline.llm.text_arrays import (
    RollingHash,
    Texts,
    Units,
    row_index_at,
    concat_ranges,
)
from vouchline.operators.joins import skew_aware_join

SEGMENTS_PER_PART = 512

_SEGMENT_KEYS = ("anchor", "digest")
_PART_KEYS = ("anchor", "part")
_OCCURRENCES_SCHEMA = "anchor long, digest long, id_key long, text_key long, start int, length int, periodic boolean"
_COVERAGE_SCHEMA = "anchor long, digest long, low int, high int"
_MATCHES_SCHEMA = f"{_COVERAGE_SCHEMA}, bucket long, windows binary"
_WINDOW_DTYPE = np.dtype(
    [("fingerprint", "u8"), ("digest", "i8"), ("low", "i4"), ("high", "i4")]
)
_WINDOWS_PER_CHUNK = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Matcher(ABC):
    """Finds duplicate windows of ``window`` units in a small batch of texts. Anchors are ``seed`` units long."""

    window: int
    seed: int

    def __post_init__(self):
        if not 1 <= self.seed < self.window:
            raise ValueError(
                "The seed must be at least 1 long, and shorter than the window"
            )

    @abstractmethod
    def units(self, texts: Texts) -> Units:
        """Split ``texts`` into the units that make up a window."""

    @abstractmethod
    def unit_bounds(self, texts: Texts) -> tuple[Sequence[int], Sequence[int]]:
        """Return the start and end offsets of the units, using far less memory than ``units``."""

    @abstractmethod
    def repeated(self, texts: Texts, units: Units) -> np.ndarray:
        """Return a mask of the units that start a duplicate window. Entries for units that start no window are ignored."""

    def winnow(self, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start position, anchor position (leftmost on ties) and anchor hash."""
        starts = units.window_starts(self.window)
        hashes = RollingHash(units.values).of_every(self.seed)
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        seeds_per_window = self.window - self.seed + 1
        while width < seeds_per_window:
            step = min(width, seeds_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchor_positions = (rolling_min[starts] & _POSITION_MASK).view(np.int64)
        return starts, anchor_positions, hashes[anchor_positions]


def with_repeated_spans(
    docs: DataFrame, matcher: Matcher, segments_per_part: int = SEGMENTS_PER_PART
) -> DataFrame:
    """Add ``removed_spans``: the sorted, maximal byte ranges (``start``, ``end``) covered by duplicate windows."""
    texts = docs.select(*key_columns(), text_bytes().alias("bytes"))
    with interim_tables(docs.sparkSession) as checkpoint:
        occurrences = checkpoint(
            map_slices(
                texts, "bytes", partial(_list_segments, matcher), _OCCURRENCES_SCHEMA
            )
        )
        repeated_anchors = (
            occurrences.groupBy("anchor")
            .agg(count("*").alias("segments"), bool_or("periodic").alias("periodic"))
            .where("segments > 1 OR periodic")
            .select("anchor", ceil(col("segments") / segments_per_part).alias("parts"))
        )
        occurrences = checkpoint(
            _join_occurrences(occurrences, repeated_anchors, "anchor", "parts")
        )

        segments = _deduplicate_segments(occurrences, texts)
        matches = checkpoint(
            map_groups(
                segments,
                _PART_KEYS,
                "bytes",
                partial(_match_segments, matcher),
                _MATCHES_SCHEMA,
            )
        )
        fingerprints = matches.where("windows IS NOT NULL").select(
            "anchor", "bucket", "windows"
        )
        cross_part_matches = map_groups(
            fingerprints,
            ("anchor", "bucket"),
            "windows",
            _match_fingerprints,
            _COVERAGE_SCHEMA,
        )
        segment_spans = (
            matches.where("digest IS NOT NULL")
            .select(cross_part_matches.columns)
            .union(cross_part_matches)
            .groupBy(*_SEGMENT_KEYS)
            .agg(expr("collect_set(struct(low AS start, high AS end)) AS covers"))
            .withColumn("covers", _merge_spans(col("covers")))
        )
        doc_spans = materialize(
            _join_occurrences(occurrences, segment_spans, _SEGMENT_KEYS, "covers")
            .selectExpr(*KEY_COLUMNS, "start", "inline(covers) AS (low, high)")
            .groupBy(*KEY_COLUMNS)
            .agg(
                expr(
                    "collect_set(struct(start + low AS start, start + high AS end)) AS spans"
                )
            )
            .select(*KEY_COLUMNS, _merge_spans(col("spans")).alias("removed_spans"))
        )
    docs_with_spans = join_results(docs, doc_spans)
    return docs_with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )


def slice_outside_spans(content: Column, spans: Column) -> Column:
    """Return the slices of the binary ``content`` before, between and after the sorted ``spans``, as strings."""

    def extract_slices(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return let(content, extract_slices)


def _join_occurrences(
    occurrences: DataFrame, lookup: DataFrame, on: str | tuple[str, ...], value_col: str
) -> DataFrame:
    """Join the file-backed ``occurrences`` to ``lookup``, keeping rows with a non-null ``value_col``.

    Rows with a hot join key are spread across many tasks.
    """
    with_row_id = occurrences.withColumn(
        "row", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    return (
        skew_aware_join(with_row_id, lookup, on, "row")
        .where(col(value_col).isNotNull())
        .drop("row")
    )


def _deduplicate_segments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``bytes``, its number of ``copies`` and its ``part`` within its anchor."""
    segments_by_doc = (
        occurrences.groupBy(*_SEGMENT_KEYS, "parts")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*KEY_COLUMNS, "start", "length")).alias("first"),
        )
        .select(*_SEGMENT_KEYS, "parts", "copies", "first.*")
        .groupBy(*KEY_COLUMNS)
        .agg(
            collect_list(
                struct(*_SEGMENT_KEYS, "parts", "copies", "start", "length")
            ).alias("wanted")
        )
    )
    segment_expr = "struct(s.anchor, s.digest, s.parts, s.copies, substring(bytes, s.start + 1, s.length))"
    return (
        texts.dropDuplicates(list(KEY_COLUMNS))
        .join(segments_by_doc, list(KEY_COLUMNS))
        .selectExpr(
            f"inline(transform(wanted, s -> {segment_expr})) AS (anchor, digest, parts, copies, bytes)"
        )
        .withColumn("part", pmod("digest", "parts"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        sort_array(spans["start"]),
        lambda starts: let(sort_array(spans["end"]), partial(merge, starts)),
    )


def _list_segments(matcher: Matcher, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the segment occurrences in a slice of documents.

    The last text of a slice can be arbitrarily long. If it exceeds ``SLICE_BYTES``, it is processed in overlapping
    chunks, with each window in exactly one chunk.
    """
    last_text = Texts.of(docs["bytes"][-1:])
    short_docs = docs if len(last_text.data) <= SLICE_BYTES else docs[:-1]
    yield from _extract_segments(
        matcher, short_docs, Texts.of(short_docs["bytes"]), origin=0
    )
    if len(short_docs) < len(docs):
        starts, ends = matcher.unit_bounds(last_text)
        for first_unit in range(0, len(starts), _WINDOWS_PER_CHUNK):
            start = starts[first_unit]
            end = ends[
                min(first_unit + _WINDOWS_PER_CHUNK + matcher.window - 1, len(ends)) - 1
            ]
            yield from _extract_segments(
                matcher,
                docs[-1:],
                Texts(last_text.data[start:end], np.array([0, end - start])),
                origin=start,
            )


def _extract_segments(
    matcher: Matcher, docs: pa.RecordBatch, texts: Texts, origin: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of ``texts``. A ``periodic`` one contains its anchor more than once and may repeat internally."""
    units = matcher.units(texts)
    window_starts, anchor_positions, anchors = matcher.winnow(units)
    if not len(window_starts):
        return
    run_starts = np.flatnonzero(
        np.concatenate(
            [[True], (anchors[1:] != anchors[:-1]) | (np.diff(window_starts) > 1)]
        )
    )
    # Periodic text keeps the same anchor throughout, so split long runs to bound the segment size.
    segments_per_run = -(
        -np.diff(run_starts, append=len(window_starts)) // matcher.window
    )
    first_window = np.repeat(
        run_starts, segments_per_run
    ) + matcher.window * concat_ranges(0, segments_per_run)
    last_window = np.append(first_window[1:], len(window_starts)) - 1

    starts = units.starts[window_starts[first_window]]
    ends = units.ends[window_starts[last_window] + matcher.window - 1]
    data = memoryview(texts.data)
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    rows = row_index_at(texts.offsets, starts)
    yield pa.record_batch(
        {
            "anchor": anchors[first_window].view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            **{name: docs[name].take(rows) for name in KEY_COLUMNS},
            "start": (origin + starts - texts.offsets[rows]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "periodic": anchor_positions[first_window] != anchor_positions[last_window],
        }
    )


def _match_segments(
    matcher: Matcher, segments: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the byte spans duplicated within each part, and fingerprints (``windows``) for matching across parts."""
    texts = Texts.of(segments["bytes"])
    units = matcher.units(texts)
    anchors, digests, num_parts, copies = (
        segments[name].to_numpy() for name in (*_SEGMENT_KEYS, "parts", "copies")
    )
    window_starts = units.window_starts(matcher.window)

    def to_byte_spans(
        first_window: np.ndarray, last_window: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        rows = row_index_at(units.offsets, first_window)
        bounds = (
            units.starts[first_window],
            units.ends[last_window + matcher.window - 1],
        )
        return rows, *(
            (bound - texts.offsets[rows]).astype(np.int32) for bound in bounds
        )

    is_duplicate = matcher.repeated(texts, units) | np.repeat(
        copies > 1, np.diff(units.offsets)
    )
    duplicates = window_starts[is_duplicate[window_starts]]
    rows, low, high = to_byte_spans(
        duplicates[np.diff(duplicates, prepend=-2) != 1],
        duplicates[np.diff(duplicates, append=-2) != 1],
    )
    yield _build_matches_batch(anchors[rows], digest=digests[rows], low=low, high=high)

    hot_anchor_parts = [
        (start, end)
        for start, end in group_bounds(segments, _PART_KEYS)
        if num_parts[start] > 1
    ]
    fingerprints = (
        RollingHash(units.values).of_every(matcher.window) if hot_anchor_parts else None
    )
    for start, end in hot_anchor_parts:
        part_windows = window_starts[
            slice(*np.searchsorted(window_starts, units.offsets[[start, end]]))
        ]
        part_windows = part_windows[~pd.Index(fingerprints[part_windows]).duplicated()]
        rows, low, high = to_byte_spans(part_windows, part_windows)
        records = np.rec.fromarrays(
            [fingerprints[part_windows], digests[rows], low, high], dtype=_WINDOW_DTYPE
        )
        buckets, packed = pack_records(
            fingerprints[part_windows].view(np.int64) % num_parts[start], records
        )
        yield _build_matches_batch(
            np.full(len(buckets), anchors[start]), bucket=buckets, windows=packed
        )


def _build_matches_batch(anchors: np.ndarray, **columns) -> pa.RecordBatch:
    types = {
        "digest": pa.int64(),
        "low": pa.int32(),
        "high": pa.int32(),
        "bucket": pa.int64(),
        "windows": pa.binary(),
    }
    null_columns = {
        name: pa.nulls(len(anchors), dtype) for name, dtype in types.items()
    }
    return pa.record_batch({"anchor": anchors} | null_columns | columns)


def _match_fingerprints(announced: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the windows whose fingerprint occurs in more than one part of the same anchor."""
    for start, end in group_bounds(announced, ("anchor", "bucket")):
        records = unpack_records(announced["windows"][start:end], _WINDOW_DTYPE)
        records = records[pd.Index(records["fingerprint"]).duplicated(keep=False)]
        anchors = np.full(len(records), announced["anchor"][start].as_py())
        yield pa.record_batch(
            {"anchor": anchors}
            | {name: records[name].copy() for name in ("digest", "low", "high")}
        )
