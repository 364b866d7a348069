"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark expressions.

A k-mer is a sequence of k consecutive tokens. It is a *closed syncmer* if its first or last s-mer has the minimum hash
among its s-mers. Selection depends only on the k-mer itself, so an edit never affects the surrounding anchors.
About 2 / (k - s + 1) of all k-mers are selected, and two texts that share 2k - s - 1 consecutive tokens share an anchor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from vouchline.llm.documents import let, text, words

# A token is a word, or a single character in scripts written without spaces (Thai, Lao, kana and Han).
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u2e80-\u9fff"
TOKEN_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)


@dataclass(frozen=True)
class SyncmerSelector:
    """Selects k-mers of ``k`` tokens based on the hashes of their s-mers of ``s`` tokens."""

    k: int = 5
    s: int = 2

    def __post_init__(self):
        if not 1 <= self.s < self.k:
            raise ValueError("s must be at least 1, and less than k")

    def anchors(self, content: Column) -> Column:
        """Return the token ``position`` and ``hash`` of each closed syncmer in a text, ordered by position.

        A text that is null, empty or too short to contain a syncmer gets a single anchor covering all its tokens.
        """

        def build_anchors(tokens: Column) -> Column:
            smer_hashes = transform(
                _window_starts(tokens, self.s),
                lambda i: xxhash64(*_run(tokens, i, self.s)),
            )
            fallback = array(_anchor_struct(lit(0), xxhash64(tokens)))
            return let(
                let(smer_hashes, self._closed),
                lambda syncmers: when(size(syncmers) > 0, syncmers).otherwise(fallback),
            )

        return let(words(coalesce(content, lit("")), TOKEN_PATTERN), build_anchors)

    def fingerprint(self, content: Column) -> Column:
        """Return the sorted, distinct anchor hashes of a text."""
        return _distinct_hashes(self.anchors(content))

    def _closed(self, smer_hashes: Column) -> Column:
        smers_per_kmer = self.k - self.s + 1

        def is_closed_syncmer(i: Column) -> Column:
            first, *middle, last = _run(smer_hashes, i, smers_per_kmer)
            return least(first, last) <= least(*middle, last) if middle else lit(True)

        positions = F.filter(
            _window_starts(smer_hashes, smers_per_kmer), is_closed_syncmer
        )
        return transform(
            positions,
            lambda i: _anchor_struct(
                i, xxhash64(*_run(smer_hashes, i, smers_per_kmer))
            ),
        )


def fingerprint_documents(
    docs: DataFrame, selector: SyncmerSelector = SyncmerSelector()
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns.

    Both depend only on the text, so duplicate rows get identical values. Null ids and other columns pass through.
    Null, empty and blank texts share one fingerprint. A k-mer is also selected if its first or last s-mer ties with an
    interior s-mer for the minimum hash.
    """
    anchors_df = docs.withColumn("anchors", explode(array(selector.anchors(text()))))
    return anchors_df.withColumn("fingerprint", _distinct_hashes(col("anchors")))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    return let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def compute_alignment(left: Column, right: Column) -> Column:
    """Align two texts by their ``anchors``, returning null if they share none.

    ``shift`` is the most common token offset (right minus left) among shared anchors, with ties going to the lowest
    offset. ``votes`` is the number of anchors with that offset. An anchor that repeats within a text is counted once,
    at its first position.
    """

    def deduplicate_anchors(anchors: Column, side: int) -> Column:
        def tag_with_side(anchor: Column) -> Column:
            fields = {
                "hash": anchor["hash"],
                "side": lit(side),
                "position": anchor["position"],
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return let(
            sort_array(transform(anchors, tag_with_side)),
            lambda sorted_anchors: _first_value_per_key(
                sorted_anchors, sorted_anchors["hash"]
            ),
        )

    def compute_shifts(merged_anchors: Column) -> Column:
        def shift_to_next(anchor: Column, i: Column) -> Column:
            next_anchor = get(merged_anchors, i + 1)
            return when(
                next_anchor["hash"] == anchor["hash"],
                next_anchor["position"] - anchor["position"],
            )

        return sort_array(array_compact(transform(merged_anchors, shift_to_next)))

    def find_most_common(sorted_shifts: Column) -> Column:
        def select_longest_run(run_starts: Column) -> Column:
            def count_votes(start: Column, i: Column) -> Column:
                votes = coalesce(get(run_starts, i + 1), size(sorted_shifts)) - start
                return struct(
                    (-votes).alias("rank"),
                    sorted_shifts[start].alias("shift"),
                    votes.alias("votes"),
                )

            return array_min(transform(run_starts, count_votes))

        longest_run = let(
            _first_value_per_key(_window_starts(sorted_shifts, 1), sorted_shifts),
            select_longest_run,
        )
        return let(longest_run, lambda run: run.dropFields("rank"))

    return let(
        let(
            sort_array(
                concat(deduplicate_anchors(left, 0), deduplicate_anchors(right, 1))
            ),
            compute_shifts,
        ),
        find_most_common,
    )


def _first_value_per_key(values: Column, sorted_keys: Column) -> Column:
    """Return the first element of ``values`` for each distinct key in ``sorted_keys``."""
    return let(
        sorted_keys,
        lambda keys: F.filter(
            values, lambda _, i: ~keys[i].eqNullSafe(get(keys, i - 1))
        ),
    )


def _distinct_hashes(anchors: Column) -> Column:
    return sort_array(array_distinct(anchors["hash"]))


def _anchor_struct(position: Column, hash_value: Column) -> Column:
    return struct(position.alias("position"), hash_value.alias("hash"))


def _window_starts(values: Column, length: int) -> Column:
    """Return the start index of every sliding window of ``length`` values."""
    return when(
        size(values) >= length, sequence(lit(0), size(values) - length)
    ).otherwise(array())


def _run(values: Column, start: Column, length: int) -> list[Column]:
    return [values[start + offset if offset else start] for offset in range(length)]
