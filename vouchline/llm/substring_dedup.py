"""Word-level substring deduplication using seed-and-extend matching.

Documents are joined on winnowed anchors (see ``repeats``), and each match is extended left and right. All matches of
a seed are extended together as equivalence classes that split where their next words differ, so n occurrences cost
O(n) per word and no pairwise comparison is needed.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from vouchline.llm.documents import text_bytes
from vouchline.llm.repeats import (
    SEGMENTS_PER_PART,
    Matcher,
    slice_outside_spans,
    with_repeated_spans,
)
from vouchline.llm.text_arrays import Texts, Units, lengths_to_offsets, row_index_at

MIN_WORDS = 35


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    segments_per_part: int = SEGMENTS_PER_PART,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that is duplicated within or across documents.

    Words must match exactly; whitespace between them is ignored. Adds ``removed_spans``, the maximal duplicate spans
    as UTF-8 byte ranges, and ``kept_text``, which preserves all whitespace outside those spans.

    All occurrences are removed, so no tie-breaking is needed and duplicate rows are all emptied. Nothing is removed
    from null, empty or shorter texts; a null text yields an empty ``kept_text``. Other columns and null ids pass
    through. ``segments_per_part`` limits the work per task and does not affect the result.
    """
    spans_df = with_repeated_spans(
        docs, SeedAndExtend(min_words, max(1, min_words // 3)), segments_per_part
    )
    return spans_df.withColumn(
        "kept_text",
        array_join(slice_outside_spans(text_bytes(), col("removed_spans")), ""),
    )


class SeedAndExtend(Matcher):
    """Finds duplicate word windows by extending their anchors in both directions."""

    def units(self, texts: Texts) -> Units:
        return texts.words()

    def unit_bounds(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return texts.runs(texts.in_words())

    def repeated(self, texts: Texts, units: Units) -> np.ndarray:
        words = Texts(
            texts.data[texts.in_words()], lengths_to_offsets(units.ends - units.starts)
        )
        word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
        seeds = np.unique(self.winnow(units)[1])
        row_indices = row_index_at(units.offsets, seeds)
        text_starts = units.offsets[row_indices]
        text_ends = units.offsets[row_indices + 1]
        # Each occurrence reads a unique sentinel outside its text, so matches stop at text boundaries.
        sentinel_ids = len(word_ids) + np.arange(len(seeds))

        def extend_matches(
            class_ids: np.ndarray, distances: Iterable[int]
        ) -> list[np.ndarray]:
            """Return the class ids at each extension step. Occurrences that still match share an id."""
            classes_by_step = [class_ids]
            for positions in (seeds + distance for distance in distances):
                next_ids = np.where(
                    (text_starts <= positions) & (positions < text_ends),
                    word_ids.take(positions, mode="clip"),
                    sentinel_ids,
                )
                classes_by_step.append(
                    pd.factorize(next_ids * len(seeds) + classes_by_step[-1])[0]
                )
            return classes_by_step

        right_classes = extend_matches(np.zeros_like(seeds), range(self.window))
        left_classes = extend_matches(
            right_classes[self.seed], range(-1, self.seed - self.window - 1, -1)
        )
        is_repeated = np.zeros(len(word_ids), bool)
        for left_length, left_ids in enumerate(left_classes):
            is_full_match = pd.Index(
                left_ids * len(seeds) + right_classes[self.window - left_length]
            ).duplicated(keep=False)
            is_repeated[seeds[is_full_match] - left_length] = True
        return is_repeated
