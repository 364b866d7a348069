"""Skew-resistant ordered window functions.

A standard window sorts each group in a single task. Here a hot group is range-partitioned into slices by its
sort order, and each slice becomes its own window partition. Each slice is also aggregated to one summary row,
from which carryover values are computed and broadcast back to correct the per-slice results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from vouchline.functions.columns import quote_name, quote_names
from vouchline.operators.distribution import (
    SLICE_ID,
    measure_distribution,
    with_slice_id,
)
from vouchline.operators.joins import null_safe_join
from vouchline.workspace import materialize_counted

_GROUP_HASH = "_group_hash"


class WindowMeasure(Protocol):
    """A window function that can be computed per slice and then merged. Each method returns a SQL expression."""

    @property
    def descending(self) -> bool:
        """Whether the measure's windows are sorted in descending order."""

    def within_slice(self, window: str) -> str:
        """Return the partial result computed over the row's own slice."""

    def slice_summary(self, order: str) -> str:
        """Return the aggregate that summarizes a slice for use by the other slices."""

    def from_other_slices(self, summary: str, window: str) -> str:
        """Return a slice's carryover value, using a window with one summary row per slice of the group."""

    def combined(self, local: str, carried: str) -> str:
        """Return the final result; ``carried`` is null when there is no carryover."""


@dataclass(frozen=True)
class CumulativeMeasure:
    """Running ``sum``, ``min`` or ``max`` of a SQL expression over the current and all preceding (or following) rows."""

    function: str
    value: str
    forward: bool = False

    def within_slice(self, window: str) -> str:
        return self._over(self.value, window, nearest="CURRENT ROW")

    def slice_summary(self, order: str) -> str:
        return f"{self.function}({self.value})"

    def from_other_slices(self, summary: str, window: str) -> str:
        return self._over(summary, window, nearest="1 PRECEDING")

    def combined(self, local: str, carried: str) -> str:
        if self.function == "sum":
            return f"coalesce({local} + {carried}, {local}, {carried})"
        return (
            f"{'least' if self.function == 'min' else 'greatest'}({local}, {carried})"
        )

    @property
    def descending(self) -> bool:
        # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so reverse the sort and use a preceding frame.
        return self.forward

    def _over(self, value: str, window: str, nearest: str) -> str:
        return f"{self.function}({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {nearest})"


@dataclass(frozen=True)
class OffsetMeasure:
    """``lag`` or ``lead`` of a SQL expression by one row; null at the group boundary."""

    value: str
    forward: bool = False
    descending = False

    def within_slice(self, window: str) -> str:
        return self.from_other_slices(self._boxed, window)

    def slice_summary(self, order: str) -> str:
        return (
            f"{'min_by' if self.forward else 'max_by'}({self._boxed}, struct({order}))"
        )

    def from_other_slices(self, summary: str, window: str) -> str:
        return f"{'lead' if self.forward else 'lag'}({summary}) OVER ({window})"

    def combined(self, local: str, carried: str) -> str:
        return f"coalesce({local}, {carried}).value"

    @property
    def _boxed(self) -> str:
        # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row in the slice.
        return f"named_struct('value', {self.value})"


def cumulative(function: str, value: str) -> CumulativeMeasure:
    return CumulativeMeasure(function, value)


def reverse_cumulative(function: str, value: str) -> CumulativeMeasure:
    return CumulativeMeasure(function, value, forward=True)


def lag_measure(value: str) -> OffsetMeasure:
    return OffsetMeasure(value)


def lead_measure(value: str) -> OffsetMeasure:
    return OffsetMeasure(value, forward=True)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add each of ``measures`` as a column, partitioned by ``keys`` and sorted by ``order_by`` ascending.

    Nulls sort first. ``order_by`` must be unique within a group, because tied rows cannot be split across slices.
    """
    input_columns = list(map(quote_name, df.columns))
    df, row_count = materialize_counted(
        df.selectExpr("*", f"xxhash64({quote_names(keys)}) AS {_GROUP_HASH}")
    )
    distribution = measure_distribution(
        df, [_GROUP_HASH], [_GROUP_HASH, *order_by], row_count
    )
    hot_keys = distribution.hot[_GROUP_HASH]

    # The hash comes first because it sorts faster than the keys.
    group_keys = [_GROUP_HASH, *keys]
    if not hot_keys:
        result_exprs = (
            f"{measure.combined(f'_local_{name}', 'NULL')} AS {name}"
            for name, measure in measures.items()
        )
        return _compute_local_measures(df, group_keys, order_by, measures).selectExpr(
            *input_columns, *result_exprs
        )

    # Only hot groups are range-partitioned by the sort columns, so every other group stays in one slice.
    is_hot = f"{hot_keys.parts(_GROUP_HASH)} > 1"
    range_key = ", ".join(
        [
            _GROUP_HASH,
            *(
                f"if({is_hot}, {name}, NULL) AS {name}"
                for name in map(quote_name, order_by)
            ),
        ]
    )
    sliced_df = with_slice_id(
        df.selectExpr("*", f"struct({range_key}) AS _place"),
        distribution,
        col("_place"),
    )
    local_df = _compute_local_measures(
        sliced_df.repartitionById(distribution.slices, SLICE_ID),
        [*group_keys, SLICE_ID],
        order_by,
        measures,
    )
    # Safe to broadcast: at most one row per slice plus one per hot group, regardless of table size.
    carryovers_df = broadcast(
        _compute_slice_carryovers(sliced_df.filter(is_hot), keys, order_by, measures)
    )
    result_exprs = (
        f"{measure.combined(f'_local_{name}', f'_carried_{name}')} AS {name}"
        for name, measure in measures.items()
    )
    return null_safe_join(
        local_df, carryovers_df, (*keys, SLICE_ID), "left"
    ).selectExpr(*input_columns, *result_exprs)


def _compute_local_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute each measure's partial result within each window partition."""
    local_exprs = (
        f"{measure.within_slice(_window_spec_sql(partition_by, order_by, measure.descending))} AS _local_{name}"
        for name, measure in measures.items()
    )
    return df.selectExpr("*", *local_exprs)


def _compute_slice_carryovers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Return one row per group and slice with each measure's carryover from the group's other slices."""
    order_sql = quote_names(order_by)
    summaries_df = df.groupBy(*map(quote_name, keys), SLICE_ID).agg(
        *(
            expr(f"{measure.slice_summary(order_sql)} AS _summary_{name}")
            for name, measure in measures.items()
        )
    )
    carryover_exprs = (
        f"{measure.from_other_slices(f'_summary_{name}', _window_spec_sql(keys, [SLICE_ID], measure.descending))} AS _carried_{name}"
        for name, measure in measures.items()
    )
    return summaries_df.selectExpr(*map(quote_name, keys), SLICE_ID, *carryover_exprs)


def _window_spec_sql(
    partition_by: Sequence[str], order_by: Sequence[str], descending: bool
) -> str:
    order_sql = ", ".join(
        f"{quote_name(name)} {'DESC' if descending else 'ASC'}" for name in order_by
    )
    return f"PARTITION BY {quote_names(partition_by)} ORDER BY {order_sql}"
