"""Skew-aware lead values and running aggregates over ordered groups that may be too large for one task.

A plain window sorts each group in one task, which suits nearly all orders and customers. The few skewed groups
are instead range-partitioned into evenly sized segments, regardless of how their rows are distributed over time,
and each segment is its own window partition. A second window over the last row of each segment then propagates
values across segment boundaries. Both strategies give the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    greatest,
    lead,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

SKEW_THRESHOLD_ROWS = 50_000
# Any group outside the 4,096 largest holds less than 1/4,096 of the rows.
_MAX_SKEWED_GROUPS = 4096

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """An aggregate of ``value``, with a function that combines its nullable partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def detect_skewed_groups(
    df: DataFrame, keys: Sequence[str], most_rows: int = SKEW_THRESHOLD_ROWS
) -> Column | bool:
    """Return a predicate matching the largest groups with over ``most_rows`` rows, or False if there are none.

    Triggers a job that shuffles only hashes and counts. The input does not need to be deduplicated.
    """
    group_hash = xxhash64(*keys)
    group_sizes = (
        df.groupBy(group_hash.alias("group")).count().where(col("count") > most_rows)
    )
    largest_groups = group_sizes.orderBy(desc("count")).take(_MAX_SKEWED_GROUPS)
    return (
        group_hash.isin([row.group for row in largest_groups])
        if largest_groups
        else False
    )


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    crowded: Column | bool,
    *,
    following: Mapping[str, Column] | None = None,
    preceding: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add lead and running aggregate columns, computed within each ordered group.

    Args:
        keys: The grouping columns. If empty, all rows form one group.
        order_by: A total ordering within a group.
        crowded: Which groups to segment: all (True), none (False), or those from :func:`detect_skewed_groups`.
        following: New columns that hold a value from the next row, or null in the last row.
        preceding: New columns that hold an aggregate of all preceding rows.
    """
    window_args = (keys, order_by, following or {}, preceding or {})
    if isinstance(crowded, bool):
        return (
            _apply_segmented_window(df, *window_args)
            if crowded
            else _apply_group_window(df, *window_args)
        )
    return _apply_group_window(df.where(~crowded), *window_args).union(
        _apply_segmented_window(df.where(crowded), *window_args)
    )


def _apply_group_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    following: Mapping[str, Column],
    preceding: Mapping[str, RunningAggregate],
) -> DataFrame:
    windowed = df.withColumns(
        _build_window_columns(
            Window.partitionBy(*keys).orderBy(*order_by), following, preceding
        )
    )
    return windowed.withColumns(
        {name: agg.combine(col(name), lit(None)) for name, agg in preceding.items()}
    )


def _apply_segmented_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    following: Mapping[str, Column],
    preceding: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Spark fixes the range boundaries before the shuffle, so a retried task gets the same segment.
    segmented = df.repartitionByRange(*keys, *order_by).withColumn(
        "_segment", spark_partition_id()
    )
    is_last = col("_is_last")
    segment_window = Window.partitionBy(*keys, "_segment")
    ordered_window = segment_window.orderBy(*order_by)
    boundary_window = Window.partitionBy(
        *keys, when(~is_last, col("_segment"))
    ).orderBy("_segment")

    segment_cols = {
        "_is_last": lead("_segment").over(ordered_window).isNull(),
        **_build_window_columns(ordered_window, following, preceding),
    }
    boundary_cols, combined_cols = {}, {}
    for name, value in following.items():
        segment_cols[f"_first_{name}"] = first(value).over(
            ordered_window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        boundary_cols[name] = when(
            is_last, lead(f"_first_{name}").over(boundary_window)
        ).otherwise(col(name))
    for name, (value, aggregate, combine) in preceding.items():
        segment_cols[f"_whole_{name}"] = aggregate(value).over(
            ordered_window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        prior_segments_agg = aggregate(col(f"_whole_{name}")).over(
            boundary_window.rowsBetween(*_PRECEDING_FRAME)
        )
        boundary_cols[f"_earlier_{name}"] = when(is_last, prior_segments_agg)
        combined_cols[name] = combine(
            col(name), F.max(f"_earlier_{name}").over(segment_window)
        )

    result = (
        segmented.withColumns(segment_cols)
        .withColumns(boundary_cols)
        .withColumns(combined_cols)
    )
    return result.select(*df.columns, *following, *preceding)


def _build_window_columns(
    window: WindowSpec,
    following: Mapping[str, Column],
    preceding: Mapping[str, RunningAggregate],
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(*_PRECEDING_FRAME)
    return {
        **{name: lead(value).over(window) for name, value in following.items()},
        **{
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in preceding.items()
        },
    }
