"""Tests for building the order history partitioned by date. All events are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from orderlake.operators import spreading
from orderlake.operators.history import build_order_history
from orderlake.operators.spreading import DateSpread
from orderlake.sources.archive import read_valid
from orderlake.sources.layout import Buckets
from tests.support import to_multiset, event, make_valid_df, values

BUCKETS = Buckets("order_id", 2)


@pytest.mark.parametrize("flood_rows", [0, 10**6])
def test_partitioning_by_date_preserves_order_history_rows(
    spark, odd_archive, monkeypatch, flood_rows
):
    monkeypatch.setattr(spreading, "FLOOD_ROWS", flood_rows)
    events_df = read_valid(spark, odd_archive)
    assert to_multiset(
        build_order_history(events_df, DateSpread.of(events_df, "Asia/Tokyo", BUCKETS))
    ) == to_multiset(build_order_history(events_df))


def test_large_date_partition_is_split_into_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    events_df = make_valid_df(spark, [event(f"O{i}") for i in range(2000)])
    partition_sizes = values(
        DateSpread.of(events_df, "UTC", BUCKETS)
        .deal(events_df)
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 250


def test_skew_is_detected_only_for_heavily_duplicated_events(spark, monkeypatch):
    monkeypatch.setattr(spreading, "FLOOD_ROWS", 50)
    assert DateSpread.of(
        make_valid_df(spark, [event()] * 200), "UTC", BUCKETS
    ).is_flooded
    assert not DateSpread.of(
        make_valid_df(spark, [event(f"O{i}") for i in range(200)]), "UTC", BUCKETS
    ).is_flooded
