import time

import pytest
from pyspark.sql.functions import col, lit, when

from orderlake import StreamSettings
from orderlake.operators.event_time import (
    rolling_activity,
    deduplicate_within_batches,
    window_kpis,
)
from orderlake.streaming import monitor
from orderlake.streaming.alerts import alert_unpaid_orders
from orderlake.streaming.sinks import append_stream
from orderlake.streaming.supervisor import run_until_caught_up
from tests.support import (
    BronzeTestStream,
    parse_utc,
    bronze,
    event,
    make_valid_df,
    values,
)


@pytest.fixture
def feed(spark, tmp_path):
    return BronzeTestStream(spark, tmp_path)


@pytest.fixture
def timed_lake(lake):
    return lake.with_settings(streaming=StreamSettings(trigger_seconds=0.2))


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_batch_deduplication_reduces_duplicates_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=1).select(
        when(col("id") % 3 > 0, col("id")).alias("key")
    )
    deduplicated_df = deduplicate_within_batches(df, ["key"])
    assert deduplicated_df.where("key IS NOT NULL").count() == 20_000
    assert 1 <= deduplicated_df.where("key IS NULL").count() <= 5


def test_windows_are_aligned_across_unix_epoch(spark):
    events_df = make_valid_df(
        spark,
        [event("A", time="1969-12-31 23:57"), event("B", time="1970-01-01 00:00")],
    )
    assert values(window_kpis(events_df), "window_start") == [
        parse_utc("1969-12-31 23:55"),
        parse_utc("1970-01-01 00:00"),
    ]
    assert [
        count
        for _, count in values(
            rolling_activity(events_df), "window_start", "event_count"
        )
    ] == [1, 2, 2, 1]


def test_window_duration_must_be_multiple_of_slide_duration(spark):
    with pytest.raises(ValueError, match="cannot slide"):
        rolling_activity(make_valid_df(spark, []), minutes=12, slide_minutes=5)


def test_stream_evolves_table_schema_without_reprocessing(lake, feed):
    feed.deliver(event("A"))
    run_until_caught_up(append_stream(lake, "copy", feed.stream, lake.stream_bronze))
    feed.deliver(event("B"))
    run_until_caught_up(
        append_stream(
            lake,
            "copy",
            feed.stream.withColumn("coupon_code", lit("SAVE")),
            lake.stream_bronze,
        )
    )
    assert values(lake.stream_bronze.read(), "order_id", "coupon_code") == [
        ("A", None),
        ("B", "SAVE"),
    ]


def test_monitor_quarantines_rejects_and_alerts_above_ten_percent(lake, feed):
    feed.deliver(*(event(str(i), quantity=i) for i in range(10)))
    stages = monitor.quarantine_rejects(lake, feed.stream), monitor.count_rejects(
        lake, feed.stream
    )
    run_until_caught_up(*stages)
    assert values(lake.stream_quality.read(), "row_count", "alert") == [(10, False)]
    feed.deliver(event(channel=None))
    run_until_caught_up(*stages)
    assert values(lake.stream_quality.read(), "row_count", "alert") == [(11, True)]
    assert values(lake.stream_quarantine.read(), "reject_reason") == [
        "invalid_measures",
        "null_enum",
    ]


def test_unpaid_order_alert_is_emitted_once_after_deadline(lake, feed):
    stage = alert_unpaid_orders(lake, feed.stream)

    def process_and_get_alerts(*events):
        feed.deliver(*events)
        run_until_caught_up(stage)
        return values(lake.unpaid_alerts.read(), "order_id")

    placed_events = [
        event(order_id, time="12:10") for order_id in ("PAID", "SLOW", "NEVER", "EARLY")
    ]
    assert (
        process_and_get_alerts(
            *placed_events,
            event("EARLY", "paid", "12:09"),
            event("X", "shipped", "12:50"),
        )
        == []
    )
    follow_up_events = [
        event("PAID", "paid", "12:40"),
        event("SLOW", "paid", "12:40:01"),
        event("X", "shipped", "12:51"),
    ]
    assert process_and_get_alerts(*follow_up_events) == ["EARLY", "NEVER", "SLOW"]
    assert process_and_get_alerts(*placed_events, event("X", "shipped", "15:00")) == [
        "EARLY",
        "NEVER",
        "SLOW",
    ]
