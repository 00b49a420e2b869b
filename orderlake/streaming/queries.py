"""Queries that run a streaming job over an archived feed in a scratch lakehouse and return its output.

A feed is replayed either as a single backlog, in which no event is late, or as hourly deliveries. For each
delivery, the job restarts from its checkpoint and processes all available data.
"""

import datetime as dt
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from orderlake.audits import lateness
from orderlake.functions.dates import DAY, HOUR, calendar_date, period_start
from orderlake.functions.rules import passing_verdict
from orderlake.lakehouse import Lakehouse
from orderlake.operators.history import deduplicate_events
from orderlake.operators.spreading import DateSpread
from orderlake.plans.compaction import compact
from orderlake.plans.gold import CUSTOMER_LTV, DAILY_SALES
from orderlake.schemas import EVENT_DATE_PARTITION_COLUMNS, EVENT_KEY, SILVER_COLUMNS
from orderlake.settings import Settings, StreamSettings
from orderlake.sources.archive import (
    read,
    read_bronze,
    read_valid,
    split_lines_at_day,
    stream,
    stream_bronze,
)
from orderlake.sources.layout import Buckets
from orderlake.streaming import monitor
from orderlake.streaming.alerts import alert_unpaid_orders
from orderlake.streaming.sinks import Stage, append_shuffled_stream, append_stream
from orderlake.streaming.supervisor import run_until_caught_up

FULL_BACKLOG_SETTINGS = Settings(
    streaming=StreamSettings(trigger_seconds=None, files_per_trigger=None)
)


def quality_monitor(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine the streaming feed's rejected rows and return counts by reason per five-minute ingestion window."""
    lake = Lakehouse.scratch(spark, FULL_BACKLOG_SETTINGS)
    bronze_df = stream_bronze(spark, archive)
    run_until_caught_up(
        monitor.quarantine_rejects(lake, bronze_df),
        monitor.count_rejects(lake, bronze_df),
    )
    return lake.stream_quality.read()


def unpaid_order_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return order placements that were neither paid nor cancelled within thirty minutes."""
    lake = Lakehouse.scratch(spark, FULL_BACKLOG_SETTINGS)
    run_until_caught_up(alert_unpaid_orders(lake, stream_bronze(spark, archive)))
    return lake.unpaid_alerts.read().drop("batch_id")


def sink_new_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Restart a streaming append after its source gains columns, and summarize the evolved table by source file."""
    lake = Lakehouse.scratch(spark, FULL_BACKLOG_SETTINGS)
    for table_names in (["order_events"], ["order_events", "order_updates"]):
        run_until_caught_up(
            append_stream(
                lake, "bronze", stream(spark, archive, *table_names), lake.stream_bronze
            )
        )
    return (
        lake.stream_bronze.read()
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            count("coupon_code").alias("coupon_rows"),
            F.sum("shipping_fee").alias("shipping_fees"),
        )
    )


def _build_silver_events(spark: SparkSession, archive: str) -> DataFrame:
    """Build streaming silver rows in batch, keeping the highest-ranked duplicate and dropping no late events."""
    valid_df = read_valid(spark, archive, "stream_events")
    deduped_df = deduplicate_events(
        valid_df,
        DateSpread.of(
            valid_df, FULL_BACKLOG_SETTINGS.time_zone, Buckets("order_id", 1)
        ),
    )
    return deduped_df.withColumns(
        {**passing_verdict(), "is_current": lit(True)}
    ).select(*SILVER_COLUMNS)


def _create_lake_with_silver(spark: SparkSession, archive: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark, FULL_BACKLOG_SETTINGS)
    lake.stream_silver.overwrite(
        _build_silver_events(spark, archive), EVENT_DATE_PARTITION_COLUMNS, gather=False
    )
    return lake
