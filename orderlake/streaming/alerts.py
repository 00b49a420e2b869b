"""Alerts for orders that are neither paid nor cancelled within a timeout after placement.

A stream-stream join would compare every placement of an order with each of its payments in a single task.
Instead, each micro-batch is unioned with the pending events stored in the stage's checkpoint directory,
then evaluated with an aggregation that avoids skew from orders with many events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from orderlake.functions.dates import MICROS_PER_MINUTE, MINUTE, period_number
from orderlake.lakehouse import Lakehouse
from orderlake.operators.cleaning import valid_events
from orderlake.operators.event_time import drop_future_events
from orderlake.operators.joins import join_groups
from orderlake.schemas import EVENT_KEY
from orderlake.streaming.sinks import Stage, for_each_batch

SETTLING_STATUSES = ("paid", "cancelled")
_STAGE = "unpaid_alerts"
_ALERT_SCHEMA = (
    StructType()
    .add("order_id", "string")
    .add("placed_ts", "timestamp")
    .add("deadline", "timestamp")
    .add("batch_id", "long")
)


def find_unsettled_placements(events_df: DataFrame, timeout_minutes: int) -> DataFrame:
    """Return placements with no payment or cancellation between ``placed_ts`` and ``deadline``, inclusive.

    Events are bucketed into periods of ``timeout_minutes``. A placement is settled if the last settlement in its
    period is at or after ``placed_ts``, or the first settlement in the next period is at or before ``deadline``.
    """
    period = period_number("event_time", timeout_minutes * MINUTE)
    event_time = col("event_time")
    stacked_periods = stack(
        lit(2), period, event_time, lit(None), period - 1, lit(None), event_time
    )
    settlements_df = (
        events_df.where(col("status").isin(*SETTLING_STATUSES))
        .select("order_id", stacked_periods.alias("period", "own", "next"))
        .groupBy("order_id", "period")
        .agg(F.max("own").alias("last_own"), F.min("next").alias("first_next"))
    )
    placements_df = events_df.where(col("status") == "placed").select(
        "order_id",
        event_time.alias("placed_ts"),
        timestamp_micros(
            unix_micros(event_time) + timeout_minutes * MICROS_PER_MINUTE
        ).alias("deadline"),
        period.alias("period"),
    )
    is_settled = (col("last_own") >= col("placed_ts")) | (
        col("first_next") <= col("deadline")
    )
    joined_df = join_groups(
        placements_df.distinct(), settlements_df, ["order_id", "period"], "left"
    )
    return joined_df.where(~is_settled.eqNullSafe(True)).select(
        "order_id", "placed_ts", "deadline"
    )


def alert_unpaid_orders(
    lake: Lakehouse, bronze_df: DataFrame, timeout_minutes: int = 30
) -> Stage:
    """Append one alert per unsettled placement once event time passes its deadline plus the allowed lateness.

    Events too old to affect an open deadline are evicted from state, and dropped if they arrive later.
    """
    bronze_df = drop_future_events(bronze_df, lake.settings.streaming.lead_minutes)
    events_df = valid_events(bronze_df, lake.settings.allowed).select(*EVENT_KEY)
    retention_micros = (
        timeout_minutes + lake.settings.streaming.delay_minutes
    ) * MICROS_PER_MINUTE

    def get_state_path(batch_id: int) -> str:
        # Alternate between two directories so a retried batch finds the previous batch's state intact.
        return f"{lake.checkpoint(_STAGE)}/pending/{batch_id % 2}"

    def get_retention_cutoff(df: DataFrame) -> Column:
        max_event_micros = df.agg(F.max(unix_micros("event_time"))).first()[0]
        return timestamp_micros(lit(max_event_micros).cast("long") - retention_micros)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df
        if batch_id > 0:
            state_df = lake.spark.read.schema(events_df.schema).parquet(
                get_state_path(batch_id - 1)
            )
            is_late = col("event_time") < get_retention_cutoff(state_df)
            combined_df = state_df.unionByName(
                batch_df.where(~is_late.eqNullSafe(True))
            )
        cutoff_ts = get_retention_cutoff(combined_df)
        overdue_df = find_unsettled_placements(combined_df, timeout_minutes).where(
            col("placed_ts") < cutoff_ts
        )
        alerts_df = overdue_df.withColumn("batch_id", lit(batch_id).cast("long"))
        lake.unpaid_alerts.replace_partitions(lake.unpaid_alerts.gathered(alerts_df))
        next_state_df = combined_df.where(col("event_time") >= cutoff_ts).distinct()
        next_state_df.write.parquet(get_state_path(batch_id), mode="overwrite")

    lake.unpaid_alerts.create_if_absent(_ALERT_SCHEMA, ["batch_id"])
    return for_each_batch(lake, _STAGE, events_df, process_batch)
