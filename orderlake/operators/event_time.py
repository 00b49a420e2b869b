"""Event-time transformations: deduplication with bounded state, and windowed aggregations.

Spark initialises every stream's watermark to the Unix epoch and drops events at or before it, so an event
from a reset clock would be late even if it arrived first. These transformations shift such events to just
after the epoch internally, and report them at their original event time.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_estimate,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from orderlake.functions import money, sketches
from orderlake.functions.dates import (
    MICROS_PER_MINUTE,
    MINUTE,
    micros_between,
    period_number,
)
from orderlake.schemas import EVENT_KEY, SHARED_ACCOUNTS, SILVER_COLUMNS


def drop_future_events(bronze: DataFrame, max_lead_minutes: int | None) -> DataFrame:
    """Drop events timestamped over ``max_lead_minutes`` (if set) after ingestion. Null timestamps are kept."""
    if max_lead_minutes is None:
        return bronze
    lead_micros = micros_between("ingest_ts", "event_time")
    return bronze.where(
        lead_micros.isNull() | (lead_micros <= max_lead_minutes * MICROS_PER_MINUTE)
    )


def deduplicate_stream(flagged_events: DataFrame, delay_minutes: int) -> DataFrame:
    """Build streaming silver by keeping the first valid occurrence of each event and dropping late data.

    All rows advance the watermark, but only valid rows enter the state store, so an invalid duplicate never
    suppresses a valid event. Appended rows cannot be updated, so ``is_current`` is always true.
    """
    clamped_time = when(
        isnotnull("event_time"), greatest("event_time", timestamp_millis(lit(1)))
    )
    batch_deduped = deduplicate_within_batches(flagged_events, [*EVENT_KEY, "is_valid"])
    watermarked = batch_deduped.withColumn("_clock", clamped_time).withWatermark(
        "_clock", f"{delay_minutes} minutes"
    )
    # Spark pushes a filter below the watermark unless it is a single expression that references the watermark column.
    valid = watermarked.where(when(col("is_valid"), col("_clock")).isNotNull())
    return (
        valid.dropDuplicates([*EVENT_KEY, "_clock"])
        .withColumn("is_current", lit(True))
        .select(*SILVER_COLUMNS)
    )


def deduplicate_within_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch of a few thousand rows, without a shuffle.

    Spark's streaming deduplication has no map-side step, so all duplicates from a stuck producer would be
    shuffled to one task. This reduces them to one per Arrow batch. Only the key columns leave the JVM.
    """

    @arrow_udf("boolean")
    def is_first(*columns: pa.Array) -> pa.Array:
        positions = np.arange(len(columns[0]))
        indexed = pa.table([*columns, positions], [*keys, "position"])
        first_positions = indexed.group_by(keys, use_threads=False).aggregate(
            [("position", "min")]
        )
        return pa.array(np.isin(positions, first_positions["position_min"].to_numpy()))

    return df.where(is_first.asNondeterministic()(*keys))


def aggregate_windows(
    events: DataFrame,
    keys: Sequence[str],
    measures: dict[str, Column],
    minutes: int,
    *,
    slide_minutes: int | None = None,
    delay_minutes: int | None = None,
    per_order: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate batch or streaming events by ``window_start``, ``window_end`` and ``keys``.

    With ``delay_minutes``, a stream closes a window once an event is that far past its end, then evicts its state
    and drops its late events. Otherwise windows stay open indefinitely. With ``per_order``, each order's events in a
    window are pre-aggregated with these expressions, so the measures are computed over one row per order.
    """
    slide = slide_minutes or minutes
    if minutes % slide:
        raise ValueError(f"a window of {minutes} minutes cannot slide by {slide}")
    # Key each sliding window by its last slide interval, and replicate events from earlier intervals into it.
    offset = explode(lit(list(range(0, minutes, slide)))) if slide < minutes else lit(0)
    exploded = events.withColumn("_forward", offset).withColumn(
        "_clock", _add_minutes("event_time", col("_forward"))
    )
    pre_epoch_offset = least(period_number("_clock", slide * MINUTE), lit(0)) * slide
    shifted = exploded.withColumns(
        {"_lag": pre_epoch_offset, "_clock": _add_minutes("_clock", -pre_epoch_offset)}
    )
    if delay_minutes is not None:
        shifted = shifted.withWatermark(
            "_clock", f"{delay_minutes + minutes - slide} minutes"
        )
    window = F.window("_clock", f"{slide} minutes")
    if per_order:
        shifted = shifted.groupBy(window, "_lag", *keys, "order_id").agg(*per_order)
        window = col("window")
    grouped = shifted.groupBy(window, "_lag", *keys)
    return grouped.agg(
        *(measure.alias(name) for name, measure in measures.items())
    ).select(
        _add_minutes("window.end", col("_lag") - minutes).alias("window_start"),
        _add_minutes("window.end", col("_lag")).alias("window_end"),
        *keys,
        *measures,
    )


def window_kpis(
    events: DataFrame, minutes: int = 5, delay_minutes: int | None = None
) -> DataFrame:
    """Aggregate activity per window, country and channel.

    ``orders`` counts events of every status and ``revenue`` sums all their amounts, so an order that is
    placed, paid and cancelled counts three times here but is excluded from daily sales.
    """
    measures = {"orders": count("*"), "revenue": money.total()}
    return aggregate_windows(
        events, ["country", "channel"], measures, minutes, delay_minutes=delay_minutes
    )


def rolling_activity(
    events: DataFrame,
    minutes: int = 15,
    slide_minutes: int = 5,
    delay_minutes: int | None = None,
) -> DataFrame:
    """Aggregate events, placements, payments, cancellations and paid revenue per channel over sliding windows."""
    status = col("status")
    measures = {
        "event_count": count("*"),
        **{name: count_if(status == name) for name in ("placed", "paid", "cancelled")},
        "paid_revenue": money.total(where=status == "paid"),
    }
    return aggregate_windows(
        events,
        ["channel"],
        measures,
        minutes,
        slide_minutes=slide_minutes,
        delay_minutes=delay_minutes,
    )


def order_bursts(
    events: DataFrame,
    min_orders: int,
    minutes: int = 15,
    slide_minutes: int = 5,
    delay_minutes: int | None = None,
) -> DataFrame:
    """Find sliding windows in which a customer placed at least ``min_orders`` distinct orders, with their total amount.

    An order placed repeatedly counts once, at its highest amount. Shared accounts represent many people and are
    excluded. The filter runs before the watermark, so only a later placement by a non-shared account closes a window.
    """
    counts = aggregate_windows(
        events.where(
            (col("status") == "placed") & ~col("customer_id").isin(*SHARED_ACCOUNTS)
        ),
        ["customer_id"],
        {"orders": count("*"), "placed_amount": money.total()},
        minutes,
        slide_minutes=slide_minutes,
        delay_minutes=delay_minutes,
        per_order=[F.max("gross_amount").alias("gross_amount")],
    )
    return counts.where(col("orders") >= min_orders)


def window_reach(
    events: DataFrame, minutes: int = 5, delay_minutes: int | None = None
) -> DataFrame:
    """Estimate distinct customers and orders per window and channel. The input need not be deduplicated."""
    measures = {
        "approx_customers": hll_sketch_estimate(
            sketches.distinct_sketch("customer_id")
        ),
        "approx_orders": hll_sketch_estimate(sketches.distinct_sketch("order_id")),
    }
    return aggregate_windows(
        events, ["channel"], measures, minutes, delay_minutes=delay_minutes
    )


def _add_minutes(timestamp_column: str, minutes: Column) -> Column:
    return timestamp_micros(
        unix_micros(timestamp_column) + minutes.cast("long") * MICROS_PER_MINUTE
    )
