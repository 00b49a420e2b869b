"""Audits of late events dropped by the streams, and of the effect of different watermark delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from orderlake.functions import money
from orderlake.functions.dates import MICROS_PER_MINUTE, micros_between
from orderlake.operators.cleaning import valid_events
from orderlake.operators.history import (
    BY_EVENT,
    ORDER_HASH,
    deduplicate_events,
    with_order_hash,
)
from orderlake.operators.joins import join_groups
from orderlake.operators.sequences import with_sequence_columns, running_max
from orderlake.schemas import EVENT_KEY
from orderlake.settings import AllowedValues
from orderlake.sources.scratch import checkpoint_to_table

CANDIDATE_DELAYS = (0, 1, 2, 5, 10, 15, 30, 60, 120)


def estimate_late_drops_by_delay(
    bronze: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    allowed: AllowedValues = AllowedValues(),
) -> DataFrame:
    """For each watermark delay in minutes, estimate the valid rows and amount that streaming silver would drop.

    Rows with the same ``ingest_ts`` form one batch and are compared with the maximum event time of all
    earlier batches, including invalid events.
    """
    batches = bronze.groupBy("ingest_ts").agg(F.max("event_time").alias("newest"))
    prior_max_time = {"clock": running_max(col("newest"))}
    high_water_marks = checkpoint_to_table(
        with_sequence_columns(
            batches, [], ["ingest_ts"], crowded=True, preceding=prior_max_time
        )
    )
    events = join_groups(valid_events(bronze, allowed), high_water_marks, ["ingest_ts"])

    delay_metrics = []
    for delay in delays:
        is_late = micros_between("event_time", "clock") >= delay * MICROS_PER_MINUTE
        metrics = struct(
            lit(delay).alias("delay_minutes"),
            count("*").alias("valid_rows"),
            count_if(is_late).alias("late_rows"),
            money.total(where=is_late).alias("late_amount"),
            try_divide(count_if(is_late), count("*")).alias("late_share"),
        )
        delay_metrics.append(metrics)
    return events.agg(array(*delay_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def find_dropped_events(
    bronze: DataFrame, silver: DataFrame, allowed: AllowedValues = AllowedValues()
) -> DataFrame:
    """Return the valid, deduplicated bronze events that are missing from silver.

    Streams drop late events silently. These rows can be merged into the batch tables like a regular load.
    """
    silver_keys = with_order_hash(silver.select(*EVENT_KEY))
    return (
        deduplicate_events(valid_events(bronze, allowed))
        .join(silver_keys, BY_EVENT, "left_anti")
        .drop(ORDER_HASH)
    )
