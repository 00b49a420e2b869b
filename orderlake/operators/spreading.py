"""Repartition events by date so that deduplication and the write share a single shuffle."""

import math
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from orderlake.functions.dates import calendar_date
from orderlake.schemas import EVENT_KEY
from orderlake.sources.layout import Buckets

TASK = "_task"
ROWS_PER_TASK = 300_000
# Above this many duplicates of one event, an extra shuffle to reduce them first is worth the cost.
FLOOD_ROWS = 20_000

_SLOTS = 64


@dataclass(frozen=True)
class DateSpread:
    """Assigns each task a contiguous range of dates and buckets. Small buckets stay whole; large ones are hash-split.

    The task depends only on the event key, so duplicates are always co-located. Row counts only affect load balancing.
    """

    time_zone: str
    buckets: Buckets
    rows_by_day: dict[int, int]
    is_flooded: bool

    @classmethod
    def of(cls, events: DataFrame, time_zone: str, buckets: Buckets) -> "DateSpread":
        """Count valid events in one job that collects a row per date. An oversized hash slot indicates a hot key."""
        day = unix_date(calendar_date("event_time", time_zone))
        slot = pmod(xxhash64(*EVENT_KEY), lit(_SLOTS))
        slot_counts = events.groupBy(day.alias("day"), slot).count()
        day_stats = sorted(
            slot_counts.groupBy("day").agg(F.sum("count"), F.max("count")).collect()
        )
        has_hot_key = any(
            max_slot_rows - row_count / _SLOTS > FLOOD_ROWS
            for _, row_count, max_slot_rows in day_stats
        )
        return cls(
            time_zone,
            buckets,
            {epoch_day: row_count for epoch_day, row_count, _ in day_stats},
            has_hot_key,
        )

    def tasks(self, spark: SparkSession) -> int:
        return max(
            math.ceil(sum(self.rows_by_day.values()) / ROWS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )

    def shuffle_options(self, spark: SparkSession) -> dict[str, str]:
        """Return options giving other shuffles of these events at least as many partitions. AQE coalesces small ones."""
        num_partitions = max(
            self.tasks(spark), int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
        )
        return {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            )
        }

    def deal(self, events: DataFrame) -> DataFrame:
        """Repartition the events and add their partition id as ``TASK``. The task count scales with the row count."""
        spark = events.sparkSession
        counts = list(self.rows_by_day.values())
        *offsets, total_rows = accumulate(counts, initial=0)
        num_tasks = self.tasks(spark)
        columns = {"_day": list(self.rows_by_day), "_start": offsets, "_rows": counts}
        day_stats = spark.createDataFrame(
            pa.table(
                {name: pa.array(values, pa.int64()) for name, values in columns.items()}
            )
        )

        rows_per_bucket = col("_rows") / self.buckets.count
        num_splits = ceil(rows_per_bucket / ROWS_PER_TASK)
        split_id = pmod(xxhash64(*EVENT_KEY), num_splits)
        position = (
            col("_start")
            + (self.buckets.number() + split_id / num_splits) * rows_per_bucket
        )
        task_id = coalesce(
            floor(position * num_tasks / max(total_rows, 1)), lit(0)
        ).cast("int")
        dated_events = events.withColumn(
            "_day", unix_date(calendar_date("event_time", self.time_zone))
        )
        assigned = dated_events.join(broadcast(day_stats), "_day", "left").select(
            *events.columns, task_id.alias(TASK)
        )
        return assigned.repartitionById(num_tasks, TASK)
