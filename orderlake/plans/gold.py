"""Maintain the gold order aggregates, either by full rebuild or by incrementally restating changed groups."""

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.lakehouse import Lakehouse
from orderlake.operators import marts
from orderlake.operators.changes import apply_changes, filter_to_matching_dates
from orderlake.operators.cleaning import with_load_time
from orderlake.operators.joins import join_groups
from orderlake.schemas import (
    EVENT_DATE_PARTITION_COLUMNS,
    CUSTOMER_VALUE_KEY,
    DAILY_SALES_KEY,
)
from orderlake.sources.layout import Buckets
from orderlake.sources.tables import Table


@dataclass(frozen=True)
class Mart:
    """An aggregate table with one row per ``key``, computed from each order's current event."""

    table: Callable[[Lakehouse], Table]
    key: tuple[str, ...]
    compute: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()
    buckets: Callable[[Lakehouse], Buckets] | None = None

    def store(self, lake: Lakehouse, current_events: DataFrame) -> None:
        buckets = self.buckets and self.buckets(lake)
        self.table(lake).overwrite(
            with_load_time(self.compute(current_events)), self.partition_by, buckets
        )

    def restate(self, lake: Lakehouse, events: DataFrame, changes: DataFrame) -> None:
        """Recompute the groups that a changed order entered or left, and delete those with no remaining orders.

        ``events`` is the event table before ``changes`` are applied. Distinct counts and first order times cannot be
        updated from a delta, so affected groups are recomputed in full. All other rows are unchanged, including their
        ``load_ts``, and partitions without an affected group are not rewritten.
        """
        table = self.table(lake)
        table.recover()
        # A late-arriving event that only adds to an order's history does not affect any aggregate.
        affected_keys = (
            changes.where(col("is_current") | (col("change_type") == "update"))
            .select(*self.key)
            .distinct()
        )
        partitions = table.partitions_of(affected_keys)
        if not partitions:
            return
        if "event_date" in self.key:
            events = filter_to_matching_dates(events, affected_keys, "event_date")
        unchanged = join_groups(
            table.read(partitions), affected_keys, self.key, "left_anti"
        )
        recomputed = with_load_time(
            self.compute(self.members(events, changes, affected_keys))
        )
        table.replace_partitions(
            table.gathered(unchanged.unionByName(recomputed)), partitions
        )

    def members(
        self, events: DataFrame, changes: DataFrame, group_keys: DataFrame
    ) -> DataFrame:
        """Return the current events of the given groups after applying ``changes``. AQE splits skewed groups."""
        before = join_groups(
            events.where("is_current"), group_keys, self.key, "left_semi"
        )
        return apply_changes(before, changes).where("is_current")


DAILY_SALES = Mart(
    attrgetter("daily_sales"),
    DAILY_SALES_KEY,
    marts.daily_sales,
    partition_by=EVENT_DATE_PARTITION_COLUMNS,
)
CUSTOMER_LTV = Mart(
    attrgetter("customer_ltv"),
    CUSTOMER_VALUE_KEY,
    marts.customer_value,
    buckets=Lakehouse.customer_buckets,
)
ALL_MARTS = (DAILY_SALES, CUSTOMER_LTV)
