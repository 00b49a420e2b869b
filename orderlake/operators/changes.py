"""Compute the changes an incoming batch makes to a target table, without modifying the table.

The result is a change feed: the table's columns plus ``change_type``. Rows of type ``insert`` and
``update`` are upserts, and ``retract`` marks an existing row that is superseded or deleted. Replaying
events that were already applied produces an empty feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    trunc,
    unix_date,
    when,
)

from orderlake.operators.history import (
    BY_ORDER,
    ORDER_HASH,
    dedup_ordering,
    current_events,
    latest_first_ordering,
    mark_current,
    deduplicate_events,
    with_order_hash,
)
from orderlake.operators.joins import filter_to_matching_keys
from orderlake.schemas import EVENT_KEY


def history_changes(
    silver: DataFrame, events: DataFrame, *, replace_copies: bool = True
) -> DataFrame:
    """Return silver's change feed for valid ``events``: new events, preferred duplicates and ``is_current`` updates.

    With ``replace_copies`` the result matches a full rebuild. Without it, a duplicate never replaces an existing row.
    """
    # Only an order's current row and its rows at an incoming event time can change. Looking up only these
    # keeps the rest of a long history out of the merge and avoids hot keys in the join.
    lookup_keys = events.select(
        "order_id", explode(array("event_time", lit(None))).alias("_instant")
    )
    existing = silver.withColumn(
        "_instant", when(~col("is_current"), col("event_time"))
    )
    matched = filter_to_matching_keys(existing, lookup_keys, ["order_id", "_instant"])

    ordering = dedup_ordering(events) if replace_copies else []
    incoming = deduplicate_events(events).drop(ORDER_HASH)
    ranked = _rank_against_stored(
        matched.withColumnRenamed("is_current", "_was_current"),
        incoming,
        EVENT_KEY,
        ordering,
    )
    flag_update = when(col("is_current") != col("_was_current"), "update")
    marked = mark_current(ranked, among=ranked).withColumn(
        "change_type", coalesce("change_type", flag_update)
    )
    return _to_change_feed(marked, silver)


def order_states(events: DataFrame) -> DataFrame:
    """Build rows for the current-orders table. An order's ``opened_week`` is fixed when it is first written.

    Partitioning by that week means rows never move between partitions, and orders that are still
    being updated are concentrated in the most recent ones.
    """
    orders = current_events(events).drop(ORDER_HASH)
    return orders.withColumns(
        {"is_current": lit(True), "opened_week": trunc("event_date", "week")}
    )


def order_state_changes(
    orders: DataFrame, events: DataFrame, *, replace_copies: bool = True
) -> DataFrame:
    """Return the current-orders change feed for valid ``events``. Stale events are ignored.

    With ``replace_copies`` the result is independent of how events are batched. Without it,
    a duplicate never replaces an existing row.
    """
    incoming = order_states(events)
    matched = orders.join(events.select("order_id").distinct(), "order_id", "left_semi")
    ordering = latest_first_ordering() + (
        dedup_ordering(incoming) if replace_copies else []
    )
    existing_week = F.max(when(col("_stored"), col("opened_week"))).over(
        Window.partitionBy(*BY_ORDER)
    )
    ranked = _rank_against_stored(
        with_order_hash(matched), with_order_hash(incoming), BY_ORDER, ordering
    )
    return _to_change_feed(
        ranked.withColumn("opened_week", coalesce(existing_week, "opened_week")), orders
    )


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``target`` with the change feed applied."""
    upserts = changes.where(col("change_type") != "retract").select(target.columns)
    return upserts.unionByName(
        target.join(
            non_insert_changes(changes).select(*EVENT_KEY), list(EVENT_KEY), "left_anti"
        )
    )


def non_insert_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that may affect an existing row. Inserts always have a new event key."""
    return changes.where(col("change_type") != "insert")


def filter_to_matching_dates(
    df: DataFrame, lookup: DataFrame, date_column: str
) -> DataFrame:
    """Keep rows whose date occurs in ``lookup``. Triggers a job to collect the dates so that scans can skip files.

    One value is collected per partition. Epoch days are used because a bad timestamp can exceed Python's year range.
    """
    epoch_day = unix_date(date_column)
    return df.where(
        epoch_day.isin(
            [row[0] for row in lookup.select(epoch_day).distinct().collect()]
        )
    )


def _rank_against_stored(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    ordering: Sequence[Column],
) -> DataFrame:
    """Set ``change_type`` by ranking each key's incoming and existing rows (two at most). Existing rows win ties."""
    combined = existing.withColumn("_stored", lit(True)).unionByName(
        incoming.withColumn("_stored", lit(False)), allowMissingColumns=True
    )
    window = Window.partitionBy(*keys).orderBy(*ordering, desc("_stored"))
    is_first = lag("_stored").over(window).isNull()
    has_next = lead("_stored").over(window).isNotNull()
    change_type = (
        when(col("_stored"), when(~is_first, "retract"))
        .when(has_next, "update")
        .when(is_first, "insert")
    )
    return combined.withColumn("change_type", change_type)


def _to_change_feed(ranked: DataFrame, target: DataFrame) -> DataFrame:
    return ranked.where(isnotnull("change_type")).select(*target.columns, "change_type")
