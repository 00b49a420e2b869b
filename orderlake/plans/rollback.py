"""Roll back a bad load from the bronze, silver and gold layers."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderlake.functions.dates import is_before
from orderlake.lakehouse import Lakehouse
from orderlake.operators.cleaning import valid_events
from orderlake.operators.history import build_order_history
from orderlake.operators.joins import filter_to_matching_keys
from orderlake.plans.gold import ALL_MARTS
from orderlake.plans.merge import apply_feed
from orderlake.schemas import EVENT_KEY


def roll_back_load(lake: Lakehouse, load_date: dt.date) -> DataFrame:
    """Remove the rows loaded on a UTC date from bronze, rebuild their orders in silver and restate both gold tables.

    Duplicates superseded by a removed row are restored, and an order may revert to an earlier event or be deleted.
    Bronze is updated last, so an interrupted rollback is safe to rerun. Landing files are not modified: remove them
    too, or a later run may ingest them again.

    Returns:
        The change feed, where ``effect`` is the action applied to the event: ``delete``, ``replace`` or ``promote``.
    """
    lake.bronze.recover()
    lake.silver.recover()
    bronze = lake.bronze.read()
    allowed = lake.settings.allowed
    is_rolled_back = _is_loaded_on("ingest_ts", load_date)
    order_ids = valid_events(bronze.where(is_rolled_back), allowed).select("order_id")
    before = filter_to_matching_keys(
        lake.silver.read_buckets_of(order_ids), order_ids, ["order_id"]
    )
    remaining = filter_to_matching_keys(
        valid_events(bronze.where(~is_rolled_back), allowed), order_ids, ["order_id"]
    )
    lake.rolled_back.overwrite(
        _build_rollback_changes(before, build_order_history(remaining), load_date)
    )
    apply_feed(lake, lake.silver, lake.rolled_back.read(), ALL_MARTS)

    partitions = lake.bronze.partitions_of(bronze.where(is_rolled_back))
    lake.bronze.replace_partitions(
        lake.bronze.read(partitions).where(~is_rolled_back), partitions
    )
    return lake.rolled_back.read()


def _build_rollback_changes(
    before: DataFrame, after: DataFrame, load_date: dt.date
) -> DataFrame:
    """Emit each changed event's pre-image as ``retract`` and, unless it was deleted, its post-image as ``update``."""
    pre_images = before.select(*EVENT_KEY, struct(*after.columns).alias("old"))
    joined = pre_images.join(
        after.select(*EVENT_KEY, struct("*").alias("new")), list(EVENT_KEY), "left"
    )
    effect = (
        when(isnull("new"), "delete")
        .when(_is_loaded_on("old.ingest_ts", load_date), "replace")
        .when(col("new.is_current") & ~col("old.is_current"), "promote")
    )
    row_images = explode(create_map(lit("retract"), "old", lit("update"), "new")).alias(
        "change_type", "event"
    )
    changes = (
        joined.withColumn("effect", effect)
        .where(isnotnull("effect"))
        .select(row_images, "effect")
    )
    return changes.where(isnotnull("event")).select("event.*", "change_type", "effect")


def _is_loaded_on(ts_col: str, day: dt.date) -> Column:
    return (
        isnotnull(ts_col)
        & ~is_before(ts_col, day)
        & is_before(ts_col, day + dt.timedelta(days=1))
    )
