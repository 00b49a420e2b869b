"""Batch job entry points. Each runs on an archive in a scratch lakehouse and returns the data it wrote."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.audits.consistency import summarize_published_tables
from orderlake.functions import money
from orderlake.functions.dates import is_before
from orderlake.lakehouse import Lakehouse
from orderlake.operators.history import (
    select_business_columns,
    current_events,
    deduplicate_events,
)
from orderlake.operators.joins import join_groups
from orderlake.plans import dead_letters
from orderlake.plans.compaction import compact
from orderlake.plans.erasure import erase_customers
from orderlake.plans.gold import CUSTOMER_LTV, DAILY_SALES
from orderlake.plans.rollback import roll_back_load
from orderlake.schemas import EVENT_DATE_PARTITION_COLUMNS, EVENT_KEY, QUALITY_COLUMNS
from orderlake.settings import AllowedValues, Settings, StorageSettings
from orderlake.sources.archive import read, read_bronze, read_valid, split_lines_at_day
from orderlake.sources.scratch import checkpoint_to_table
from orderlake.sources.synthetic import generate_events
from orderlake.streaming.scheduled import load_new_files, refresh_incrementally

EXTENDED_ALLOWED_VALUES = AllowedValues().widened(
    status=["on_hold"], channel=["phone", "kiosk"], currency=["GBP", "CAD"]
)


def daily_sales_rebuild(
    spark: SparkSession, archive: str, time_zone: str = "UTC"
) -> DataFrame:
    """Rebuild daily sales by country, category and channel, excluding currently cancelled or returned orders."""
    lake = Lakehouse.scratch(spark, Settings(time_zone=time_zone))
    DAILY_SALES.store(
        lake, current_events(read_valid(spark, archive, time_zone=time_zone))
    )
    return lake.daily_sales.read().drop("load_ts")


def daily_sales_local_zone(
    spark: SparkSession, archive: str, time_zone: str = "Europe/Berlin"
) -> DataFrame:
    """Rebuild daily sales using dates in a local time zone, accounting for daylight saving time."""
    return daily_sales_rebuild(spark, archive, time_zone)


def customer_ltv_rebuild(spark: SparkSession, archive: str) -> DataFrame:
    """Rebuild lifetime orders and revenue per customer and country, excluding cancelled and returned orders."""
    lake = Lakehouse.scratch(spark)
    CUSTOMER_LTV.store(lake, current_events(read_valid(spark, archive)))
    return lake.customer_ltv.read().drop("load_ts")


def bronze_append_new_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Append a batch to bronze with schema evolution and return the table. New columns are null for existing rows."""
    bronze = Lakehouse.scratch(spark).bronze
    bronze.overwrite(read_bronze(spark, archive), EVENT_DATE_PARTITION_COLUMNS)
    bronze.append(read_bronze(spark, archive, "order_updates"), widen=True)
    return bronze.read()


def dead_letter_repair(spark: SparkSession, archive: str) -> DataFrame:
    """Repair landing lines whose type mismatches have an unambiguous fix, and return the replayed events."""
    lake = Lakehouse.scratch(spark)
    dead_letters.store_dead_letters(lake, read(spark, archive, "landing_lines"))
    return dead_letters.land_repairs(lake)
