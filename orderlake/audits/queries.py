"""Entry points for running each audit against an archive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.audits import landing, lateness, loads, profile
from orderlake.functions.text import FIELD_CASE
from orderlake.lakehouse import Lakehouse
from orderlake.operators.cleaning import with_quality_flags
from orderlake.operators.history import build_order_history
from orderlake.plans.dead_letters import store_dead_letters
from orderlake.schemas import QUALITY_COLUMNS
from orderlake.sources.archive import read, read_bronze, read_valid


def quality_flags(spark: SparkSession, archive: str) -> DataFrame:
    """Return every event, cleaned, with its amount, quality flags and first failure reason. No rows are dropped."""
    return with_quality_flags(read_bronze(spark, archive)).select(
        *FIELD_CASE, "event_time", "gross_amount", *QUALITY_COLUMNS
    )


def landing_parse_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Return the dead-letter table: landing lines that the loader parses, fully or partly, as nulls."""
    lake = Lakehouse.scratch(spark)
    store_dead_letters(lake, read(spark, archive, "landing_lines"))
    return lake.dead_letters.read().drop("landed_at")


def landing_schema_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the fields and types that producers send, to detect what the fixed schema ignores or misparses."""
    return landing.profile_json_fields(read(spark, archive, "landing_lines"))


def bronze_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Count nulls, blanks, distinct values and values changed by cleaning in the bronze text fields."""
    return profile.profile_text_fields(read_bronze(spark, archive))


def duplicate_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate events and flag those with conflicting values."""
    return profile.find_duplicate_events(read_valid(spark, archive))


def approx_heavy_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Find hot order, customer and product keys, such as those from guest accounts or stuck producers."""
    return profile.find_heavy_hitters(read_bronze(spark, archive))


def watermark_delay_sizing(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate how many valid streaming events each candidate watermark delay would drop."""
    return lateness.estimate_late_drops_by_delay(
        read_bronze(spark, archive, "stream_events")
    )


def load_volume_anomalies(
    spark: SparkSession, archive: str, as_of: dt.date = dt.date(2025, 5, 1)
) -> DataFrame:
    """Compare daily row counts with their weekday baseline to detect missing, partial and duplicated loads."""
    return loads.check_load_volumes(read_bronze(spark, archive), as_of)


def day_close_sizing(spark: SparkSession, archive: str) -> DataFrame:
    """Count events still missing after each candidate wait, to help choose when to finalize daily metrics."""
    return loads.count_missing_events_by_wait(read_valid(spark, archive))
