"""Readers for archives: directories with one Parquet table per feed, used as input by the ``queries`` modules.

====================  ==================================================================
``order_events``      bronze rows of the batch feed
``order_updates``     later batch feed deliveries, which may have additional columns
``stream_events``     bronze rows of the streaming feed
``landing_lines``     raw lines of the batch feed, with source file and landing time
``stream_lines``      raw lines of the streaming feed
``allow_lists``       alternative allowed values, by rule set and field
``erasure_requests``  IDs of customers who requested erasure, exactly as entered
====================  ==================================================================
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.dates import is_before
from orderlake.operators.cleaning import valid_events, with_event_date
from orderlake.sources.tables import UNLIMITED_FILE_AGE_OPTIONS


def read(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table without transformations."""
    return spark.read.parquet(f"{archive}/{name}.parquet")


def read_bronze(
    spark: SparkSession,
    archive: str,
    name: str = "order_events",
    time_zone: str = "UTC",
) -> DataFrame:
    """Read a bronze table and add ``event_date``, which the archive does not store."""
    return with_event_date(read(spark, archive, name), time_zone)


def read_valid(
    spark: SparkSession,
    archive: str,
    name: str = "order_events",
    time_zone: str = "UTC",
) -> DataFrame:
    """Return the cleaned bronze rows that are valid under the default allowlists, including duplicates."""
    return valid_events(read_bronze(spark, archive, name, time_zone))


def split_lines_at_day(
    spark: SparkSession, archive: str, name: str, day: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into those that landed before the start of ``day`` (UTC) and the rest."""
    lines_df = read(spark, archive, name)
    is_before_cutoff = is_before("landed_at", day)
    return lines_df.where(is_before_cutoff), lines_df.where(~is_before_cutoff)


def stream(spark: SparkSession, archive: str, *names: str) -> DataFrame:
    """Stream successive tables of a feed using the last table's schema. New data is read as a single backlog."""
    # The file source requires a directory or glob. A brace glob matches a single file as well as a directory.
    tables = ",".join(f"{name}.parquet" for name in names)
    reader = spark.readStream.schema(read(spark, archive, names[-1]).schema).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(f"{archive}/{{{tables}}}")


def stream_bronze(spark: SparkSession, archive: str) -> DataFrame:
    """Return the streaming feed's bronze rows as a streaming DataFrame."""
    return with_event_date(stream(spark, archive, "stream_events"))
