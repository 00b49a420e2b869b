"""Ingestion volume and data quality monitoring for the streaming feed.

These stages count every row, including duplicates and late rows. Checkpointing ensures each is counted exactly once.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderlake.audits.rejects import reject_counts, rejects_exceed
from orderlake.functions.dates import MINUTE, period_start
from orderlake.lakehouse import Lakehouse
from orderlake.operators.cleaning import rejected_rows
from orderlake.streaming.sinks import Stage, append_stream, write_complete_output


def quarantine_rejects(lake: Lakehouse, bronze_df: DataFrame) -> Stage:
    """Append rejected rows to the streaming quarantine table, with their original values and rejection reason."""
    return append_stream(
        lake,
        "quarantine",
        rejected_rows(bronze_df, lake.settings.allowed),
        lake.stream_quarantine,
    )


def count_rejects(
    lake: Lakehouse, bronze_df: DataFrame, alert_threshold: Fraction = Fraction(1, 10)
) -> Stage:
    """Maintain reject counts by reason per window, setting ``alert`` if the reject rate exceeds ``alert_threshold``.

    Windows are based on ``ingest_ts`` because a rejected row may have no usable event time.
    """
    window_start = period_start(
        "ingest_ts", lake.settings.streaming.window_minutes * MINUTE
    ).alias("window_start")
    counts_df = reject_counts(bronze_df, [window_start], lake.settings.allowed)
    return write_complete_output(
        lake,
        "quality",
        counts_df.withColumn("alert", rejects_exceed(alert_threshold)),
        lake.stream_quality,
    )


def count_ingested_rows(lake: Lakehouse, bronze_df: DataFrame) -> Stage:
    """Maintain the ingested row count per ``event_date``. It exceeds the stored count when files are redelivered."""
    counts_df = bronze_df.groupBy("event_date").agg(count("*").alias("rows_read"))
    return write_complete_output(lake, "intake", counts_df, lake.stream_intake)


def build_ingestion_report(lake: Lakehouse) -> DataFrame:
    """Return the stream's ingested row count and silver row count per ``event_date``."""
    silver_counts_df = (
        lake.stream_silver.read()
        .groupBy("event_date")
        .agg(count("*").alias("silver_rows"))
    )
    return (
        lake.stream_intake.read()
        .join(silver_counts_df, "event_date", "left")
        .fillna({"silver_rows": 0})
    )
