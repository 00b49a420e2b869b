"""Row-level cleaning and validation of raw events, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, isnotnull

from orderlake.functions import rules
from orderlake.functions.dates import calendar_date
from orderlake.functions.money import line_amount
from orderlake.functions.text import FIELD_CASE, cleaned
from orderlake.schemas import BRONZE_COLUMNS
from orderlake.settings import AllowedValues


def to_bronze(raw_events: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``event_date`` and an ``ingest_ts`` that is constant within each run or micro-batch."""
    return with_event_date(
        raw_events.withColumn("ingest_ts", current_timestamp()), time_zone
    )


def with_event_date(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``event_date`` and select the bronze columns in schema order, followed by any extra columns."""
    extra_columns = [name for name in df.columns if name not in BRONZE_COLUMNS]
    return df.withColumn("event_date", calendar_date("event_time", time_zone)).select(
        *BRONZE_COLUMNS, *extra_columns
    )


def with_load_time(df: DataFrame) -> DataFrame:
    return df.withColumn("load_ts", current_timestamp())


def clean_events(bronze: DataFrame) -> DataFrame:
    """Normalise text fields and add ``gross_amount``."""
    return bronze.withColumns(
        {
            **{field: cleaned(field) for field in FIELD_CASE},
            "gross_amount": line_amount(),
        }
    )


def with_quality_flags(
    bronze: DataFrame, allowed: AllowedValues = AllowedValues()
) -> DataFrame:
    """Clean every row and add its quality flags and first failure reason."""
    return clean_events(bronze.withColumns(rules.verdict_columns(allowed)))


def valid_events(
    bronze: DataFrame, allowed: AllowedValues = AllowedValues()
) -> DataFrame:
    """Return the cleaned rows that pass every quality rule, including duplicates.

    The rules are evaluated on the raw columns, which allows predicate pushdown to the Parquet scan.
    """
    return clean_events(
        accepted_rows(bronze, allowed).withColumns(rules.passing_verdict())
    )


def with_reject_reason(
    bronze: DataFrame, allowed: AllowedValues = AllowedValues()
) -> DataFrame:
    """Add ``reject_reason`` to the raw rows. It is null for valid rows."""
    return bronze.withColumn("reject_reason", rules.reject_reason(allowed))


def rejected_rows(
    bronze: DataFrame, allowed: AllowedValues = AllowedValues()
) -> DataFrame:
    return with_reject_reason(bronze, allowed).where(isnotnull("reject_reason"))


def accepted_rows(
    bronze: DataFrame, allowed: AllowedValues = AllowedValues()
) -> DataFrame:
    """Return the valid rows without cleaning them."""
    return bronze.where(rules.all_of(rules.requirements(allowed).values()))
