"""Consistency checks across the stored layers, which should agree after any completed run.

Layers are published one at a time, so an interrupted run or a settings change can leave them inconsistent.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    xxhash64,
)

from orderlake.functions import money
from orderlake.operators import marts
from orderlake.operators.cleaning import valid_events
from orderlake.operators.history import (
    select_business_columns,
    mark_current,
    deduplicate_events,
)
from orderlake.schemas import (
    CUSTOMER_VALUE_KEY,
    DAILY_SALES_KEY,
    EVENT_KEY,
    MATERIAL_FIELDS,
)
from orderlake.settings import AllowedValues


def check_layers(
    bronze: DataFrame,
    silver: DataFrame,
    daily_sales: DataFrame,
    customer_ltv: DataFrame,
    allowed: AllowedValues = AllowedValues(),
) -> DataFrame:
    """Return one row per check, with the number of events, rows or groups ``checked`` and of ``violations``.

    ``silver_events``: silver contains exactly the valid, deduplicated bronze events, once each, with matching values.
    ``current_flags``: a silver row is current if and only if it is the latest for its order.
    ``daily_sales`` and ``customer_ltv``: each group is stored once and matches the aggregates computed from silver.
    """
    flags = mark_current(
        silver.select(*EVENT_KEY, col("is_current").alias("stored")), among=silver
    )
    current = silver.where("is_current")
    deduplicated = deduplicate_events(
        select_business_columns(valid_events(bronze, allowed))
    )
    checks = {
        "silver_events": _compare_by_key(
            deduplicated.select(*EVENT_KEY, *MATERIAL_FIELDS), silver, EVENT_KEY
        ),
        "current_flags": _tally(flags, col("stored").eqNullSafe(col("is_current"))),
        "daily_sales": _compare_by_key(
            marts.daily_sales(current), daily_sales, DAILY_SALES_KEY
        ),
        "customer_ltv": _compare_by_key(
            marts.customer_value(current), customer_ltv, CUSTOMER_VALUE_KEY
        ),
    }
    labeled_results = (
        result.select(lit(name).alias("check_name"), "*")
        for name, result in checks.items()
    )
    return reduce(DataFrame.union, labeled_results)


def summarize_published_tables(
    spark: SparkSession, root: str, table_format: str
) -> DataFrame:
    """Return row count, distinct date count and revenue for the four batch tables, read by path and format only."""
    date_count = count_distinct("event_date")
    null_count = lit(None).cast("long")
    null_revenue = lit(None).cast("double")
    metrics_by_table = {
        "bronze/orders": (date_count, null_revenue),
        "silver/orders": (date_count, money.total()),
        "gold/daily_sales": (date_count, money.total("revenue")),
        "gold/customer_ltv": (null_count, money.total("lifetime_revenue")),
    }
    summaries = (
        spark.read.load(f"{root}/{path}", table_format).agg(
            lit(path), count("*"), *metrics
        )
        for path, metrics in metrics_by_table.items()
    )
    return reduce(DataFrame.union, summaries).toDF(
        "table_path", "row_count", "event_dates", "revenue"
    )


def _compare_by_key(
    expected: DataFrame, actual: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count keys and mismatches. A key matches if it is expected, stored once, and has the same hash on both sides."""
    row_hash = xxhash64(*expected.columns, *map(isnull, expected.columns)).alias(
        "content"
    )
    combined = expected.select(*key, row_hash, lit(False).alias("stored")).union(
        actual.select(*key, row_hash, lit(True))
    )
    is_match = (
        ~bool_and("stored")
        & (count_if("stored") == 1)
        & (F.min("content") == F.max("content"))
    )
    return _tally(
        combined.groupBy(*key).agg(is_match.alias("is_sound")), col("is_sound")
    )


def _tally(df: DataFrame, is_valid: Column) -> DataFrame:
    return df.agg(count("*").alias("checked"), count_if(~is_valid).alias("violations"))
