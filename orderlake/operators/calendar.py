"""Gap filling for monthly metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, make_ym_interval, sequence


def fill_missing_months(
    metrics: DataFrame, keys: Sequence[str], has_activity: Column
) -> DataFrame:
    """Return a row per group and ``month_start``, from the group's first month to the last active month overall.

    A month is active if any row matches ``has_activity``. Missing or null metrics become zero. Keys must not be null.
    """
    last_month = metrics.where(has_activity).select(F.max("month_start")).scalar()
    date_ranges = (
        metrics.groupBy(*keys)
        .agg(F.min("month_start").alias("first"))
        .withColumn("last", last_month)
    )
    months = sequence("first", "last", make_ym_interval(months=lit(1)))
    date_spine = date_ranges.select(explode(months).alias("month_start"), *keys)
    return date_spine.join(metrics, ["month_start", *keys], "left").fillna(0)
