"""Daily order forecasts per channel, using a linear trend with multiplicative weekly seasonality.

Placements are aggregated by day first, so the windows used for fitting hold only one row per day.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

# Outliers, such as a one-off sale, are clipped to this many standard deviations from the initial fit before refitting.
_OUTLIER_DEVIATIONS = 2.5


def forecast_orders(
    placements: DataFrame, first_day: dt.date, last_day: dt.date, horizon_days: int = 14
) -> DataFrame:
    """Train on ``first_day`` to ``last_day`` and return forecast and actual orders for the next ``horizon_days``.

    ``placements`` must have one row per order. Days without placements count as zero, and only channels with
    placements in the training period are forecast.
    """
    forecast_end = last_day + dt.timedelta(days=horizon_days)
    day = col("event_date")
    daily_counts = (
        placements.where(day.between(first_day, forecast_end))
        .groupBy("channel", day)
        .count()
    )
    channels = daily_counts.groupBy("channel").agg(
        map_from_entries(collect_list(struct(day, "count"))).alias("by_day"),
        F.min(day).alias("first_seen"),
    )
    daily_series = (
        channels.where(col("first_seen") <= last_day)
        .select(
            "channel",
            "by_day",
            explode(sequence(lit(first_day), lit(forecast_end))).alias("event_date"),
        )
        .select("channel", day, zeroifnull(col("by_day")[day]).alias("actual_orders"))
        .withColumns(
            {
                "t": datediff(day, lit(first_day)),
                "known": when(day <= last_day, col("actual_orders")),
            }
        )
    )

    initial_fit = _fit(daily_series)
    observed, fitted = col("known"), col("fitted")
    max_residual = _OUTLIER_DEVIATIONS * stddev_pop(observed - fitted).over(
        Window.partitionBy("channel")
    )
    clipped = when(
        observed.isNotNull(),
        least(greatest(observed, fitted - max_residual), fitted + max_residual),
    )
    forecast = _fit(initial_fit.withColumn("known", clipped)).where(day > last_day)
    return forecast.select(
        "channel",
        day.alias("forecast_date"),
        "actual_orders",
        fitted.alias("forecast_orders"),
    )


def _fit(daily_series: DataFrame) -> DataFrame:
    """Fit trend and seasonality on the days where ``known`` is not null, and set ``fitted`` for every day."""
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", dayofweek("event_date"))
    observed = col("known")

    def fit_linear_trend(values: Column) -> Column:
        slope = zeroifnull(regr_slope(values, "t").over(channel_window))
        mean_t = avg(when(values.isNotNull(), col("t"))).over(channel_window)
        return greatest(
            avg(values).over(channel_window) + slope * (col("t") - mean_t), lit(0.0)
        )

    trend_total = F.sum(when(observed.isNotNull(), col("trend"))).over(weekday_window)
    seasonal_index = coalesce(
        try_divide(F.sum(observed).over(weekday_window), trend_total), lit(1.0)
    )
    return (
        daily_series.withColumn("trend", fit_linear_trend(observed))
        .withColumn("rhythm", seasonal_index)
        .withColumn(
            "fitted",
            fit_linear_trend(try_divide(observed, col("rhythm"))) * col("rhythm"),
        )
    )
