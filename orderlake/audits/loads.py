"""Completeness checks for daily loads: row volumes and late-arriving events."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_distinct,
    date_sub,
    datediff,
    dayofweek,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    when,
    zeroifnull,
)

from orderlake.functions.dates import calendar_date
from orderlake.schemas import EVENT_KEY

CANDIDATE_WAIT_DAYS = (0, 1, 2, 3, 5, 7, 14)


def check_load_volumes(
    bronze: DataFrame,
    as_of: dt.date,
    weeks: int = 4,
    factor: float = 1.4,
    time_zone: str = "UTC",
) -> DataFrame:
    """Return the row count and a ``verdict`` for each day from the first load to the start of ``as_of``.

    Demand has weekly seasonality, so the baseline ``usual_rows`` is the same-weekday median over the prior ``weeks``.
    A day is ``missing`` if it has no rows, ``low`` or ``high`` if it differs from the baseline by a ratio above
    ``factor``, and ``normal`` otherwise. The default factor is midway between a normal load and a doubled or halved
    one. Loads in the first week have no baseline and are ``unjudged``.
    """
    loads = bronze.groupBy(
        calendar_date("ingest_ts", time_zone).alias("load_date")
    ).count()
    last_day = greatest(F.max("load_date"), date_sub(lit(as_of), 1))
    date_spine = loads.select(
        explode(sequence(F.min("load_date"), last_day)).alias("load_date")
    )
    daily_counts = date_spine.join(loads, "load_date", "left").select(
        "load_date", zeroifnull("count").alias("row_count")
    )

    lookback_window = (
        Window.partitionBy(dayofweek("load_date"))
        .orderBy("load_date")
        .rowsBetween(-weeks, -1)
    )
    prior_counts = array_sort(collect_list("row_count").over(lookback_window))
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(row_count == 0, "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
    )
    with_baseline = daily_counts.withColumn(
        "usual_rows", get(prior_counts, (size(prior_counts) / 2).cast("int"))
    )
    return with_baseline.withColumn(
        "verdict", status.when(baseline.isNull(), "unjudged").otherwise("normal")
    )


def count_missing_events_by_wait(
    events: DataFrame,
    wait_days: Sequence[int] = CANDIDATE_WAIT_DAYS,
    time_zone: str = "UTC",
) -> DataFrame:
    """For each wait in days, count the valid events a report would miss if it finalized their date after that wait.

    ``incomplete_dates`` counts dates with missing events. An event's arrival time is that of its earliest valid record.
    """
    arrivals = events.groupBy(*EVENT_KEY, "event_date").agg(
        F.min("ingest_ts").alias("arrived")
    )
    days_late = datediff(calendar_date("arrived", time_zone), "event_date").alias(
        "days_late"
    )
    counts = (
        arrivals.groupBy("event_date", days_late)
        .count()
        .withColumn("wait_days", explode(lit(list(wait_days))))
    )

    is_missing = col("days_late") > col("wait_days")
    missing_count = F.sum(when(is_missing, col("count")).otherwise(0))
    return counts.groupBy("wait_days").agg(
        F.sum("count").alias("event_count"),
        missing_count.alias("missing_events"),
        (missing_count / F.sum("count")).alias("missing_share"),
        count_distinct(when(is_missing, col("event_date"))).alias("incomplete_dates"),
    )
