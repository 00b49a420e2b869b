"""Queries that train each model on an archive's batch feed. Forecasts are returned alongside actuals."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.dates import is_before
from orderlake.lakehouse import Lakehouse
from orderlake.models.demand import forecast_orders
from orderlake.models.order_loss import LossModel, labelled_placements
from orderlake.models.outcomes import outcome_probabilities
from orderlake.operators.history import active_orders, placements
from orderlake.sources.archive import read_valid
from orderlake.sources.scratch import checkpoint_to_table


def order_outcome_probabilities(spark: SparkSession, archive: str) -> DataFrame:
    """Return the probability that an order ends delivered, cancelled, returned or stalled, per product and status."""
    return outcome_probabilities(read_valid(spark, archive))


def order_loss_prediction(
    spark: SparkSession, archive: str, cutoff: dt.date = dt.date(2025, 3, 15)
) -> DataFrame:
    """Train and save a model on orders placed before ``cutoff``, then score those placed on or after it."""
    folder = Lakehouse.scratch(spark).model_folder(f"order_loss/{cutoff}")
    orders = checkpoint_to_table(labelled_placements(read_valid(spark, archive)))
    LossModel.fit(orders.where(is_before("event_time", cutoff))).save(folder)
    scored = LossModel.load(spark, folder).score(
        orders.where(~is_before("event_time", cutoff))
    )
    return scored.select(
        "order_id", col("event_time").alias("placed_ts"), "lost", "loss_score"
    )


def daily_demand_forecast(
    spark: SparkSession,
    archive: str,
    first_day: dt.date = dt.date(2025, 1, 1),
    last_day: dt.date = dt.date(2025, 4, 16),
) -> DataFrame:
    """Return forecast and actual daily placements per channel for the two weeks after the training period."""
    return forecast_orders(placements(read_valid(spark, archive)), first_day, last_day)
