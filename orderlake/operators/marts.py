"""Order aggregates for the gold tables.

Both expect one row per order (its current event) and exclude cancelled and returned orders. Date, customer
and all other attributes come from that event. Amounts are summed without currency conversion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from orderlake.functions import money
from orderlake.operators.history import is_lost
from orderlake.schemas import CUSTOMER_VALUE_KEY, DAILY_SALES_KEY


def daily_sales(current: DataFrame, by: Sequence[str] = DAILY_SALES_KEY) -> DataFrame:
    """Aggregate orders, distinct customers, units, revenue and average order value.

    Add ``currency`` to ``by`` for a per-currency breakdown.
    """
    active_orders = current.where(~is_lost())
    return active_orders.groupBy(*by).agg(
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("units"),
        money.total().alias("revenue"),
        money.mean().alias("avg_order_value"),
    )


def customer_value(
    current: DataFrame, by: Sequence[str] = CUSTOMER_VALUE_KEY
) -> DataFrame:
    """Aggregate lifetime orders and revenue, including unpaid orders, with the first and last current-event times."""
    active_orders = current.where(~is_lost())
    return active_orders.groupBy(*by).agg(
        count("*").alias("orders"),
        money.total().alias("lifetime_revenue"),
        F.min("event_time").alias("first_order_ts"),
        F.max("event_time").alias("last_order_ts"),
    )
