"""Business report entry points. Each runs on the batch feed of an archive."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.lakehouse import Lakehouse
from orderlake.operators.history import current_events, active_orders, placements
from orderlake.reports import currencies, ledger, products
from orderlake.sources.archive import read_valid
from orderlake.sources.scratch import checkpoint_to_table

MONTH_CLOSES = tuple(dt.date(2025, month, 1) for month in (2, 3, 4, 5))


def implied_exchange_rates(
    spark: SparkSession, archive: str, base: str = "USD"
) -> DataFrame:
    """Infer exchange rates from the prices of products sold in multiple currencies."""
    return currencies.implied_rates(active_orders(read_valid(spark, archive)), base)


def daily_sales_converted(
    spark: SparkSession, archive: str, base: str = "USD"
) -> DataFrame:
    """Return daily revenue per country, converted to ``base`` at the implied rates so countries can be compared."""
    columns = (
        "event_date",
        "country",
        "product_id",
        "currency",
        "unit_price",
        "gross_amount",
    )
    orders = checkpoint_to_table(
        active_orders(read_valid(spark, archive)).select(*columns)
    )
    return currencies.converted_sales(orders, currencies.implied_rates(orders, base))


def revenue_ledger(spark: SparkSession, archive: str) -> DataFrame:
    """Return booked, adjusted and reversed revenue per ingestion date and currency."""
    return ledger.revenue_ledger(read_valid(spark, archive))


def product_catalogue(spark: SparkSession, archive: str) -> DataFrame:
    """Derive a product dimension with each product's most frequent name and category, and their agreement rate."""
    return products.build_catalogue(current_events(read_valid(spark, archive)))


def product_abc_classes(spark: SparkSession, archive: str) -> DataFrame:
    """Assign each product an ABC class by its share of revenue per currency, for inventory planning."""
    return products.abc_classes(active_orders(read_valid(spark, archive)))


def customers_also_bought(spark: SparkSession, archive: str) -> DataFrame:
    """Return each product's top ten related products by buyer overlap, for cross-selling."""
    return products.also_bought(active_orders(read_valid(spark, archive)))
