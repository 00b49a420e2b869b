"""Convert revenue to a base currency. The feed has no exchange rates, so they are inferred from product prices."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when, zeroifnull

from orderlake.functions import money
from orderlake.operators.joins import join_groups
from orderlake.operators.quantiles import exact_quantiles
from orderlake.sources.scratch import checkpoint_to_table

_QUARTILES = {
    "rate": Fraction(1, 2),
    "low_rate": Fraction(1, 4),
    "high_rate": Fraction(3, 4),
}


def implied_rates(orders: DataFrame, base: str = "USD") -> DataFrame:
    """Estimate each currency's ``rate`` in units per one unit of ``base``. Expects one event per order.

    Each product sold in both currencies contributes the ratio of its two median prices. The rate is the median
    of those ratios, which makes it robust to bestsellers and price typos. The quartiles ``low_rate`` and
    ``high_rate`` show the spread across ``products``. Currencies that share no product with ``base`` are omitted.
    """
    priced_orders = orders.where(
        money.is_finite("unit_price") & (col("unit_price") > 0)
    )
    median_prices = exact_quantiles(
        priced_orders,
        ["product_id", "currency"],
        "unit_price",
        {"price": Fraction(1, 2)},
    )
    # The window partition size is bounded by the number of allowed currencies.
    base_price = F.max(when(col("currency") == base, col("price"))).over(
        Window.partitionBy("product_id")
    )
    ratios = checkpoint_to_table(
        median_prices.select("currency", (col("price") / base_price).alias("ratio"))
    )
    return exact_quantiles(ratios, ["currency"], "ratio", _QUARTILES).withColumnRenamed(
        "row_count", "products"
    )


def converted_sales(active_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate daily orders and revenue per country in the base currency of ``rates`` (one ``rate`` per currency).

    Each currency's total is converted once and rounded half up to cents. Orders without a rate or a finite amount
    add no revenue and are counted as ``unconverted_orders``.
    """
    group_keys = ["event_date", "country"]
    is_priced = money.has_finite_amount()
    totals = active_orders.groupBy(*group_keys, "currency").agg(
        count("*").alias("orders"),
        count_if(is_priced).alias("priced_orders"),
        money.total(where=is_priced).alias("amount"),
    )
    converted_count = when(isnotnull("rate"), col("priced_orders")).otherwise(0)
    return (
        join_groups(totals, rates.select("currency", "rate"), ["currency"], "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(col("orders") - converted_count).alias("unconverted_orders"),
            (
                zeroifnull(F.sum(F.round(money.cents("amount") / col("rate")))) / 100
            ).alias("revenue"),
        )
    )
