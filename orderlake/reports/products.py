"""Product reports. There is no product dimension table: names and categories come from events and may conflict."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderlake.functions import money
from orderlake.operators.joins import join_groups
from orderlake.operators.quantiles import exact_quantiles
from orderlake.operators.ranking import top_n_per_group
from orderlake.schemas import SHARED_ACCOUNTS
from orderlake.sources.scratch import checkpoint_to_table

_PRODUCTS_PER_TILE = 256


def build_catalogue(current_events: DataFrame) -> DataFrame:
    """Return each product with its most frequent (name, category) pair. Expects one current event per order.

    ``descriptions`` counts the distinct pairs, and ``agreement`` is the share of orders with the most frequent
    pair. Ties are broken alphabetically, with nulls last.
    """
    variants = current_events.groupBy("product_id", "product_name", "category").agg(
        count("*").alias("orders"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    precedence = struct(
        -col("orders"),
        isnull("product_name"),
        "product_name",
        isnull("category"),
        "category",
    )
    return variants.groupBy("product_id").agg(
        F.min(precedence)["product_name"].alias("product_name"),
        F.min(precedence)["category"].alias("category"),
        F.sum("orders").alias("orders"),
        count("*").alias("descriptions"),
        (F.max("orders") / F.sum("orders")).alias("agreement"),
        F.min("first").alias("first_order_ts"),
        F.max("last").alias("last_order_ts"),
    )


def abc_classes(
    active_orders: DataFrame,
    a_share: Fraction = Fraction(80, 100),
    b_share: Fraction = Fraction(15, 100),
) -> DataFrame:
    """Compute each product's revenue and ABC class per currency.

    Class A contains the bestsellers needed to exceed ``a_share`` of the revenue, class B those needed to exceed
    an additional ``b_share``, and class C the long tail. Products with equal revenue get the same class. The
    thresholds are two revenue-weighted quantiles, which avoids ranking all products in a single task.
    """
    products = (
        active_orders.where(money.has_finite_amount())
        .groupBy("currency", "product_id")
        .agg(count("*").alias("orders"), money.total().alias("revenue"))
    )
    quantiles = {"least_for_a": 1 - a_share, "least_for_b": 1 - a_share - b_share}
    thresholds = exact_quantiles(
        products, ["currency"], "revenue", quantiles, weight=money.cents("revenue")
    )
    revenue = col("revenue")
    abc_class = (
        when(revenue >= col("least_for_a"), "A")
        .when(revenue >= col("least_for_b"), "B")
        .otherwise("C")
    )
    return join_groups(products, thresholds, ["currency"], "left").select(
        *products.columns,
        try_divide(money.cents("revenue"), "row_count").alias("revenue_share"),
        abc_class.alias("abc_class"),
    )


def also_bought(
    active_orders: DataFrame, limit: int = 10, min_support: int = 2
) -> DataFrame:
    """Return each product's top ``limit`` related products, ranked by the Jaccard ``similarity`` of their buyers.

    A pair needs at least ``min_support`` shared buyers. Shared accounts and empty product ids are excluded. Ties are
    broken by product id. Every buyer counts, regardless of basket size.

    The ``min_support - 1`` largest baskets skip pair generation, so a reseller who bought the whole catalogue adds only
    linear cost. Any qualifying pair also occurs in another basket, and these buyers are added to its count afterwards.
    """
    eligible_orders = active_orders.where(
        ~col("customer_id").isin(*SHARED_ACCOUNTS) & (col("product_id") != "")
    )
    purchases = checkpoint_to_table(
        eligible_orders.select("customer_id", "product_id").distinct()
    )
    basket_sizes = (
        purchases.groupBy("customer_id").count().orderBy(desc("count"), "customer_id")
    )
    is_bulk = col("customer_id").isin(
        [basket.customer_id for basket in basket_sizes.take(max(min_support - 1, 0))]
    )
    bulk_buyers = sort_array(collect_list(when(is_bulk, col("customer_id")))).alias(
        "bulk_buyers"
    )
    product_stats = purchases.groupBy("product_id").agg(
        count("*").alias("buyers"), bulk_buyers
    )
    candidates = join_groups(
        purchases.where(~is_bulk),
        product_stats.where(col("buyers") >= min_support),
        ["product_id"],
    )
    items = candidates.select(
        "customer_id", struct(*product_stats.columns).alias("item")
    )

    support = col("count") + size(
        array_intersect("one.bulk_buyers", "other.bulk_buyers")
    )
    pairs = (
        _co_purchase_pairs(checkpoint_to_table(items))
        .groupBy("one", "other")
        .count()
        .where(support >= min_support)
    )
    symmetric_pairs = stack(
        lit(2),
        "one.product_id",
        "other.product_id",
        "other.product_id",
        "one.product_id",
    )
    scored = pairs.select(
        symmetric_pairs.alias("product_id", "other_product_id"),
        support.alias("shared_buyers"),
        (support / (col("one.buyers") + col("other.buyers") - support)).alias(
            "similarity"
        ),
    )
    return top_n_per_group(
        scored,
        ["product_id"],
        [desc("similarity"), asc("other_product_id")],
        limit,
        "similarity_rank",
    )


def _co_purchase_pairs(items: DataFrame) -> DataFrame:
    """Return each customer's unique item pairs. Large baskets are tiled to distribute the self-join across tasks."""
    tile_counts = items.groupBy("customer_id").agg(
        ceil(count("*") / _PRODUCTS_PER_TILE).alias("tiles")
    )
    tiled_items = join_groups(items, tile_counts, ["customer_id"]).withColumn(
        "tile", pmod(xxhash64("item"), "tiles")
    )
    tiles = tiled_items.groupBy("customer_id", "tile", "tiles").agg(
        collect_list("item").alias("items")
    )

    tile_index = explode(sequence(lit(0), col("tiles") - 1))
    row_tiles = tiles.select(
        "customer_id", col("tile").alias("row"), tile_index.alias("column"), "items"
    )
    column_tiles = tiles.select(
        "customer_id", tile_index.alias("row"), col("tile").alias("column"), "items"
    )
    joined = row_tiles.join(
        column_tiles.withColumnRenamed("items", "others"),
        ["customer_id", "row", "column"],
    )
    pairs = joined.select(explode("items").alias("one"), "others").select(
        "one", explode("others").alias("other")
    )
    return pairs.where(col("one.product_id") < col("other.product_id"))
