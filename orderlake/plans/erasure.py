"""Process erasure requests by masking stored customer ids while preserving all sales totals."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, col, explode, lit, upper, when

from orderlake.functions import money
from orderlake.lakehouse import Lakehouse
from orderlake.operators.joins import join_groups, split_by_possible_match
from orderlake.schemas import CUSTOMER_VALUE_KEY, ERASED_CUSTOMER
from orderlake.session import run_concurrently
from orderlake.sources.tables import Table


def erase_customers(lake: Lakehouse, requests: DataFrame) -> list[Table]:
    """Mask each requested ``customer_id`` in all batch tables that have this column, including change feeds.

    Matching ignores case and leading or trailing spaces, tabs and non-breaking spaces. Null, blank, duplicate and
    unknown requests have no effect. Only affected partitions are rewritten, and their old versions are not retained.
    An interrupted erasure is safe to rerun. Landing files are not modified, so rerun it after every full refresh.

    Returns:
        The tables that may still contain these customer ids: streaming sinks and the raw dead-letter table.
    """
    wanted = (
        requests.select(_spelling().alias("_spelling"))
        .where(col("_spelling") != "")
        .distinct()
    )
    customer_tables = [
        table for table in lake.tables() if "customer_id" in table.layout().schema.names
    ]
    streaming_tables = [table for table in customer_tables if table.is_streamed()]
    run_concurrently(
        lake.spark,
        [
            partial(_mask_customers, lake, table, wanted)
            for table in customer_tables
            if table not in streaming_tables
        ],
    )
    return (
        [*streaming_tables, lake.dead_letters]
        if lake.dead_letters.exists()
        else streaming_tables
    )


def _mask_customers(lake: Lakehouse, table: Table, wanted: DataFrame) -> None:
    def split_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the candidate rows, with actual matches flagged, and the remaining rows, which skip the shuffle."""
        possible_matches, unmatched = split_by_possible_match(
            df.withColumn("_spelling", _spelling()), wanted, ["_spelling"]
        )
        flagged = join_groups(
            possible_matches,
            wanted.withColumn("_requested", lit(True)),
            ["_spelling"],
            "left",
        )
        return flagged.drop("_spelling"), unmatched.drop("_spelling")

    table.recover()
    candidates, _ = split_candidates(table.read())
    matches = candidates.where(
        col("_requested") & (col("customer_id") != ERASED_CUSTOMER)
    )
    # In a table bucketed by customer, masked rows move to another partition.
    old_and_new_ids = explode(array("customer_id", lit(ERASED_CUSTOMER)))
    partitions = table.partitions_of(matches.withColumn("customer_id", old_and_new_ids))

    masked_id = when(col("_requested"), ERASED_CUSTOMER).otherwise(col("customer_id"))
    candidates, unchanged = split_candidates(table.read(partitions))
    masked = candidates.withColumn("customer_id", masked_id).drop("_requested")
    if table == lake.customer_ltv:
        table.replace_partitions(
            table.gathered(_merge_customer_values(unchanged.unionByName(masked))),
            partitions,
        )
    else:
        table.replace_partitions(
            unchanged.unionByName(table.gathered(masked)), partitions
        )


def _merge_customer_values(customer_values: DataFrame) -> DataFrame:
    return customer_values.groupBy(*CUSTOMER_VALUE_KEY).agg(
        F.sum("orders").alias("orders"),
        money.total("lifetime_revenue").alias("lifetime_revenue"),
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.max("load_ts").alias("load_ts"),
    )


def _spelling() -> Column:
    return upper(btrim("customer_id", lit(" \t\u00a0")))
