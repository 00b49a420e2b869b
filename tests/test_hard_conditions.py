"""Check that results stay correct and partitions stay balanced under data skew and task failures."""

import pytest
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from orderlake.operators.cleaning import valid_events
from orderlake.operators.history import build_order_history
from orderlake.operators.sequences import SKEW_THRESHOLD_ROWS
from orderlake.plans.gold import CUSTOMER_LTV
from orderlake.schemas import EVENT_DATE_PARTITION_COLUMNS
from orderlake.session import run_concurrently, tuned
from orderlake.streaming.sinks import append_stream
from orderlake.streaming.supervisor import run_until_caught_up
from tests.support import (
    BronzeTestStream,
    bronze,
    event,
    losing_first_attempts,
    get_physical_plan,
    values,
)

BURST_ROWS = SKEW_THRESHOLD_ROWS + 10_000


@pytest.fixture
def burst(spark):
    """Build one hot-key order whose events all occur within a second, plus one normal order."""
    exploded_df = bronze(spark, [event("BUSY")]).withColumn(
        "step", explode(sequence(lit(1), lit(BURST_ROWS)))
    )
    hot_key_df = exploded_df.withColumn(
        "event_time", timestamp_micros(unix_micros("event_time") + col("step"))
    ).drop("step")
    return valid_events(
        hot_key_df.union(bronze(spark, [event("A"), event("A", "paid", "13:00")]))
    )


def get_max_partition_rows(df):
    return max(
        values(
            df.groupBy(spark_partition_id()).agg(count("is_current").alias("rows")),
            "rows",
        )
    )


def test_silver_distributes_skewed_order_across_partitions(as_if_large, burst):
    silver_df = build_order_history(burst).cache()
    assert get_max_partition_rows(silver_df) < BURST_ROWS / 4
    assert values(silver_df.where("is_current"), "order_id") == ["A", "BUSY"]
    silver_df.unpersist()


def test_recomputing_skewed_customer_uses_skew_join(as_if_large, lake):
    spark, num_orders = lake.spark, 40_000
    orders_df = spark.range(num_orders, numPartitions=8).select(
        *(
            lit(value).alias(name)
            for name, value in event().items()
            if name not in ("order_id", "customer_id")
        ),
        col("id").cast("string").alias("order_id"),
        when(col("id") % 10 > 0, "CU-GUEST")
        .otherwise(col("id").cast("string"))
        .alias("customer_id"),
        lit(20.0).alias("gross_amount"),
        lit(True).alias("is_current"),
    )
    CUSTOMER_LTV.store(lake, orders_df)
    changes_df = orders_df.where("order_id = '1'").withColumn(
        "change_type", lit("retract")
    )
    # Scale the AQE partition size thresholds down to match this small input.
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with tuned(spark, skew_conf):
        affected_orders_df = CUSTOMER_LTV.members(
            orders_df, changes_df, changes_df.select(*CUSTOMER_LTV.key).distinct()
        )
        assert len(affected_orders_df.toArrow()) == 0.9 * num_orders - 1
        assert "SortMergeJoin(skew=true) [coalesce(customer_id" in get_physical_plan(
            affected_orders_df
        )
        CUSTOMER_LTV.restate(lake, orders_df, changes_df)
    assert values(
        lake.customer_ltv.read().where("orders > 1"), "customer_id", "orders"
    ) == [("CU-GUEST", 35_999)]


def test_output_of_failed_task_attempts_is_not_visible(spark, lake, tmp_path):
    rows = [event("A"), event("B", time="2025-03-11")]
    lake.bronze.create_if_absent(bronze(spark, []).schema)
    lake.bronze.append(losing_first_attempts(bronze(spark, rows)))

    source = BronzeTestStream(spark, tmp_path)
    source.deliver(*rows)
    run_until_caught_up(
        append_stream(
            lake,
            "bronze",
            losing_first_attempts(source.stream),
            lake.stream_bronze,
            EVENT_DATE_PARTITION_COLUMNS,
        )
    )
    assert (
        values(lake.bronze.read(), "order_id")
        == values(lake.stream_bronze.read(), "order_id")
        == ["A", "B"]
    )


def test_concurrent_job_failure_is_raised_after_other_jobs_finish(spark, lake):
    def fail():
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, [fail, lambda: lake.bronze.overwrite(spark.range(3))])
    assert lake.bronze.read().count() == 3
