"""Tests for shuffle volume, sorting and per-task load. All rows are synthetic."""

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from orderlake import session
from orderlake.plans.compaction import compact
from orderlake.schemas import EVENT_DATE_PARTITION_COLUMNS
from orderlake.sources import tables
from orderlake.streaming import queries
from tests.support import parse_utc, bronze, list_data_files, event, values

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
ORDERS = [event(f"O{i}", customer_id=f"C{i}") for i in range(300)]


def walk_executed_plan(plan):
    yield plan
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan":
        yield from walk_executed_plan(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from walk_executed_plan(plan.plan())
    for i in range(children.size()):
        yield from walk_executed_plan(children.apply(i))


def whole_rows_shuffled(rows):
    rows.toArrow()
    nodes = walk_executed_plan(rows._jdf.queryExecution().executedPlan())
    full_row_exchanges = [
        node
        for node in nodes
        if node.nodeName() == "Exchange" and "product_name" in node.schemaString()
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in full_row_exchanges
    )


def record_write_metrics(monkeypatch, metric_fn):
    """Patch table writes to record ``metric_fn(rows)`` and return the metric lists, keyed by table path."""
    original_write = tables._write
    metrics_by_path = defaultdict(list)

    def record_and_write(rows, layout, path, *args):
        with session.tuned(rows.sparkSession):
            metrics_by_path[path.removesuffix(".meta/staged")].append(metric_fn(rows))
        original_write(rows, layout, path, *args)

    monkeypatch.setattr(tables, "_write", record_and_write)
    return metrics_by_path


def piece_megabytes(rows):
    spark = rows.sparkSession
    return (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)
        )
        >> 20
    )


def collect_stage_metrics(spark, job):
    """Run ``job`` and return the Spark metrics for each of its stages."""
    spark_context = spark.sparkContext._jsc.sc()
    first_stage_id = spark_context.dagScheduler().nextStageId()
    job()
    spark_context.listenerBus().waitUntilEmpty()
    return list(
        map(
            spark_context.statusStore().lastStageAttempt,
            range(first_stage_id, spark_context.dagScheduler().nextStageId()),
        )
    )


def test_compaction_writes_files_without_sorting(lake):
    lake.bronze.overwrite(bronze(lake.spark, ORDERS), EVENT_DATE_PARTITION_COLUMNS)
    compact(lake.bronze)
    lake.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    last_write_plan = (
        lake.spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in last_write_plan and not re.search(
        r"\bSort\b", last_write_plan
    )
    assert lake.bronze.read().count() == len(ORDERS)


def test_cluster_writes_use_64_mb_advisory_partition_size(lake, monkeypatch):
    monkeypatch.setattr(session, "runs_on_one_machine", lambda _: False)
    advisory_sizes_mb = record_write_metrics(monkeypatch, piece_megabytes)
    lake.bronze.overwrite(bronze(lake.spark, ORDERS), EVENT_DATE_PARTITION_COLUMNS)
    lake.bronze.append(
        bronze(lake.spark, ORDERS).withColumn("coupon_code", lit("NEW")), widen=True
    )
    assert advisory_sizes_mb[lake.bronze.path] == [64, 64]


def test_rewriting_date_partition_with_its_own_rows_does_not_shuffle_them(
    lake, monkeypatch
):
    lake.stream_bronze.overwrite(
        bronze(lake.spark, ORDERS), EVENT_DATE_PARTITION_COLUMNS
    )
    shuffled_row_counts = record_write_metrics(monkeypatch, whole_rows_shuffled)
    lake.stream_bronze.replace_partitions(lake.stream_bronze.read())
    assert sum(
        shuffled_row_counts[lake.stream_bronze.path]
    ) == 0 and lake.stream_bronze.read().count() == len(ORDERS)


def test_tables_are_compressed_with_zstd(lake):
    lake.bronze.overwrite(bronze(lake.spark, ORDERS), EVENT_DATE_PARTITION_COLUMNS)
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(lake.bronze.path)
    }
    assert codecs == {"ZSTD"}
