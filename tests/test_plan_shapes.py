"""Tests for the physical plan properties that let jobs scale to large and skewed inputs."""

import re

import pytest

from orderlake.audits import queries as audits
from orderlake.operators.history import active_orders, build_order_history
from orderlake.reports import queries as reports
from orderlake.sources.archive import read_valid
from tests.support import get_physical_plan

LAZY_QUERIES = [
    query
    for module in (audits, reports)
    for query in vars(module).values()
    if getattr(query, "__module__", None) == module.__name__
]


def find_shuffle_keys(plan):
    return re.findall(r"Exchange (?:hash|range)partitioning\((.*?)\)", plan)


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_queries_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    spark, odd_archive, as_if_large, query
):
    plan = get_physical_plan(query(spark, odd_archive))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|EvalPython", plan
    )


def test_active_orders_uses_one_shuffle_with_map_side_group_limit(spark, odd_archive):
    plan = get_physical_plan(active_orders(read_valid(spark, odd_archive)))
    assert len(find_shuffle_keys(plan)) == 1
    assert re.search(
        r"Exchange hashpartitioning\(_order_hash#\w+, order_id.*\n.*WindowGroupLimit.*Partial",
        plan,
    )


def test_order_history_uses_three_shuffles_and_two_map_side_group_limits(
    spark, odd_archive, as_if_large
):
    plan = get_physical_plan(build_order_history(read_valid(spark, odd_archive)))
    assert len(find_shuffle_keys(plan)) == 3
    assert len(re.findall(r"WindowGroupLimit.*Partial", plan)) == 2


def test_scan_pushes_down_quality_filters_and_prunes_columns(spark, odd_archive):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = get_physical_plan(read_valid(spark, odd_archive).select("order_id"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: (.*)", plan
    ).groups()
    assert (
        "GreaterThanOrEqual(quantity,1)" in pushed_filters
        and "IsNotNull(event_time)" in pushed_filters
    )
    assert "product_name" not in read_schema and "source_file" not in read_schema
