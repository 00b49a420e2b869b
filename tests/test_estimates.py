"""Check that approximate aggregates stay within their stated error bounds of the exact results."""

import bisect
import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from orderlake.audits.profile import find_heavy_hitters
from orderlake.audits.queries import approx_heavy_keys
from orderlake.operators.event_time import window_reach
from orderlake.sources.archive import read
from tests.support import (
    INFINITY,
    NAN,
    parse_utc,
    bronze,
    event,
    collect_records,
    make_valid_df,
)

WINDOW = dt.timedelta(minutes=5)


@pytest.fixture(scope="module")
def many_orders():
    """Generate enough orders that the sketches cannot retain every value."""
    rng = random.Random(1)
    return [
        event(
            f"SO-{i}",
            time=f"2025-03-{rng.randint(1, 28):02}",
            customer_id=rng.choice(
                ["CU-GUEST", f"C{rng.randrange(20_000)}", f"C{rng.randrange(20_000)}"]
            ),
            product_id=rng.choice(
                [None, "", " p1", "P1", *[f"P{int(rng.paretovariate(0.5))}"] * 30]
            ),
            unit_price=rng.choice(
                [0.0, NAN, INFINITY, *[round(rng.lognormvariate(3, 1), 2)] * 40]
            ),
        )
        for i in range(30_000)
    ]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def window_start(timestamp):
    return timestamp - (timestamp - parse_utc("00:00")) % WINDOW


def assert_approx_distinct_count(estimate, rows, field):
    exact_count = len({row[field] for row in rows})
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_monthly_customers(result_df, orders_df):
    groups = group_rows(
        collect_records(orders_df),
        lambda row: (row["event_date"].replace(day=1), row["country"]),
    )
    actual = {
        (row["month_start"], row["country"]): row for row in collect_records(result_df)
    }
    assert actual.keys() == groups.keys()
    for key, orders in groups.items():
        assert actual[key]["orders"] == len(orders)
        assert_approx_distinct_count(
            actual[key]["approx_customers"], orders, "customer_id"
        )


def assert_quantiles(result_df, orders_df):
    finite_rows = [
        row for row in collect_records(orders_df) if row["gross_amount"] < INFINITY
    ]
    groups = group_rows(finite_rows, lambda row: (row["currency"], row["category"]))
    actual = {
        (row["currency"], row["category"]): row for row in collect_records(result_df)
    }
    assert actual.keys() == groups.keys()
    for key, orders in groups.items():
        amounts = sorted(row["gross_amount"] for row in orders)
        assert actual[key]["orders"] == len(amounts)
        for percentile in (50, 90, 99):
            estimate = actual[key][f"p{percentile}"]
            rank_tolerance = 0.005 * len(amounts) + 1
            min_rank = bisect.bisect_left(amounts, estimate) + 1
            max_rank = bisect.bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= percentile / 100 * len(amounts)
                <= max_rank + rank_tolerance
            )


def assert_heavy_hitters(result_df, rows):
    exact_counts = Counter(
        (field, row[field].strip(" ").upper())
        for row in rows
        for field in ("order_id", "customer_id", "product_id")
        if row[field] is not None
    )
    actual = {
        (row["field_name"], row["key_value"]): row for row in collect_records(result_df)
    }
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.002 * len(rows)
    }
    for key, row in actual.items():
        assert (
            exact_counts[key]
            >= 0.001 * len(rows)
            >= abs(row["approx_rows"] - exact_counts[key])
        )
        assert row["total_rows"] == len(rows)


def test_finds_heavy_hitters_in_edge_case_data(spark, odd_archive):
    assert_heavy_hitters(
        approx_heavy_keys(spark, odd_archive),
        collect_records(read(spark, odd_archive, "order_events")),
    )


def test_finds_heavy_hitters_in_high_cardinality_data(spark, many_orders):
    assert_heavy_hitters(
        find_heavy_hitters(bronze(spark, many_orders).repartition(3)), many_orders
    )


def test_empty_customer_id_counts_as_distinct_customer(spark):
    (window,) = collect_records(
        window_reach(
            make_valid_df(spark, [event("A", customer_id=""), event("B"), event("B")])
        )
    )
    assert (window["approx_customers"], window["approx_orders"]) == (2, 2)
