"""Evaluate the models on holdout periods of synthetic shop data with known patterns, and on edge-case data."""

import datetime as dt
import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlake.models import queries
from orderlake.models.demand import forecast_orders
from orderlake.schemas import LIFECYCLE, OPEN_STATUSES
from orderlake.sources.archive import read_valid
from tests.support import ARROW_FEED_SCHEMA, parse_utc, event, collect_records, values

WEEKLY_SEASONALITY = (1.0, 0.9, 0.9, 1.0, 1.2, 1.6, 0.6)
LOSS_RATE_BY_CATEGORY = {"Clothing": 0.4, "Books": 0.05, "Kitchen": 0.15}


def write_archive(directory, events):
    pq.write_table(
        pa.Table.from_pylist(events, ARROW_FEED_SCHEMA),
        directory / "order_events.parquet",
    )
    return str(directory)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Generate four months of orders with an upward trend, weekly seasonality and a one-day sales spike.

    Purchase frequency varies widely between customers.
    """
    rng = np.random.default_rng(1)
    purchase_weights = rng.lognormal(0, 1, 800)
    base_prices = rng.lognormal(3, 0.5, 800)
    events = []
    for day in range(120):
        event_time = parse_utc("2025-01-01 09:00") + dt.timedelta(days=day)
        demand = (
            (60 + day / 2)
            * WEEKLY_SEASONALITY[event_time.weekday()]
            * (5 if day == 95 else 1)
        )
        for customer in rng.choice(
            800, rng.poisson(demand), p=purchase_weights / purchase_weights.sum()
        ):
            category = str(rng.choice(list(LOSS_RATE_BY_CATEGORY)))
            placed_event = event(
                f"SO-{len(events)}",
                event_time=event_time,
                customer_id=f"C{customer}",
                category=category,
            )
            events.append(
                placed_event
                | {
                    "unit_price": round(
                        base_prices[customer] * rng.uniform(0.7, 1.3), 2
                    )
                }
            )
            if rng.random() < LOSS_RATE_BY_CATEGORY[category]:
                events.append(
                    events[-1]
                    | {
                        "status": "returned",
                        "event_time": event_time + dt.timedelta(hours=5),
                    }
                )
    return write_archive(tmp_path_factory.mktemp("shop"), events)


@pytest.fixture(params=["odd", "one order", "empty"])
def awkward_archive(request, odd_archive, tmp_path):
    if request.param == "odd":
        return odd_archive
    return write_archive(
        tmp_path, [event(time="2025-03-20")] if request.param == "one order" else []
    )


def test_outcome_probabilities_match_markov_chain_absorption(spark, odd_archive):
    histories = defaultdict(set)
    products = defaultdict(set)
    for row in collect_records(read_valid(spark, odd_archive)):
        histories[row["order_id"]].add(
            (row["event_time"], LIFECYCLE.index(row["status"]))
        )
        products[row["order_id"]].add(row["product_id"])
    outcomes = ["delivered", "cancelled", "returned", "stalled"]
    transition_counts = defaultdict(lambda: np.zeros((10, 10)))
    for order_id, history in histories.items():
        states = [state for _, state in sorted(history)]
        last_status = LIFECYCLE[states[-1]]
        for source, target in pairwise(
            [
                *states,
                6
                + outcomes.index(
                    "stalled" if last_status in OPEN_STATUSES else last_status
                ),
            ]
        ):
            transition_counts[min(products[order_id])][source, target] += 1

    result_df = queries.order_outcome_probabilities(spark, odd_archive)
    actual = {
        (row["product_id"], row["status"]): row for row in collect_records(result_df)
    }
    for product_id, counts in transition_counts.items():
        transition_matrix = counts / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        ) + np.diag([0] * 6 + [1] * 4)
        limiting_matrix = np.linalg.matrix_power(transition_matrix, 2**14)
        for state in np.flatnonzero(counts.sum(axis=1)):
            row = actual.pop((product_id, LIFECYCLE[state]))
            assert row["event_count"] == counts[state].sum()
            assert [row[f"p_{outcome}"] for outcome in outcomes] == pytest.approx(
                limiting_matrix[state, 6:], rel=1e-9, abs=0
            )
    assert not actual


def test_loss_scores_rank_lost_orders_higher_and_are_calibrated(spark, shop):
    predictions = queries.order_loss_prediction(spark, shop).toArrow().to_pandas()
    num_positive = predictions.lost.sum()
    num_negative = (~predictions.lost).sum()
    roc_auc = (
        predictions.loss_score.rank()[predictions.lost].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert predictions.placed_ts.min() >= parse_utc("2025-03-15")
    assert roc_auc >= 0.68
    assert predictions.loss_score.mean() == pytest.approx(
        predictions.lost.mean(), abs=0.03
    )


def test_demand_forecast_captures_trend_and_seasonality_despite_outlier(spark, shop):
    forecast = queries.daily_demand_forecast(spark, shop).toArrow().to_pandas()
    assert sorted(forecast.forecast_date) == list(
        pd.date_range("2025-04-17", "2025-04-30").date
    )
    assert (
        forecast.forecast_orders - forecast.actual_orders
    ).abs().sum() <= 0.12 * forecast.actual_orders.sum()
