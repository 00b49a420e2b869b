import datetime as dt
import math

import pytest

from orderlake import AllowedValues
from orderlake.operators.cleaning import (
    accepted_rows,
    clean_events,
    with_quality_flags,
    rejected_rows,
    valid_events,
)
from tests.support import (
    INFINITY,
    NAN,
    to_multiset,
    bronze,
    event,
    collect_records,
    values,
)

# Each case lists overrides for a valid row, then the expected is_valid, dq_reason and reject_reason.
VALIDATION_CASES = [
    ({}, True, None, None),
    ({"status": " PAID ", "channel": "Web", "currency": "usd"}, True, None, None),
    (
        {"customer_id": "", "product_id": " ", "country": None, "category": None},
        True,
        None,
        None,
    ),
    ({"unit_price": 0.0}, True, None, None),
    ({"unit_price": NAN}, True, None, None),
    ({"unit_price": INFINITY}, True, None, None),
    ({"order_id": "\t"}, True, None, None),
    ({"order_id": None}, False, "missing_keys", "missing_keys"),
    ({"order_id": "  "}, False, "missing_keys", "missing_keys"),
    ({"customer_id": None}, False, "missing_keys", "missing_keys"),
    ({"product_id": None}, False, "missing_keys", "missing_keys"),
    ({"event_time": None}, False, "missing_keys", "missing_keys"),
    (
        {"order_id": "", "quantity": 0, "status": "lost"},
        False,
        "missing_keys",
        "missing_keys",
    ),
    ({"quantity": None}, False, "invalid_measures", "invalid_measures"),
    ({"quantity": 0, "channel": None}, False, "invalid_measures", "invalid_measures"),
    ({"unit_price": None}, False, "invalid_measures", "invalid_measures"),
    ({"unit_price": -0.01}, False, "invalid_measures", "invalid_measures"),
    ({"unit_price": -INFINITY}, False, "invalid_measures", "invalid_measures"),
    ({"status": "unknown"}, False, "invalid_enums", "invalid_enums"),
    ({"channel": "web\t"}, False, "invalid_enums", "invalid_enums"),
    ({"currency": "GBP", "channel": None}, False, "invalid_enums", "invalid_enums"),
    ({"channel": None}, None, None, "null_enum"),
]


@pytest.fixture(scope="module")
def cases(spark):
    return bronze(
        spark,
        (
            event(**overrides, source_file=f"{i:02}")
            for i, (overrides, *_) in enumerate(VALIDATION_CASES)
        ),
    )


def test_quality_flags_report_validity_and_first_failure_reason(cases):
    actual = values(with_quality_flags(cases), "source_file", "is_valid", "dq_reason")
    assert [row[1:] for row in actual] == [case[1:3] for case in VALIDATION_CASES]


def test_rejected_rows_include_reject_reason(cases):
    expected = [
        (f"{i:02}", case[3]) for i, case in enumerate(VALIDATION_CASES) if case[3]
    ]
    assert values(rejected_rows(cases), "source_file", "reject_reason") == expected


def test_union_of_accepted_and_rejected_rows_equals_input(cases):
    assert to_multiset(accepted_rows(cases)) + to_multiset(
        rejected_rows(cases), without=["reject_reason"]
    ) == to_multiset(cases)


def test_string_columns_are_normalised(spark):
    field_cases = {
        "order_id": (" so-1 ", "SO-1"),
        "customer_id": ("cé ", "CÉ"),
        "product_id": ("\tp1", "\tP1"),
        "product_name": (" as sent ", " as sent "),
        "category": (" home-office and ÉTÉ ", "Home-office And Été"),
        "channel": ("WEB ", "web"),
        "status": (" Paid", "paid"),
        "currency": (" eur", "EUR"),
        "country": ("de\u00a0", "DE\u00a0"),
        "ingest_batch": (" b ", " b "),
    }
    raw_event = event(**{field: raw for field, (raw, _) in field_cases.items()})
    (row,) = collect_records(
        clean_events(bronze(spark, [raw_event])).select(*field_cases)
    )
    assert row == {field: expected for field, (_, expected) in field_cases.items()}


def test_amounts_are_rounded_half_up_to_cents(spark):
    line_items = [
        (1, 1.005),
        (1, 0.125),
        (3, 19.99),
        (2, INFINITY),
        (2, NAN),
        (None, 1.0),
    ]
    df = bronze(
        spark,
        (
            event(str(i), quantity=quantity, unit_price=price)
            for i, (quantity, price) in enumerate(line_items)
        ),
    )
    amounts = [
        amount for _, amount in values(clean_events(df), "order_id", "gross_amount")
    ]
    assert amounts[:4] == [1.01, 0.13, 59.97, INFINITY]
    assert math.isnan(amounts[4]) and amounts[5] is None


def test_allowed_values_are_configurable(spark):
    df = bronze(spark, [event("A", currency="gbp"), event("B")])
    assert values(
        valid_events(df, AllowedValues().widened(currency=["GBP"])), "order_id"
    ) == ["A", "B"]
    assert valid_events(df, AllowedValues(channel=())).isEmpty()


@pytest.mark.parametrize(
    ("time", "zone", "date"),
    [
        ("2025-03-09 23:59:59.999999", "UTC", "2025-03-09"),
        ("1969-12-31 23:59:59.5", "UTC", "1969-12-31"),
        ("2025-03-29 22:30", "Europe/Berlin", "2025-03-29"),
        ("2025-03-30 22:30", "Europe/Berlin", "2025-03-31"),
    ],
)
def test_event_date_uses_business_time_zone(spark, time, zone, date):
    assert values(bronze(spark, [event(time=time)], zone), "event_date") == [
        dt.date.fromisoformat(date)
    ]
