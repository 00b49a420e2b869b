"""Build a small archive of edge-case rows. All data, including the malformed lines, is synthetic."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.schemas import LIFECYCLE
from tests.support import (
    ARROW_FEED_SCHEMA,
    INFINITY,
    NAN,
    parse_utc,
    event,
    to_json_line,
)

EDGE_CASE_VALUES = {
    "order_id": [None, "", "  ", "\t"],
    "customer_id": [None, "", " c1 ", "cu-guest", "C1\u00a0"],
    "product_id": [None, "", "p1 ", "é"],
    "product_name": [None, "", 'a "quoted"\nname \\ 🧺', "x" * 3000],
    "category": [None, "", " home OFFICE ", "électronique", "toys-and games"],
    "channel": [None, "", " WEB ", "phone", "web\t"],
    "status": [None, "", "PAID ", "on_hold", "unknown"],
    "quantity": [None, 0, -1, 1000],
    "unit_price": [None, -1.0, 0.0, 1.005, 0.125, 2500.0, NAN, INFINITY],
    "currency": [None, "", "eur", "GBP"],
    "country": [None, "", " mx", "España"],
    "event_time": [None],
    "ingest_batch": [None, "", "2024010100"],
}
NEAR_EPOCH_TIMESTAMPS = [
    parse_utc("1969-12-31 23:57:00"),
    parse_utc("1970-01-01 00:00:00"),
    parse_utc("1970-01-01 00:07:35"),
]
EDGE_CASE_LINES = [
    "",
    " \t ",
    "not json",
    "42",
    "null",
    '"text"',
    "[]",
    '[{"order_id": "IN-ARRAY"}]',
    '{"order_id": "CUT-OFF", "quan',
    '{"order_id": "TRAILING"} and more',
    "{'order_id': 'SINGLE-QUOTES'}",
    "{}",
    '{"order_id": 7, "customer_id": true, "quantity": "2", "unit_price": "3.5", "event_time": "nope"}',
    '{"order_id": "WIDE", "quantity": 3000000000, "unit_price": true, "event_time": 1750000000}',
    '{"order_id": "PART", "quantity": 2.5, "unit_price": 4, "event_time": "2025-06-01T23:30:00-02:00"}',
    '{"order_id": "MENDABLE", "quantity": 2.0, "unit_price": "3.50", "event_time": "09/06/2025 21:15"}',
    '{"order_id": "PLAIN-DAY", "quantity": "2", "event_time": "25/05/2025 21:15"}',
    '{"order_id": "NOT-YET", "event_time": "06/30/2025 21:15"}',
    '{"order_id": "SPLICED"},"x":1',
    '{"order_id": "LOOSE", "unit_price": "+INF", "event_time": "12:30:00"}',
    '{"order_id": "NO-SUCH-DAY", "quantity": "2", "event_time": "31/06/2025 21:15"}',
    '{"order_id": "SHORT-DATE", "quantity": "2", "event_time": "9/6/25 21:15"}',
    '{"ORDER_ID": "CASE", "gift": {"note": "a \\"b\\": c", "tags": [1]}, "tags": [], "quantity": null}',
    '{"caf\\u00e9": 1, "again": 1, "again": "one", "event_time": "2025-06-02T08:00:00"}',
]
EDGE_CASE_FILE_NAMES = [
    "a b+c%20.json",
    "_hidden.json",
    ".dot",
    "día=1*{x}~.json",
    "Case.json",
    "case.json",
]
ALLOW_LISTS = {
    "standard": {
        "status": LIFECYCLE,
        "channel": ["web", "mobile", "store"],
        "currency": ["usd", "EUR", "Eur"],
    },
    "padded": {
        "status": ["PAID", "on_hold", " placed"],
        "channel": ["web", ""],
        "currency": ["USD", "gbp"],
    },
    "unfinished": {"status": LIFECYCLE, "channel": ["web"], "colour": ["red"]},
}


def generate_edge_case_events(
    seed: int,
    start: dt.datetime,
    duration: dt.timedelta,
    num_orders: int,
    *,
    copies_agree: bool = False,
) -> list[dict]:
    """Generate order histories with edge-case values, timestamp ties, duplicates and late arrivals.

    The data is skewed: one order accounts for a third of the rows.
    """
    rng = random.Random(seed)
    step = duration / 12
    rows = []
    for i in range(num_orders * 3 // 2):
        event_time = start + rng.random() * duration
        order = {
            "order_id": f"SO-{i}" if i < num_orders else "SO-BUSY",
            "customer_id": rng.choice(
                ["CU-GUEST", *(f"C{customer}" for customer in range(12))]
            ),
            "product_id": f"P{int(rng.paretovariate(0.8)) % 14}",
            "category": rng.choice(["Kitchen", "Garden"]),
            "channel": rng.choice(["web", "mobile", "store"]),
            "quantity": rng.randint(1, 5),
            "unit_price": rng.randint(500, 5000) / 100,
            "currency": rng.choice(["USD", "EUR", "MXN"]),
            "country": rng.choice(["US", "DE"]),
        }
        for status in [
            "placed",
            *rng.choices(LIFECYCLE, [1, 4, 3, 3, 1, 1], k=rng.randint(0, 4)),
        ]:
            event_time += rng.choice([0, 1, 1]) * rng.random() * step
            row = event(
                status=status,
                event_time=event_time,
                ingest_batch=f"{event_time:%Y%m%d%H}",
                **order,
            )
            if rng.random() < 0.25:
                field = rng.choice(list(EDGE_CASE_VALUES))
                row[field] = rng.choice(EDGE_CASE_VALUES[field])
            elif rng.random() < 0.02:
                row["event_time"] = rng.choice(NEAR_EPOCH_TIMESTAMPS)
            ingest_ts = min(
                event_time + rng.choice([0, 0, 0, 0, 3]) * rng.random() * step,
                start + duration,
            )
            rows.append(row | {"ingest_ts": ingest_ts.replace(second=0, microsecond=0)})
    if copies_agree:
        rows = list({_event_key(row): row for row in rows}.values())
    for row in rng.sample(rows, len(rows) // 8):
        overrides = (
            {}
            if copies_agree
            else rng.choice(
                [{}, {"quantity": 4}, {"ingest_batch": None}, {"quantity": 0}]
            )
        )
        rows.append(
            row
            | overrides
            | {
                "ingest_ts": min(
                    row["ingest_ts"] + rng.choice([0, 2]) * step, start + duration
                )
            }
        )
    rng.shuffle(rows)
    return [row | {"source_file": f"{row['ingest_ts']:%m%d-%H}.json"} for row in rows]


def write_edge_case_archive(directory: Path) -> None:
    day = dt.timedelta(days=1)
    hour = dt.timedelta(hours=1)
    history = generate_edge_case_events(1, parse_utc("2025-01-20"), 75 * day, 150)
    history += [
        event("SO-1", "paid", "2035-01-01", ingest_ts=parse_utc("2025-02-01")),
        event(None, None, event_time=None),
    ]
    history += [
        row | {"ingest_batch": "1", "ingest_ts": parse_utc("2025-04-13 06:00")}
        for row in history[30:45]
    ]
    history += [
        event(f"SO-{suffix}", "paid", "2025-04-13")
        for suffix in (2, 3, 4, "BUSY", "NEW")
    ]
    updates = generate_edge_case_events(2, parse_utc("2025-05-01"), 6 * day, 30)
    updates += [
        row | {"quantity": 5, "ingest_batch": "0", "ingest_ts": parse_utc("2025-05-02")}
        for row in history[:20]
    ]
    updates = [
        row
        | {
            "coupon_code": [None, "", "SAVE"][i % 3],
            "shipping_fee": [None, 4.25][i % 2],
        }
        for i, row in enumerate(updates + history[20:30])
    ]
    stream_events = generate_edge_case_events(
        3, parse_utc("2025-04-30 22:30"), 2.4 * hour, 80
    )
    extended_schema = ARROW_FEED_SCHEMA.append(pa.field("coupon_code", pa.string()))
    tables = {
        "order_events": pa.Table.from_pylist(history, ARROW_FEED_SCHEMA),
        "order_updates": pa.Table.from_pylist(
            updates, extended_schema.append(pa.field("shipping_fee", pa.float64()))
        ),
        "stream_events": pa.Table.from_pylist(stream_events, ARROW_FEED_SCHEMA),
        "landing_lines": _build_raw_lines_table(
            generate_edge_case_events(4, parse_utc("2025-06-08"), 16 * day, 60), "%m%d"
        ),
        "stream_lines": _build_raw_lines_table(
            generate_edge_case_events(
                5, parse_utc("2025-06-30 22:00"), 4 * hour, 60, copies_agree=True
            ),
            "%d%H",
        ),
        "erasure_requests": pa.table(
            {"customer_id": ["\tc1 ", "C1", "C7\u00a0", "NOBODY", " ", "", None]}
        ),
        "allow_lists": pa.Table.from_pylist(
            [
                {"rule_set": rule_set, "field_name": field, "allowed_value": value}
                for rule_set, allowed_by_field in ALLOW_LISTS.items()
                for field, allowed_values in allowed_by_field.items()
                for value in allowed_values
            ]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")


def _event_key(row: dict) -> tuple:
    return (row["order_id"], row["event_time"], (row["status"] or "").strip().lower())


def _build_raw_lines_table(events: list[dict], file_pattern: str) -> pa.Table:
    lines = [
        (f"{row['ingest_ts']:{file_pattern}}.json", row["ingest_ts"], to_json_line(row))
        for row in events
    ]
    for i, line in enumerate(EDGE_CASE_LINES * 2):
        lines.append(
            (
                EDGE_CASE_FILE_NAMES[i % len(EDGE_CASE_FILE_NAMES)],
                events[i]["ingest_ts"],
                line,
            )
        )
    lines.append(("only-blanks.json", events[0]["ingest_ts"], " "))
    file_names, timestamps, raw_lines = zip(*lines)
    return pa.table(
        {
            "line_id": range(len(lines)),
            "file_name": file_names,
            "landed_at": timestamps,
            "raw_line": raw_lines,
        }
    )
