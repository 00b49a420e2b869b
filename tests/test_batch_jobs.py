import pytest
from orderlake.operators import marts
from orderlake.operators.cleaning import valid_events
from orderlake.operators.history import build_order_history
from orderlake.plans import dead_letters
from orderlake.schemas import SILVER_COLUMNS
from orderlake.sources.tables import Table
from orderlake.streaming.scheduled import load_new_files, refresh_incrementally
from orderlake.streaming.supervisor import StageFailedError
from tests.support import parse_utc, to_multiset, bronze, event, land, values

PROCESSING_TIME_COLUMNS = ["ingest_ts", "load_ts"]


def snapshot_tables(lake):
    return [
        to_multiset(table.read(), PROCESSING_TIME_COLUMNS)
        for table in (lake.silver, lake.daily_sales, lake.customer_ltv)
    ]


def compute_expected_tables(bronze_df):
    silver_df = build_order_history(valid_events(bronze_df))
    current_df = silver_df.where("is_current")
    return [
        to_multiset(silver_df, PROCESSING_TIME_COLUMNS),
        to_multiset(marts.daily_sales(current_df)),
        to_multiset(marts.customer_value(current_df)),
    ]


@pytest.mark.parametrize("run", [refresh_incrementally])
def test_empty_landing_directory_produces_empty_tables_with_schema(lake, run):
    run(lake)
    assert snapshot_tables(lake) == [{}, {}, {}]
    assert tuple(lake.silver.read().columns) == SILVER_COLUMNS


def test_scheduled_loads_ingest_each_file_once(lake):
    land(lake.batch_landing, [event("A"), event("A")], "first.json")
    load_new_files(lake, load_no=1)
    land(lake.batch_landing, [event("B")], "second.json")
    load_new_files(lake, load_no=2)
    load_new_files(lake, load_no=3)
    assert values(lake.bronze.read(), "source_file", "load_no") == [
        ("first.json", 1)
    ] * 2 + [("second.json", 2)]


def test_incremental_refresh_matches_full_refresh(lake):
    for batch in (
        [event("A"), event("B")],
        [event("A", "cancelled", "2025-03-12"), event("C")],
        [],
    ):
        land(lake.batch_landing, batch)
        refresh_incrementally(lake)
    assert snapshot_tables(lake) == compute_expected_tables(lake.bronze.read())


def test_retry_after_partial_load_does_not_duplicate_rows(lake, monkeypatch):
    original_append = Table.append

    def fail_after_partial_append(table, df, **options):
        original_append(table, df.where("order_id = 'B'"), **options)
        raise OSError("disk full")

    land(lake.batch_landing, [event("A")])
    load_new_files(lake)
    land(lake.batch_landing, [event("A"), event("B"), event("B"), event("C")])
    with monkeypatch.context() as patch, pytest.raises(StageFailedError):
        patch.setattr(Table, "append", fail_after_partial_append)
        load_new_files(lake)
    load_new_files(lake)
    assert values(lake.bronze.read(), "order_id") == list("AABBC")
