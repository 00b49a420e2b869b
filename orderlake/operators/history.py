"""Build order history from valid events by deduplicating them and identifying each order's latest event.

Every ranking uses a total ordering, so results do not depend on row order, partitioning or retries.

Spark sorts on an eight-byte prefix of the first key and compares full rows only on ties, but all order ids share
a prefix. Rows are therefore grouped by ``BY_ORDER``, which puts a hash before the id. Results retain the hash
column, so joining two of them on ``BY_ORDER`` needs no extra shuffle.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnotnull,
    lag,
    lit,
    xxhash64,
)

from orderlake.functions.money import line_amount
from orderlake.operators.ranking import first_row_per_group
from orderlake.operators.spreading import TASK, DateSpread
from orderlake.schemas import (
    EVENT_KEY,
    LOST_STATUSES,
    ORDER_FIELDS,
    QUALITY_COLUMNS,
    SILVER_COLUMNS,
)

ORDER_HASH = "_order_hash"
BY_ORDER = [ORDER_HASH, "order_id"]
BY_EVENT = [ORDER_HASH, *EVENT_KEY]

# Leading with event_time speeds up the sort and improves file compression.
_BY_EVENT_AND_TASK = ["event_time", "order_id", "status", TASK]
_LINEAGE_COLUMNS = ("ingest_ts", "source_file")
_DEDUP_ORDER_COLUMNS = (
    "ingest_batch",
    *(field for field in ORDER_FIELDS if field not in (*EVENT_KEY, "ingest_batch")),
    *_LINEAGE_COLUMNS,
)


def dedup_ordering(events: DataFrame) -> list[Column]:
    """Return the sort order for duplicates: earliest ingest batch first, with the other columns as tie-breakers."""
    return [_ascending(name) for name in _DEDUP_ORDER_COLUMNS if name in events.columns]


def latest_first_ordering() -> list[Column]:
    """Return the latest-first sort order. For equal event times, the alphabetically first status counts as later."""
    return [desc("event_time"), _ascending("status")]


@cache
def is_lost() -> Column:
    return col("status").isin(*LOST_STATUSES)


def with_order_hash(events: DataFrame) -> DataFrame:
    """Add the hash column used by ``BY_ORDER`` and ``BY_EVENT`` if it is missing."""
    return (
        events
        if ORDER_HASH in events.columns
        else events.withColumn(ORDER_HASH, xxhash64("order_id"))
    )


def select_business_columns(events: DataFrame) -> DataFrame:
    """Drop lineage columns and quality flags, which a ranking would otherwise shuffle just to break ties."""
    return events.drop(*_LINEAGE_COLUMNS, *QUALITY_COLUMNS)


def deduplicate_events(
    events: DataFrame, partitioner: DateSpread | None = None
) -> DataFrame:
    """Keep one row per event key, chosen by :func:`dedup_ordering`.

    Without a ``partitioner``, each input task first sorts all the events it reads. With one, events are sorted in
    tasks of bounded size and the output is clustered by date and bucket.
    """
    if partitioner:
        return _first_event_per_key(
            _BY_EVENT_AND_TASK,
            partitioner.deal(_deduplicate_if_skewed(events, partitioner)),
        ).drop(TASK)
    return _first_event_per_key(BY_EVENT, events)


def current_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest event per order, or per order and ``extra_keys`` if given.

    Equivalent to the current rows of :func:`build_order_history`, but takes one shuffle and skips building the history.
    """
    return _first_event_per_key(
        [*BY_ORDER, *extra_keys],
        select_business_columns(events),
        latest_first_ordering(),
    )


def latest_event_keys(events: DataFrame, *columns: str) -> DataFrame:
    """Return the key of each order's latest event, plus ``columns``, which must be identical across its duplicates."""
    return first_row_per_group(
        with_order_hash(events).select(*BY_EVENT, *columns),
        BY_ORDER,
        latest_first_ordering(),
    )


def active_orders(events: DataFrame) -> DataFrame:
    """Return each order's latest event, dropping the order entirely if that event is a cancellation or return."""
    return current_events(events).where(~is_lost())


def placements(events: DataFrame) -> DataFrame:
    """Return each order's earliest ``placed`` event."""
    return _first_event_per_key(
        BY_ORDER,
        select_business_columns(events).where(col("status") == "placed"),
        [asc("event_time")],
    )


def build_order_history(
    events: DataFrame, partitioner: DateSpread | None = None
) -> DataFrame:
    """Build the silver table: deduplicated valid events, with ``is_current`` set on each order's latest.

    With a ``partitioner`` the same rows are clustered by date and bucket, and can be written without another shuffle.
    """
    history = (
        _history_by_date(events, partitioner)
        if partitioner
        else mark_current(deduplicate_events(events), among=events)
    )
    return history.select(*SILVER_COLUMNS)


def mark_current(events: DataFrame, among: DataFrame) -> DataFrame:
    """Set ``is_current`` on the rows that match their order's latest event in ``among``.

    A window per order would send the entire history of a hot order to one task. Joining on the full
    event key avoids that skew and matches the existing partitioning of deduplicated rows.
    """
    latest = latest_event_keys(among).withColumn("_latest", lit(True))
    marked = with_order_hash(events).join(latest, BY_EVENT, "left")
    return marked.withColumn("is_current", isnotnull("_latest")).drop("_latest")


def _history_by_date(events: DataFrame, partitioner: DateSpread) -> DataFrame:
    """Deduplicate events, flagging each order's latest via a marker row that sorts just before the retained row."""
    candidates = _deduplicate_if_skewed(events, partitioner)
    markers = latest_event_keys(events).select(*EVENT_KEY, lit(True).alias("_marker"))
    combined = candidates.withColumn("_marker", lit(False)).unionByName(
        markers, allowMissingColumns=True
    )
    event_window = Window.partitionBy(*_BY_EVENT_AND_TASK)
    prev_marker = lag("_marker").over(
        event_window.orderBy(desc("_marker"), *dedup_ordering(events))
    )
    deduped = (
        partitioner.deal(combined)
        .withColumn("_ahead", prev_marker)
        .where(~col("_marker") & coalesce("_ahead", lit(True)))
    )
    return deduped.withColumns(
        {"gross_amount": line_amount(), "is_current": isnotnull("_ahead")}
    )


def _deduplicate_if_skewed(events: DataFrame, partitioner: DateSpread) -> DataFrame:
    return (deduplicate_events(events) if partitioner.is_flooded else events).drop(
        ORDER_HASH
    )


def _first_event_per_key(
    keys: Sequence[str], events: DataFrame, ordering: Sequence[Column] = ()
) -> DataFrame:
    """Return the first event per key.

    ``gross_amount`` is computed after ranking, so the shuffle has the same columns for all consumers and can be reused.
    """
    first_events = first_row_per_group(
        with_order_hash(events), keys, [*ordering, *dedup_ordering(events)]
    )
    return first_events.withColumn("gross_amount", line_amount())


@cache
def _ascending(name: str) -> Column:
    return asc_nulls_last(name)
