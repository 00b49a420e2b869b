"""An append-only revenue ledger, in which later loads never change earlier posting dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from orderlake.functions import money
from orderlake.functions.dates import calendar_date
from orderlake.operators.history import (
    BY_ORDER,
    dedup_ordering,
    current_events,
    is_lost,
    latest_first_ordering,
)


def revenue_ledger(events: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute booked, adjusted and reversed revenue and the closing balance per day and currency.

    Daily sales assign an order to the date of its latest event, so past days keep changing. The ledger instead posts
    each change on its ingestion date, regardless of event time: an order is booked when it is known to be active,
    adjusted when its amount changes, and reversed when it is cancelled or returned. A currency change is a reversal
    plus a new booking. Non-finite amounts are never booked. The final balance equals the revenue of all active orders.
    """
    # Reduce to one row per order and day, so window partition sizes are bounded by the number of days.
    dated_events = events.withColumn(
        "posting_date", calendar_date("ingest_ts", time_zone)
    )
    daily_latest = current_events(dated_events, "posting_date")
    order_window = Window.partitionBy(BY_ORDER)
    precedence_window = order_window.orderBy(
        *latest_first_ordering(), *dedup_ordering(daily_latest), "posting_date"
    )
    is_latest_on_arrival = col("posting_date") == F.min("posting_date").over(
        precedence_window
    )
    updates = daily_latest.withColumn("is_news", is_latest_on_arrival).where("is_news")

    booking = when(
        ~is_lost() & money.has_finite_amount(),
        struct("currency", money.cents().alias("cents")),
    )
    previous_booking = lag(booking).over(order_window.orderBy("posting_date"))
    transitions = updates.select(
        "posting_date", booking.alias("now"), previous_booking.alias("was")
    )

    curr, prev = col("now"), col("was")
    same_currency = (curr["currency"] == prev["currency"]).eqNullSafe(True)
    entries = array(
        _ledger_entry("booked", ~same_currency, curr["currency"], curr["cents"]),
        _ledger_entry(
            "adjusted",
            same_currency & (curr["cents"] != prev["cents"]),
            curr["currency"],
            curr["cents"] - prev["cents"],
        ),
        _ledger_entry("reversed", ~same_currency, prev["currency"], -prev["cents"]),
    )
    postings = transitions.select("posting_date", inline(entries)).where(
        isnotnull("currency")
    )

    kind = col("kind")
    daily_totals = postings.groupBy("posting_date", "currency").agg(
        *(
            count_if(kind == name).alias(f"{name}_orders")
            for name in ("booked", "adjusted", "reversed")
        ),
        *(
            money.total("amount", kind == name).alias(f"{name}_amount")
            for name in ("booked", "adjusted", "reversed")
        ),
        money.total("amount").alias("net_amount"),
    )
    cumulative_window = Window.partitionBy("currency").orderBy("posting_date")
    return daily_totals.withColumn(
        "balance", F.sum(money.cents("net_amount")).over(cumulative_window) / 100
    )


def _ledger_entry(
    kind: str, condition: Column, currency: Column, cents: Column
) -> Column:
    entry = struct(
        lit(kind).alias("kind"),
        currency.alias("currency"),
        (cents / 100).alias("amount"),
    )
    return when(condition, entry)
