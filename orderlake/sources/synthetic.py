"""Generate synthetic order events at any scale for demos and load tests.

Each value is derived from a hash of the seed, field name and event number. Generation is therefore
deterministic: it can run in parallel or across separate runs, and a retried task produces the same rows.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from orderlake.functions.dates import HOUR, MINUTE, calendar_date, period_number
from orderlake.schemas import ORDER_FIELDS
from orderlake.settings import AllowedValues

# Field values are sampled uniformly from these. Ranges are inclusive.
CUSTOMER_NUMBER_RANGE = (1, 20)
CATALOGUE = {
    "product_id": ("SKU-1", "SKU-2", "SKU-3", "SKU-4", "SKU-5"),
    "product_name": (
        "Cast Iron Pan",
        "Wool Socks",
        "Pocket Atlas",
        "Pruning Shears",
        "Wooden Train",
    ),
    "category": ("Kitchen", "Clothing", "Books", "Garden", "Toys"),
}
COUNTRIES = ("US", "MX", "ES", "DE")
QUANTITY_RANGE = (1, 5)
PRICE_RANGE_CENTS = (1250, 18000)
AGE_RANGE_MINUTES = (0, 180)

# In every cycle of 40 events, those at these positions have a defect. The event number determines its type.
DEFECT_CYCLE = 40
DEFECT_POSITIONS = (0, 11, 22, 33)
DEFECTS = {
    "blank_id": ("order_id", ""),
    "zero_quantity": ("quantity", 0),
    "unknown_status": ("status", "unknown"),
}


def generate_events(
    spark: SparkSession,
    count: int,
    end_time: dt.datetime,
    *,
    seed: int = 7,
    first_event: int = 1,
) -> DataFrame:
    """Generate ``count`` events in the three hours up to ``end_time``, with ``event_no`` and ``defect`` columns."""
    event_no = col("event_no")

    def random_int(field: str, min_value: int, max_value: int) -> Column:
        hash_value = xxhash64(lit(f"{seed}:{field}"), event_no)
        return (pmod(hash_value, lit(max_value - min_value + 1)) + min_value).cast(
            "int"
        )

    def random_choice(field: str, values: Sequence[str]) -> Column:
        return lit(list(values))[random_int(field, 0, len(values) - 1)]

    event_time = timestamp_seconds(
        unix_seconds(lit(end_time)) - random_int("age", *AGE_RANGE_MINUTES) * MINUTE
    )
    hour_of_day = pmod(period_number(event_time, HOUR), lit(24))
    is_defective = pmod(event_no - 1, lit(DEFECT_CYCLE)).isin(*DEFECT_POSITIONS)
    base_columns = {
        "defect": when(
            is_defective, lit(list(DEFECTS))[pmod(event_no, lit(len(DEFECTS)))]
        ),
        "order_id": concat(lit("ORD-"), _zero_pad(event_no, 5)),
        "customer_id": concat(
            lit("CU-"), _zero_pad(random_int("customer", *CUSTOMER_NUMBER_RANGE), 3)
        ),
        **{
            field: random_choice("product", values)
            for field, values in CATALOGUE.items()
        },
        **{
            field: random_choice(field, values)
            for field, values in AllowedValues().by_field().items()
        },
        "quantity": random_int("quantity", *QUANTITY_RANGE),
        "unit_price": random_int("price", *PRICE_RANGE_CENTS) / 100,
        "country": random_choice("country", COUNTRIES),
        "event_time": event_time,
        "ingest_batch": concat(
            date_format(calendar_date(event_time), "yyyyMMdd"),
            _zero_pad(hour_of_day, 2),
        ),
    }
    defect_overrides = {
        field: when(col("defect") == defect, value).otherwise(col(field))
        for defect, (field, value) in DEFECTS.items()
    }
    range_df = spark.range(first_event, first_event + count).toDF("event_no")
    return (
        range_df.withColumns(base_columns)
        .withColumns(defect_overrides)
        .select("event_no", "defect", *ORDER_FIELDS)
    )


def _zero_pad(number: Column, min_digits: int) -> Column:
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(min_digits)), lit("0"))
