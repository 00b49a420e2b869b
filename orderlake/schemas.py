"""Schemas and keys for each layer, and the order lifecycle statuses."""

from pyspark.sql.types import StructType

# Order statuses in their normal lifecycle sequence.
LIFECYCLE = ("placed", "paid", "shipped", "delivered", "cancelled", "returned")
# An order whose latest event has one of these statuses no longer counts as a sale.
LOST_STATUSES = ("cancelled", "returned")
# An order in one of these statuses is still in progress.
OPEN_STATUSES = ("placed", "paid", "shipped")

# Placeholder that replaces a customer's id after an erasure request.
ERASED_CUSTOMER = "CU-ERASED"
# Customer ids shared by many people: guest checkout, the empty id and erased customers.
SHARED_ACCOUNTS = ("CU-GUEST", "", ERASED_CUSTOMER)

# The fields that producers send. All are nullable.
ORDER_SCHEMA = (
    StructType()
    .add("order_id", "string")
    .add("customer_id", "string")
    .add("product_id", "string")
    .add("product_name", "string")
    .add("category", "string")
    .add("channel", "string")
    .add("status", "string")
    .add("quantity", "integer")
    .add("unit_price", "double")
    .add("currency", "string")
    .add("country", "string")
    .add("event_time", "timestamp")
    .add("ingest_batch", "string")
)
ORDER_FIELDS = tuple(ORDER_SCHEMA.names)

BRONZE_COLUMNS = (*ORDER_FIELDS, "ingest_ts", "event_date", "source_file")
QUALITY_COLUMNS = (
    "dq_missing_keys",
    "dq_invalid_measures",
    "dq_invalid_enums",
    "is_valid",
    "dq_reason",
)
SILVER_COLUMNS = (*BRONZE_COLUMNS, "gross_amount", *QUALITY_COLUMNS, "is_current")

# Deduplication key: rows that match on these columns are duplicates of the same event.
EVENT_KEY = ("order_id", "event_time", "status")
# A difference in any of these fields affects reported metrics.
MATERIAL_FIELDS = (
    "customer_id",
    "product_id",
    "category",
    "channel",
    "currency",
    "country",
    "quantity",
    "unit_price",
)

DAILY_SALES_KEY = ("event_date", "country", "category", "channel")
CUSTOMER_VALUE_KEY = ("customer_id", "country")

EVENT_DATE_PARTITION_COLUMNS = ("event_date",)
