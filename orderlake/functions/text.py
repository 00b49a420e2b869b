"""Text field normalization."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lower, trim, upper

# Case conversion for each normalized field. Product names and batch labels are left unchanged.
FIELD_CASE = {
    "order_id": upper,
    "customer_id": upper,
    "product_id": upper,
    "category": initcap,
    "channel": lower,
    "status": lower,
    "currency": upper,
    "country": upper,
}


def normalize_field(field: str, value: Column | str) -> Column:
    """Trim ``value`` and apply the case conversion for ``field``.

    Only plain spaces are trimmed. Tabs and non-breaking spaces are preserved, so the quality rules can flag them.
    """
    return FIELD_CASE[field](trim(value))


@cache
def cleaned(field: str) -> Column:
    """Return the normalized ``field`` column."""
    return normalize_field(field, field)
