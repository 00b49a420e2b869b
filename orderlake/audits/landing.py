"""Audits of raw landing lines (``line_id``, ``file_name``, ``landed_at``, ``raw_line``).

The loader is permissive: unparseable values become nulls. These reports surface the errors that this hides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    reverse,
    struct,
    substring,
    transform,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from orderlake.functions.binding import let
from orderlake.functions.json_lines import as_sent, parse_object, typed
from orderlake.functions.rules import all_of, any_of
from orderlake.schemas import ORDER_FIELDS, ORDER_SCHEMA
from orderlake.sources.landing import has_content

# Any JSON value can be read as a string, so only non-string fields can have a type mismatch.
_TYPED_FIELDS = StructType(
    [field for field in ORDER_SCHEMA if field.dataType != StringType()]
)
_TYPED_FIELDS_AS_TEXT = StructType(
    [StructField(name, StringType()) for name in _TYPED_FIELDS.names]
)
# Match a JSON string. Group 1 captures an object key; groups 2 and 3 capture the quotes around a value.
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_JSON_KEY_OR_STRING_PATTERN = rf'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}(")'
# JSON type by a value's first character, after strings are emptied. Any other character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are ``malformed``, or ``mistyped`` in the listed ``bad_fields``, with their raw text."""

    def classify_record(record: Column) -> Column:
        fields = sorted(_TYPED_FIELDS, key=lambda field: field.name)
        null_checks = {
            field.name: typed(record[field.name], field.dataType).isNull()
            for field in fields
        }

        def list_mistyped_fields(raw_values: Column) -> Column:
            return concat_ws(
                ",",
                *(
                    when(raw_values[name].isNotNull() & null_checks[name], name)
                    for name in null_checks
                ),
            )

        # Reparse only lines with a null in a typed field, to distinguish missing values from type mismatches.
        bad_fields = let(
            parse_object("raw_line", _TYPED_FIELDS_AS_TEXT), list_mistyped_fields
        )
        return struct(
            when(record.isNull(), "malformed").otherwise("mistyped").alias("problem"),
            when(record.isNull(), None)
            .when(any_of(null_checks.values()), bad_fields)
            .otherwise("")
            .alias("bad_fields"),
        )

    error_columns = inline(
        transform(
            array(parse_object("raw_line", as_sent(_TYPED_FIELDS))), classify_record
        )
    )
    classified = lines.where(has_content("raw_line")).select(
        "line_id", "file_name", "landed_at", error_columns, "raw_line"
    )
    return classified.where(~col("bad_fields").eqNullSafe(""))


def repair_mistyped_events(
    invalid_lines: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Return order fields for the :func:`find_invalid_lines` rows whose mistyped values all convert unambiguously.

    Accepts a quoted integer quantity or decimal price, a quantity such as 2.0, or a timestamp such as 25/03/2025 13:00.
    Values are never rounded or guessed: a timestamp is rejected if its day and month are ambiguous, or if it is
    later than the line's ``landed_at``.
    """
    parsed = invalid_lines.where(col("problem") == "mistyped").select(
        "*",
        parse_object("raw_line", as_sent(ORDER_SCHEMA)).alias("event"),
        parse_object("raw_line", _TYPED_FIELDS_AS_TEXT).alias("sent"),
    )
    zoned_time = concat("sent.event_time", lit(f" {time_zone}"))
    candidate_times = [
        try_to_timestamp(zoned_time, lit(f"{pattern}/yyyy HH:mm VV"))
        for pattern in ("dd/MM", "MM/dd")
    ]
    event_time = least(*candidate_times)
    coerced = {
        "quantity": regexp_extract("sent.quantity", r"^(-?\d+)(\.0+)?\z", 1).try_cast(
            "int"
        ),
        "unit_price": regexp_extract(
            "sent.unit_price", r"^-?\d+(\.\d+)?\z", 0
        ).try_cast("double"),
        "event_time": when(
            (event_time == greatest(*candidate_times))
            & (event_time <= col("landed_at")),
            event_time,
        ),
    }
    fields = {
        field.name: typed(col("event")[field.name], field.dataType, time_zone)
        for field in ORDER_SCHEMA
    }
    repaired = parsed.withColumns(
        fields | {name: coalesce(fields[name], coerced[name]) for name in coerced}
    )
    fully_repaired = repaired.where(
        all_of(isnotnull(name) | isnull(f"sent.{name}") for name in coerced)
    )
    return fully_repaired.select("line_id", "bad_fields", *ORDER_FIELDS)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile each top-level field and JSON type that producers send, and flag whether the schema declares the field.

    Lines are pre-aggregated by schema (their field names and types), so only the few distinct schemas
    are exploded. If an object has duplicate keys, the last value is used.
    """
    # Spark reads every value as a string. Empty the string values first to distinguish "7" from 7.
    masked_json = regexp_replace("raw_line", _JSON_KEY_OR_STRING_PATTERN, "$1$2$3")
    parsed = lines.withColumn(
        "body", parse_object(masked_json, MapType(StringType(), StringType()))
    )
    first_chars = transform(
        map_values("body"), lambda value: substring(coalesce(value, lit("null")), 1, 1)
    )
    schema_counts = parsed.groupBy(
        "file_name",
        reverse(map_keys("body")).alias("names"),
        reverse(first_chars).alias("initials"),
    ).agg(
        count("*").alias("lines"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )

    first_char = col("initials")[array_position("names", col("field_name")) - 1]
    json_type = coalesce(
        *(
            when(first_char == char, name)
            for char, name in _JSON_TYPE_BY_FIRST_CHAR.items()
        ),
        lit("number"),
    )
    fields = schema_counts.withColumn(
        "field_name", explode(array_distinct("names"))
    ).withColumn("json_type", json_type)
    return fields.groupBy("field_name", "json_type").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("file_name").alias("file_count"),
        F.min("first").alias("first_landed"),
        F.max("last").alias("last_landed"),
        col("field_name").isin(*ORDER_FIELDS).alias("is_declared"),
    )
