"""Data profiling for bronze: text fields, duplicate events and heavy-hitter keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from orderlake.functions.text import FIELD_CASE, normalize_field, cleaned
from orderlake.schemas import EVENT_KEY, MATERIAL_FIELDS

# Number of groups used to merge the input tasks' partial sketches in parallel.
_SKETCH_MERGE_GROUPS = 1024


def profile_text_fields(bronze: DataFrame) -> DataFrame:
    """Count nulls, blanks, changed values, and distinct values before and after cleaning, per cleaned text field.

    Rows are pre-aggregated by raw value, so each distinct value is normalized only once.
    """
    name = col("column_name")
    raw = col("raw")
    clean = col("clean")
    row_count = col("rows")
    unpivoted = bronze.unpivot([], list(FIELD_CASE), "column_name", "raw")
    raw_counts = unpivoted.groupBy(name, raw).agg(count("*").alias("rows"))
    normalized = coalesce(
        *(when(name == field, normalize_field(field, raw)) for field in FIELD_CASE)
    )
    value_stats = (
        raw_counts.withColumn("clean", normalized)
        .groupBy(name, clean)
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(when(raw != clean, row_count)).alias("changed"),
            count(raw).alias("spellings"),
            F.max(length(raw)).alias("length"),
        )
    )
    all_fields = bronze.sparkSession.range(1).select(
        explode(lit(list(FIELD_CASE))).alias("column_name")
    )
    sum_columns = {
        "row_count": row_count,
        "null_count": when(clean.isNull(), row_count),
        "blank_count": when(clean == "", row_count),
        "changed_count": col("changed"),
        "raw_distinct": col("spellings"),
    }
    return (
        value_stats.unionByName(all_fields, allowMissingColumns=True)
        .groupBy(name)
        .agg(
            *(
                zeroifnull(F.sum(value)).alias(alias)
                for alias, value in sum_columns.items()
            ),
            count(clean).alias("clean_distinct"),
            F.max("length").alias("max_length"),
        )
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return valid events received more than once, and flag whether their duplicates are ``conflicting``.

    Duplicates are compared by a 64-bit hash to avoid shuffling or sorting their text.
    """
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    row_hash = xxhash64(
        *(part for field in MATERIAL_FIELDS for part in (isnull(field), field))
    )
    event_stats = events.groupBy(*EVENT_KEY).agg(
        count("*").alias("copies"),
        count_distinct("source_file").alias("file_count"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicting"),
        F.min("gross_amount").alias("min_amount"),
        F.max("gross_amount").alias("max_amount"),
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
    )
    return event_stats.where(col("copies") > 1)


def find_heavy_hitters(
    bronze: DataFrame,
    fields: Sequence[str] = ("order_id", "customer_id", "product_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find cleaned values that occur in at least ``min_share`` of all rows, in one pass with bounded memory.

    Frequent-items sketches are shuffled instead of keys. Their error is less than a quarter of ``min_share``,
    so every qualifying value is reported, and no value below half of ``min_share`` is.
    """
    max_items_tracked = lit(math.ceil(16 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    keys = bronze.select(*(cleaned(field).alias(field) for field in fields))
    unpivoted = keys.unpivot([], list(fields), "field_name", "value")
    merge_group = (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
    partial_sketches = (
        unpivoted.select("*", merge_group)
        .groupBy("field_name", "merger")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("value"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    sketch = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    merged = partial_sketches.groupBy("field_name").agg(
        sketch.alias("sketch"), F.sum("rows").alias("total_rows")
    )
    estimates = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    candidates = merged.select(
        "field_name", estimates.alias("key_value", "approx_rows"), "total_rows"
    )
    return candidates.where(
        isnotnull("key_value")
        & (col("approx_rows") >= col("total_rows") * (0.75 * min_share))
    )
