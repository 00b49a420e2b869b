"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2**14 registers: about 16 KiB at most, and a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)
