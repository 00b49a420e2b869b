"""Sharding by weighted rendezvous hashing.

Each key is assigned to the shard with the highest score. A score depends only on the key, the shard index and the shard
weight. Adding a shard therefore only moves rows into it, and removing a shard only moves that shard's rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    lit,
    log,
    row_number,
    struct,
    transform,
    zeroifnull,
)

from orderlake.llm.frames import pack_rows, sortable_fields, unpack_rows
from orderlake.llm.text import uniform_hash

_LANES_PER_PARTITION = 16


def rendezvous_shard(
    key: Column | str, weights: Sequence[float], seed: int = 0
) -> Column:
    """Return a key's shard index. Keys are distributed in proportion to ``weights``; a weight of 0 disables a shard.

    Null keys are hashed like any other key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        return struct(
            (-weight / log(uniform_hash(lit(seed), shard, key))).alias("bid"),
            shard.alias("shard"),
        )

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by a hash of the row's sortable columns, giving a pseudorandom order that is stable across runs.
    To avoid sorting a whole shard in one task, the hash range is split into buckets (``lane``), and each bucket's slots
    are offset by the row count of the preceding buckets.

    Rows with the same key, including null, share a shard and are spread across its buckets. Duplicate rows get adjacent
    slots. Existing ``shard`` and ``slot`` columns are overwritten; all other columns are preserved, including nulls.
    Empty input produces empty output.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = math.ceil(_LANES_PER_PARTITION * n_partitions / len(weights))
    bucketed = (
        pack_rows(df, shard=rendezvous_shard(key, weights, seed))
        .withColumn("place", uniform_hash(lit(seed), *sortable_fields(df)))
        .withColumn("lane", floor(col("place") * n_buckets))
    )

    preceding_buckets = (
        Window.partitionBy("shard")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy("shard", "lane")
        .count()
        .select(
            "shard",
            "lane",
            zeroifnull(F.sum("count").over(preceding_buckets)).alias("first_slot"),
        )
    )
    bucket_window = Window.partitionBy("shard", "lane").orderBy(
        "place", col("row")[key]
    )
    # The offsets are safe to broadcast: one row per shard and bucket, regardless of input size.
    joined = bucketed.join(broadcast(bucket_offsets), ["shard", "lane"])
    return unpack_rows(
        joined, "shard", slot=col("first_slot") + row_number().over(bucket_window) - 1
    )
