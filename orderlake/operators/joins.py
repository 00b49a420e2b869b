"""Null-safe joins on grouping columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderlake.functions.rules import all_of

_BITMAP_WORDS = 1 << 20


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups`` (one row per key) on null-safe keys. Supports inner, left, semi and anti joins.

    Spark broadcasts ``groups`` only if it is below the broadcast threshold. Otherwise the null-safe keys force
    a shuffle on both sides, even if ``groups`` was just aggregated on the same columns. That plan allows
    adaptive query execution to split a skewed key across multiple tasks.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(groups.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def split_by_possible_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``lookup`` and definite non-matches.

    Only the first part needs an exact join. This broadcasts a single-hash Bloom filter of up to about a million words,
    so the false positive rate grows with the size of ``lookup``. The keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_get("_bits", bit_index) == 1)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def filter_to_matching_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep exactly the rows whose keys occur in ``lookup``, prefiltering so that few unmatched rows are shuffled."""
    candidates, _ = split_by_possible_match(df, lookup, keys)
    return join_groups(candidates, lookup.select(*keys).distinct(), keys, "left_semi")
