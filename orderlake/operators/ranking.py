"""Top-N row selection per group.

Spark plans a filter on ``row_number`` as a window group limit that runs both before and after the shuffle.
Each input task therefore shuffles at most ``limit`` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    ordering: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``."""
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*ordering))
    )
    return ranked.where(col(rank_column) <= limit)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]
) -> DataFrame:
    return top_n_per_group(df, keys, ordering, 1, "_rank").drop("_rank")
