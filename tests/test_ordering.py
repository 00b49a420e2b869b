"""Operators that sort large groups in segments match the results of a full sort of each group."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc

from orderlake.operators.joins import join_groups
from orderlake.operators.ranking import top_n_per_group
from orderlake.operators.sequences import (
    with_sequence_columns,
    detect_skewed_groups,
    running_max,
    running_sum,
)
from tests.support import values

GROUPS = ["busy", "busy", "quiet", "", None]


def sort_and_group_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: str(row[0]))
    return [
        (group, list(group_rows))
        for group, group_rows in groupby(sorted_rows, key=lambda row: row[0])
    ]


@pytest.mark.parametrize(
    "size", [8, 56, 150], ids=lambda size: f"{size} rows in 8 segments"
)
@pytest.mark.parametrize("cut", ["none", "largest", "all"])
def test_sequence_columns_are_correct_across_segment_boundaries(
    spark, as_if_large, size, cut
):
    rng = random.Random(size)
    rows = [
        (rng.choice(GROUPS), position, rng.choice([None, *range(9)]))
        for position in range(size)
    ]
    df = spark.createDataFrame(
        rows, "group string, position long, value long"
    ).repartition(4)
    result_df = with_sequence_columns(
        df,
        ["group"],
        ["position"],
        (
            detect_skewed_groups(df, ["group"], most_rows=size // 4)
            if cut == "largest"
            else cut == "all"
        ),
        following={"next": col("value")},
        preceding={
            "total": running_sum(col("value")),
            "peak": running_max(col("value")),
        },
    )

    expected = []
    for _, group_rows in sort_and_group_rows(rows):
        for index, (_, position, _) in enumerate(group_rows):
            preceding_values = [
                value for _, _, value in group_rows[:index] if value is not None
            ]
            next_value = (
                group_rows[index + 1][2] if index + 1 < len(group_rows) else None
            )
            expected.append(
                (
                    position,
                    next_value,
                    sum(preceding_values),
                    max(preceding_values, default=None),
                )
            )
    assert values(result_df, "position", "next", "total", "peak") == sorted(expected)


def test_only_groups_above_row_threshold_are_skewed(spark):
    df = spark.createDataFrame([(None,)] * 3 + [("a",)] * 2, "group string")
    assert (
        values(df.where(detect_skewed_groups(df, ["group"], most_rows=2)), "group")
        == [None] * 3
    )
    assert detect_skewed_groups(df, ["group"], most_rows=3) is False


def test_top_n_ranks_rows_within_each_group(spark):
    df = spark.range(10).select((col("id") % 2).alias("group"), "id")
    top_n_df = top_n_per_group(df, ["group"], [desc("id")], 2, "place")
    assert values(top_n_df, "group", "place", "id") == [
        (0, 1, 8),
        (0, 2, 6),
        (1, 1, 9),
        (1, 2, 7),
    ]


def test_join_groups_is_null_safe(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "group string")
    groups_df = spark.createDataFrame([(None, 1), ("a", 2)], "group string, size long")
    assert values(join_groups(df, groups_df, ["group"], "left"), "group", "size") == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]
