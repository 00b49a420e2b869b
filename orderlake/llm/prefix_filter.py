"""An exact prefix filter for candidate pairs of texts that could connect two near-duplicate classes.

Shingles that occur in exactly the same texts form a *passage*, and passages are ordered from rare to common. The
overlap of two texts lies within their first common passage and the later ones. If these make up a fraction a of one
text's weight and b of the other's, their probability Jaccard similarity is at most 1 / (1/a + 1/b - 1). A text's
*profile* at a passage records its remaining weight and shingle count, which prunes nearly all pairs without reading
either text.

Rows identify a text by its ``node``, and its current class by its ``label``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.blocks import signed, iter_text_blocks
from orderlake.llm.frames import stored
from orderlake.llm.probminhash import weighted_shingles
from orderlake.operators.joins import join_groups

_BLOCK_BYTES = 1 << 20
# Weights are rounded so that equal profiles compare equal. The tolerance on the bound exceeds the rounding error.
_DECIMALS, _TOLERANCE = 8, 1e-6


def find_cross_class_groups(
    rows: DataFrame, key: str, *aggregations: Column
) -> DataFrame:
    """Aggregate labelled rows by ``key``, and keep the groups that span more than one class."""
    groups = rows.groupBy(key).agg(
        (F.min("label") != F.max("label")).alias("is_mixed"), *aggregations
    )
    return groups.where("is_mixed").drop("is_mixed")


def select_prefix_passages(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each ``passage`` that could be the first a text shares with a match, and the text's ``profile`` there."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, "text", block_bytes=_BLOCK_BYTES):
            shingles = weighted_shingles(block["text"], width)
            row_indices = shingles.owners()
            columns = {
                name: block[name].take(row_indices) for name in ("node", "label")
            }
            columns["total"] = np.bincount(row_indices, shingles.weights)[row_indices]
            yield pa.record_batch(
                {
                    **columns,
                    "shingle": signed(shingles.hashes),
                    "weight": shingles.weights,
                }
            )

    postings = texts.mapInArrow(
        explode_shingles,
        "node long, label long, total double, shingle long, weight double",
    )
    aggregations = (
        bit_xor(xxhash64("node")).alias("passage"),
        count("*").alias("n_holders"),
    )
    passages = (
        postings.join(
            stored(find_cross_class_groups(postings, "shingle", *aggregations)),
            "shingle",
        )
        .groupBy("node", "label", "total", "n_holders", "passage")
        .agg(F.sum("weight").alias("weight"), count("*").alias("shingles"))
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("n_holders"), "passage")
    profile = struct(
        F.round("total", _DECIMALS).alias("total"),
        F.round(F.sum("weight").over(suffix_window), _DECIMALS).alias("weight"),
        F.sum("shingles").over(suffix_window).alias("shingles"),
    )
    profiles = passages.select("node", "label", "passage", profile.alias("profile"))
    return profiles.where(
        _meets_threshold(_inverse_share(col("profile")), lit(1), threshold)
    )


def with_centres(postings: DataFrame, threshold: float) -> DataFrame:
    """Keep cross-class passages and add each one's ``centre``: the text with the largest remaining weight fraction."""
    postings = postings.select("node", "label", "passage", "profile")
    inverse_share = _inverse_share(col("profile"))
    centre = F.min(
        struct(inverse_share.alias("own"), "node", "label", "profile")
    ).alias("centre")
    joined = join_groups(
        postings, find_cross_class_groups(postings, "passage", centre), ["passage"]
    )
    candidates = joined.where(
        _meets_threshold(inverse_share, col("centre.own"), threshold)
    )
    return stored(
        candidates.withColumn("is_outsider", col("label") != col("centre.label"))
    )


def pairs_with_centre(postings: DataFrame, threshold: float) -> DataFrame:
    candidates = postings.where(
        col("is_outsider")
        & _could_link(col("profile"), col("centre.profile"), threshold)
    )
    return candidates.select("node", col("centre.node").alias("other"))


def non_centre_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs between a text outside the centre's class and any non-centre text with the same passage.

    Even a huge cluster of duplicates has few distinct profiles, so profiles are joined first and only the matches are
    expanded into pairs.
    """
    group_key = struct("passage", "profile", "is_outsider").alias("kind")
    texts = postings.where(col("node") != col("centre.node")).select(
        group_key, "node", "label"
    )
    groups = texts.groupBy("kind").agg(
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label")
    )
    other_class_groups = groups.where("kind.is_outsider").toDF(
        "other_kind", "other_only_label"
    )
    matches = groups.join(
        other_class_groups, col("kind.passage") == col("other_kind.passage")
    ).where(
        ~(col("only_label") == col("other_only_label")).eqNullSafe(True)
        & _could_link(col("kind.profile"), col("other_kind.profile"), threshold)
    )
    pairs = texts.join(matches, "kind").join(
        texts.toDF("other_kind", "other", "other_label"), "other_kind"
    )
    return pairs.where(
        ~col("kind.is_outsider") | (col("label") < col("other_label"))
    ).select("node", "other")


def _could_link(left: Column, right: Column, threshold: float) -> Column:
    """Check whether the similarity upper bound of two profiles meets the threshold.

    The overlap is at most the smaller remaining shingle count, and each unshared shingle has a weight of at least 1.
    """
    max_overlap = least(left["shingles"], right["shingles"])
    return _meets_threshold(
        *(
            _inverse_share(side, side["shingles"] - max_overlap)
            for side in (left, right)
        ),
        threshold
    )


def _inverse_share(profile: Column, unshared: Column | int = 0) -> Column:
    return profile["total"] / (profile["weight"] - unshared)


def _meets_threshold(
    inverse_share: Column, other_inverse_share: Column, threshold: float
) -> Column:
    return 1 / (inverse_share + other_inverse_share - 1) >= threshold - _TOLERANCE
