"""Remove boilerplate lines shared by many sites, such as cookie notices and licence lines.

Detection uses a line's distinct site count rather than its frequency, so lines repeated within one site are kept. A
HyperLogLog sketch per line decides the clear cases in bounded memory, and only borderline lines are counted exactly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from orderlake.functions.binding import let
from orderlake.llm.frames import (
    DOCUMENT_KEY,
    pack_documents,
    select_keyed_text,
    stored,
    unpack_rows,
)
from orderlake.llm.text import digest, indexes
from orderlake.operators.joins import join_groups

_TRIM_CHARS = " \t\x0b\x0c\r"
_MARGIN_STANDARD_ERRORS = 8


def find_boilerplate_lines(
    documents: DataFrame,
    min_sites: int,
    site_col: str = "source",
    register_bits: int = 10,
    min_original_sites: int | None = None,
) -> DataFrame:
    """Return the lines found on at least ``min_sites`` sites, as ``line_hash``, ``n_sites`` and ``is_exact``.

    Lines are trimmed before comparison, and blank lines are ignored. All documents with a null site count as one
    site. ``n_sites`` is exact if the estimate is within eight standard errors of the threshold.

    Args:
        min_original_sites: A lower threshold that counts only original documents, meaning those in which at most half
            of the lines appear on that many sites. It catches rarer notices without flagging pages that a few sites
            have copied.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    lower_threshold = min_sites if min_original_sites is None else min_original_sites
    if not 2 <= lower_threshold <= min_sites:
        raise ValueError("min_original_sites must be between 2 and min_sites")
    occurrences = _explode_lines(
        select_keyed_text(documents, site=col(site_col))
    ).withColumn("site", xxhash64("site"))
    sketch = hll_sketch_agg("site", register_bits)
    estimates = stored(
        occurrences.groupBy("line_hash")
        .agg(
            count("*").alias("n_sightings"),
            hll_sketch_estimate(sketch).alias("n_sites"),
        )
        .where(col("n_sightings") >= lower_threshold)
        .drop("n_sightings")
    )

    margin = math.ceil(
        min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**register_bits)
    )
    borderline_lines = estimates.where(
        col("n_sites").between(lower_threshold - margin, min_sites + margin)
    )
    exact_counts = (
        occurrences.join(borderline_lines, "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"))
        .where(col("n_sites") >= lower_threshold)
    )
    approx_counts = estimates.where(col("n_sites") > min_sites + margin)
    shared_lines = stored(
        exact_counts.withColumn("is_exact", lit(True)).union(
            approx_counts.withColumn("is_exact", lit(False))
        )
    )
    if lower_threshold == min_sites:
        return shared_lines

    original_counts = _count_original_sites(occurrences, shared_lines).where(
        col("n_sites") >= lower_threshold
    )
    rare_lines = shared_lines.where(col("n_sites") < min_sites).join(
        original_counts, "line_hash", "left_semi"
    )
    return stored(shared_lines.where(col("n_sites") >= min_sites).union(rare_lines))


def remove_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove all lines found by :func:`find_boilerplate_lines` from ``text``, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and retained lines are unchanged. Null text stays null and, like empty text, has zero
    lines. Duplicate rows get the same result, existing columns with the output names are overwritten, and empty input
    gives empty output.
    """
    matches = _explode_lines(select_keyed_text(documents)).join(
        lines, "line_hash", "left_semi"
    )
    removals = matches.groupBy(*DOCUMENT_KEY).agg(collect_set("place").alias("places"))

    text = col("text")
    removed_indices = col("places")
    retained_lines = let(
        split(text, "\n"),
        lambda all_lines: transform(
            array_except(indexes(size(all_lines)), removed_indices),
            lambda i: all_lines[i],
        ),
    )
    return unpack_rows(
        join_groups(
            pack_documents(documents).drop("text"), removals, DOCUMENT_KEY, "left"
        ).select("*", "row.text"),
        text=when(removed_indices.isNull(), text).otherwise(
            array_join(retained_lines, "\n")
        ),
        n_lines=when(text != "", size(split(text, "\n"))).otherwise(0).cast("long"),
        n_removed=zeroifnull(array_size(removed_indices)).cast("long"),
    )


def _count_original_sites(occurrences: DataFrame, shared_lines: DataFrame) -> DataFrame:
    """Count distinct sites per shared line, excluding documents that consist mostly of shared lines."""
    flagged = occurrences.join(
        shared_lines.select("line_hash", col("line_hash").alias("shared_hash")),
        "line_hash",
        "left",
    )
    pages = flagged.groupBy(*DOCUMENT_KEY, "site").agg(
        (2 * count("shared_hash") <= count("*")).alias("is_original"),
        collect_set("shared_hash").alias("hashes"),
    )
    original_occurrences = pages.where("is_original").select(
        "site", explode("hashes").alias("line_hash")
    )
    return original_occurrences.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    exploded = texts.select("*", posexplode(split("text", "\n")).alias("place", "line"))
    trimmed_line = btrim("line", lit(_TRIM_CHARS))
    return exploded.where(trimmed_line != "").withColumn(
        "line_hash", digest(trimmed_line)
    )
