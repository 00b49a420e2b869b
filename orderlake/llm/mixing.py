"""Mix sources to target weights by upsampling or downsampling whole documents.

The steps are :func:`source_sizes`, a ``weight`` column of the caller's choice, :func:`repetition_rates` and
:func:`mix`. Documents are never grouped, so skewed source sizes are not a problem.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from orderlake.llm.frames import pack_rows, stored, unpack_rows
from orderlake.llm.text import indexes, uniform_hash, word_count
from orderlake.operators.joins import join_groups
from orderlake.operators.sequences import with_sequence_columns, running_sum


def source_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each ``source`` with its ``source_size``: the sum of ``size``, which defaults to the word count.

    A null source forms its own group, a null size counts as 0, and duplicate rows are counted each time.
    """
    size = word_count("text") if size is None else size
    return stored(
        documents.groupBy("source").agg(zeroifnull(F.sum(size)).alias("source_size"))
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` from ``weights`` round-robin, in code point order with nulls last."""
    order_by = [asc_nulls_last("source")]
    numbered = with_sequence_columns(
        sources, [], order_by, True, preceding={"turn": running_sum(lit(1))}
    )
    weight = lit([float(weight) for weight in weights])[
        (col("turn") % len(weights)).cast("int")
    ]
    return numbered.withColumn("weight", weight).drop("turn")


def repetition_rates(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` size and the sampling ``rate`` needed to reach it.

    A budget of ``share`` times the total size is allocated by ``weight``. Each target is capped at ``max_repeats``
    times its source size, and the excess is redistributed by weight. A source whose size is 0, or whose weight is
    null or not positive, gets target and rate 0. If the sources cannot fill the budget, all stop at their cap.
    """
    sources = stored(
        sources.select(
            "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
        )
    )
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    total_size, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(weight))
    ).first()

    # Water-filling: sources reach their caps in this order. Each row assumes all preceding sources are capped, which
    # never overestimates the size per unit of weight and is exact for the first uncapped source.
    prefix_sums = {"filled": running_sum(cap), "retired": running_sum(weight)}
    candidates = with_sequence_columns(
        sources.where(weight > 0),
        [],
        [cap / weight, "source"],
        True,
        preceding=prefix_sums,
    )
    size_per_weight = try_divide(
        share * total_size - col("filled"), total_weight - col("retired")
    )
    target = least(
        cap, weight * (candidates.agg(F.max(size_per_weight)).first()[0] or 0.0)
    )
    return sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, "source_size"))}
    )


def plan_copies(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the source's rate stochastically rounded to an integer.

    Rounding uses a hash of ``seed`` and ``doc_id``, so it is consistent across reruns and across a source's rows with
    the same id, including null. A source without a rate gets 0 copies. Columns with these three names are replaced.
    """
    joined = join_groups(
        pack_rows(documents, source=col("source"), doc_id=col("doc_id")),
        rates,
        ["source"],
        "left",
    )
    rate = zeroifnull("rate")
    round_up = uniform_hash(lit("mix"), lit(seed), "doc_id") < rate - floor(rate)
    return unpack_rows(
        joined,
        "source_size",
        "target",
        copies=(floor(rate) + round_up.cast("int")).cast("int"),
    )


def mix(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document according to :func:`plan_copies`, adding a zero-based ``copy`` index.

    All other columns are unchanged. Empty input produces empty output.
    """
    planned = plan_copies(
        pack_rows(documents, source=col("source"), doc_id=col("doc_id")), rates, seed
    )
    return unpack_rows(
        planned.select("row", explode(indexes(col("copies"))).alias("copy")), "copy"
    )
