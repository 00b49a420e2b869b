"""Order outcome probabilities from a per-product absorbing Markov chain of observed status transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from orderlake.functions.binding import let
from orderlake.operators.history import BY_ORDER, with_order_hash
from orderlake.reports.lifecycle import order_steps
from orderlake.schemas import LIFECYCLE, OPEN_STATUSES

OUTCOMES = ("delivered", "cancelled", "returned", "stalled")


def outcome_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of each final outcome per product and status, based on observed transitions.

    An order is attributed to its lowest product id and counts as stalled if its last status is open. The chain is
    solved exactly, including cycles, from one small transition count matrix per product.
    """
    events = events.where(col("status").isin(*LIFECYCLE))
    outcome = when(col("status").isin(*OPEN_STATUSES), "stalled").otherwise(
        col("status")
    )
    target = coalesce("next_status", concat(lit("ends_"), outcome))
    by_order = (
        order_steps(events)
        .groupBy(*BY_ORDER, concat_ws(">", "status", target).alias("move"))
        .count()
    )
    products = (
        with_order_hash(events)
        .groupBy(BY_ORDER)
        .agg(F.min("product_id").alias("product_id"))
    )
    transitions = (
        by_order.join(products, BY_ORDER)
        .groupBy("product_id", "move")
        .agg(F.sum("count").alias("count"))
    )
    # The map is bounded at 60 entries: six statuses, each with six successors and four outcomes.
    count_map = map_from_entries(collect_list(struct("move", "count")))
    by_product = transitions.groupBy("product_id").agg(count_map.alias("tally"))

    targets = [*LIFECYCLE, *(f"ends_{outcome}" for outcome in OUTCOMES)]
    transition_keys = lit(
        [[f"{status}>{target}" for target in targets] for status in LIFECYCLE]
    )
    count_matrix = transform(
        transition_keys,
        lambda row: transform(
            row, lambda key: zeroifnull(col("tally")[key]).cast("double")
        ),
    )
    solved = by_product.withColumn("counts", count_matrix).withColumn(
        "chances",
        aggregate(
            sequence(lit(0), lit(len(LIFECYCLE) - 1)), "counts", _eliminate_state
        ),
    )
    states = solved.withColumn("status", lit(list(LIFECYCLE))).select(
        "product_id", inline(arrays_zip("status", "counts", "chances"))
    )
    probabilities = {
        outcome: col("chances")[len(LIFECYCLE) + index]
        for index, outcome in enumerate(OUTCOMES)
    }
    return states.where(_total(col("counts")) > 0).select(
        "product_id",
        "status",
        _total(col("counts")).cast("long").alias("event_count"),
        *(
            probability.alias(f"p_{outcome}")
            for outcome, probability in probabilities.items()
        ),
    )


def _eliminate_state(matrix: Column, state: Column) -> Column:
    """Redistribute the incoming weight of ``state`` over its outgoing transitions, excluding its self-loop.

    Once every status is eliminated, each row holds only outcome probabilities. No subtraction is involved,
    so an unreachable outcome keeps a probability of exactly zero.
    """

    def mask_state(row: Column) -> Column:
        return transform(
            row, lambda weight, target: when(target == state, 0.0).otherwise(weight)
        )

    def redistribute(exit_probs: Column) -> Column:
        return transform(
            matrix,
            lambda row, source: when(source == state, exit_probs).otherwise(
                zip_with(
                    mask_state(row),
                    exit_probs,
                    lambda weight, exit_prob: weight + row[state] * exit_prob,
                )
            ),
        )

    return let(_shares(mask_state(matrix[state])), redistribute)


def _shares(weights: Column) -> Column:
    return let(
        _total(weights),
        lambda total: transform(weights, lambda w: zeroifnull(try_divide(w, total))),
    )


def _total(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda total, weight: total + weight)
