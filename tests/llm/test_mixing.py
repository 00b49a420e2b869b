from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from orderlake.llm import mixing, queries
from tests.llm.support import (
    make_edge_case_documents,
    documents,
    preserves_conflicting_columns,
    split_words,
    add_conflicting_columns,
)
from tests.support import to_multiset, collect_records, values


def compute_repetition_rates(spark, sources, **limits):
    sources_df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    return mixing.repetition_rates(sources_df, **limits)


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        [(name,) for name in (None, "é", "b", "Z", "a10", "a2", "")], "source string"
    )
    weights = dict(
        values(
            mixing.with_round_robin_weights(sources_df, (5, 2, 1)), "source", "weight"
        )
    )
    assert weights == {"": 5, "Z": 2, "a10": 1, "a2": 5, "b": 2, "é": 1, None: 5}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Uncapped, A's target would be 500. Redistributing its excess raises B from 250 to 485, which also exceeds B's cap.
    rates_df = compute_repetition_rates(
        spark,
        [
            ("A", 10, 4.0),
            ("B", 90, 2.0),
            ("C", 600, 1.0),
            (None, 300, 1.0),
            ("empty", 0, 9.0),
        ],
    )
    expected = {"A": 30, "B": 270, "C": 350, None: 350, "empty": 0}
    assert dict(values(rates_df, "source", "target")) == pytest.approx(expected)
    assert max(values(rates_df, "rate")) == 3


def test_rates_are_capped_when_sources_cannot_fill_the_budget(spark):
    rates_df = compute_repetition_rates(
        spark,
        [("A", 10, 1.0), ("B", 10, 1.0), ("C", 980, 0.0), ("D", 5, None)],
        max_repeats=2,
    )
    assert values(rates_df, "source", "rate") == [
        ("A", 2),
        ("B", 2),
        ("C", 0),
        ("D", 0),
    ]


def test_copies_per_document_equal_floor_or_ceiling_of_rate(spark):
    docs_df = spark.range(9000).select(
        col("id").alias("doc_id"), (col("id") % 3).cast("string").alias("source")
    )
    rates_df = compute_repetition_rates(
        spark, [("0", 3000, 9.0), ("1", 3000, 1.0)], share=1.25
    )
    mixed_df = mixing.mix(docs_df, rates_df)
    copy_counts = Counter(values(mixed_df, "doc_id"))
    assert [
        {copy_counts[doc_id] for doc_id in range(source, 9000, 3)}
        for source in range(3)
    ] == [{2, 3}, {0, 1}, {0}]
    assert Counter(values(mixed_df, "source")) == pytest.approx(
        {"0": 6750, "1": 750}, abs=90
    )
    assert len(set(values(mixed_df, "doc_id", "copy"))) == copy_counts.total()
    assert (
        to_multiset(mixing.mix(docs_df.repartition(3), rates_df))
        == to_multiset(mixed_df)
        != to_multiset(mixing.mix(docs_df, rates_df, seed=1))
    )


def test_source_sizes_and_mix_handle_edge_case_documents(spark):
    input_df = add_conflicting_columns(
        documents(spark, make_edge_case_documents()), "copy", "copies", "target"
    )
    sizes_df = mixing.source_sizes(input_df)
    expected = Counter()
    for row in make_edge_case_documents():
        expected[row["source"]] += len(split_words(row["text"]))
    assert dict(values(sizes_df, "source", "source_size")) == expected

    mixed_df = mixing.mix(
        input_df,
        mixing.repetition_rates(
            sizes_df.withColumn("weight", lit(1)), share=9, max_repeats=2
        ),
    )
    assert to_multiset(mixed_df.drop("copy")) == to_multiset(
        input_df.union(input_df).drop("copy")
    ) and preserves_conflicting_columns(mixed_df)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    rates_df = mixing.repetition_rates(
        mixing.with_round_robin_weights(mixing.source_sizes(docs_df), [1])
    )
    assert values(mixing.mix(docs_df, rates_df), "copy") == []


def test_query_allocates_total_corpus_size_across_sources(spark, sample_archive):
    rows = collect_records(queries.source_mix(spark, sample_archive))
    corpus_size = sum(row["size"] for row in rows)
    assert sum(
        {row["source"]: row["target"] for row in rows}.values()
    ) == pytest.approx(corpus_size)
    assert all(
        abs(row["copies"] - row["target"] / row["source_size"]) < 1 for row in rows
    )
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
