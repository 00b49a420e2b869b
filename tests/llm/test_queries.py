"""Compare the queries with reference SQL on the sample corpus and an edge-case corpus."""

import pytest

from orderlake import definitions
from orderlake.llm import queries
from tests.llm.support import (
    make_distinct_edge_case_documents,
    make_document,
    generate_text,
    write_corpus,
)
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    boilerplate_docs = [
        make_document(
            100 + site,
            f"{generate_text(site, 8)}\n We use cookies.\r\n",
            source=f"s{site}",
        )
        for site in range(10)
    ]
    benchmark_items = {
        9: generate_text(1, 25).upper(),
        10: generate_text(1, 12),
        11: "again, AGAIN",
        12: None,
        13: "?!",
        14: "🧺",
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        make_distinct_edge_case_documents() + boilerplate_docs,
        benchmark_items,
    )


@pytest.fixture(params=["sample_archive", "awkward_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name", ["substring_dedup", "benchmark_contamination", "boilerplate_removal"]
)
def test_query_matches_reference_sql(spark, corpus, name):
    assert_matches_sql(
        getattr(queries, name)(spark, corpus), definitions.load(f"llm/{name}"), corpus
    )


def test_base_quality_metrics_match_reference_sql(spark, corpus):
    metrics_df = queries.divergence_quality(spark, corpus).drop(
        "kept", "character_distance", "word_distance"
    )
    assert_matches_sql(
        metrics_df, definitions.load("llm/base_quality_measures"), corpus
    )
