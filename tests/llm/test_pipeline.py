from collections import Counter

import pytest

import corpus_pipeline
from orderlake.llm.frames import stored
from tests.llm.support import (
    make_edge_case_documents,
    make_document,
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import losing_first_attempts, values

LEAKED_BENCHMARK_TEXT = generate_text("benchmark", 30)


def collect_stage_results(df, corpus, preprocess=lambda df: df):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        df = results[name] = stored(stage(df.sparkSession, preprocess(df), corpus))
    return results


@pytest.fixture
def corpus(tmp_path):
    clean_docs = [
        make_document(doc_id, generate_text(doc_id, 150), source="abc"[doc_id % 3])
        for doc_id in range(30)
    ]
    bad_texts = {
        30: generate_text(30, 150).upper(),
        31: generate_text(31, 20),
        32: generate_text(1, 150),
        33: replace_words(generate_text(2, 150), 75),
        34: f"{generate_text(34, 100)} {LEAKED_BENCHMARK_TEXT}",
    }
    return write_corpus(
        tmp_path,
        clean_docs + [make_document(*row) for row in bad_texts.items()],
        {1: LEAKED_BENCHMARK_TEXT},
    )


def test_each_stage_filters_expected_documents_despite_task_retries(spark, corpus):
    results = collect_stage_results(
        spark.read.parquet(f"{corpus}/documents.parquet"), corpus, losing_first_attempts
    )
    ids = {name: values(df, "doc_id") for name, df in results.items()}
    assert ids["quality_rules"] == [*range(30), 32, 33, 34]
    assert ids["near_dedup"] == [*range(30), 34]
    assert ids["decontamination"] == list(range(30))
    # Three equally sized sources with weights 5, 2 and 1 have sampling rates of 15/8, 6/8 and 3/8.
    copy_counts = Counter(ids["mixing"])
    assert all(
        copy_counts[doc_id] in ((1, 2) if doc_id % 3 == 0 else (0, 1))
        for doc_id in range(30)
    )
    assert ids["sharding"] == ids["mixing"]

    shard_columns = ("doc_id", "shard", "slot")
    assert values(corpus_pipeline.run(spark, corpus), *shard_columns) == values(
        results["sharding"], *shard_columns
    )


def test_each_stage_handles_edge_cases_and_preserves_columns(spark, corpus):
    df = add_conflicting_columns(
        documents(spark, make_edge_case_documents()),
        "kept",
        "n_words",
        "contaminated",
        "copy",
    )
    results = {
        name: stored(stage(spark, df, corpus)) for name, stage in corpus_pipeline.STAGES
    }
    for name, result in results.items():
        assert result.columns == df.columns + ["shard", "slot"] * (name == "sharding")
        assert preserves_conflicting_columns(result)
    counts = {
        name: result.count() for name, result in results.items() if name != "mixing"
    }
    assert counts == {
        "quality_rules": 9,
        "near_dedup": 9,
        "decontamination": 14,
        "sharding": 14,
    }


def test_empty_corpus_produces_empty_results(spark, corpus):
    assert all(
        df.isEmpty()
        for df in collect_stage_results(documents(spark, []), corpus).values()
    )
