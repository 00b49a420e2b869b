import random

import pytest

from orderlake.llm.decontamination import mark_contamination
from orderlake.llm.positional_index import PositionalIndex
from tests.llm.support import (
    make_edge_case_documents,
    documents,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import values


def items(spark, *rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def search(index, phrases, slop=0):
    rows = [(phrase_id, phrase.split()) for phrase_id, phrase in enumerate(phrases)]
    phrases_df = index.postings.sparkSession.createDataFrame(
        rows, "phrase_id int, terms array<string>"
    )
    return values(
        index.search(phrases_df, slop), "phrase_id", "doc_id", "start", "distance"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_saved_index_search_matches_brute_force_scan(
    spark, as_if_large, tmp_path, broadcast_bytes
):
    rng = random.Random(1)
    texts = [rng.choices("abcd", [8, 4, 2, 1], k=60) for _ in range(12)]
    phrases = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(1, 6)) for _ in range(40)
    ]
    PositionalIndex.build(
        documents(spark, map(" ".join, texts)), str(tmp_path / "index")
    )
    index = PositionalIndex(
        PositionalIndex.open(spark, str(tmp_path / "index")).postings, broadcast_bytes
    )
    assert search(index, [*map(" ".join, phrases), ""]) == [
        (phrase_id, doc_id, start, 0)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


def test_slop_matches_terms_near_their_expected_position(spark):
    texts = [
        "rare two three",
        "rare x two three",
        "rare three two",
        "rare x x two three",
        "two three " * 9,
    ]
    matches = search(
        PositionalIndex.build(documents(spark, texts)), ["rare two three"], slop=1
    )
    assert [(doc_id, distance) for _, doc_id, _, distance in matches] == [
        (0, 0),
        (1, 2),
        (2, 2),
    ]


def test_flags_ten_word_benchmark_overlap_but_not_nine(spark):
    item_words = "one two three four five six seven eight nine ten eleven".split()
    texts = [
        "Intro: " + "-".join(item_words[1:]).upper() + "!",
        " ".join(item_words[:9]),
        "x short item y short item",
    ]
    marked_df = mark_contamination(
        documents(spark, texts),
        items(spark, (1, " ".join(item_words)), (2, "Short item.")),
    )
    assert values(marked_df, "doc_id", "hit_positions", "item_ids", "contaminated") == [
        (0, list(range(1, 11)), [1], True),
        (1, [], [], False),
        (2, [1, 2, 4, 5], [2], True),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    input_df = add_conflicting_columns(
        documents(spark, make_edge_case_documents()), "contaminated", "n_words"
    )
    benchmark_df = items(
        spark,
        *[(1, generate_text(1, 10))] * 2,
        (None, generate_text("no id", 10)),
        (2, generate_text(2, 10)),
        (3, None)
    )
    marked_df = mark_contamination(input_df, benchmark_df).cache()
    assert values(marked_df.where("contaminated"), "doc_id", "n_words", "item_ids") == [
        (None, 80, []),
        (-8, 120, [1]),
        (1, 120, [1]),
        (1, 120, [1]),
        (2, 90, [2]),
        (3, 100, [1]),
    ]
    assert marked_df.count() == input_df.count() and preserves_conflicting_columns(
        marked_df
    )
    marked_df.unpersist()


def test_empty_input_returns_no_rows_and_empty_benchmark_flags_nothing(spark):
    assert (
        values(
            mark_contamination(documents(spark, []), items(spark, (1, "word"))),
            "contaminated",
        )
        == []
    )
    assert values(
        mark_contamination(documents(spark, ["word"]), items(spark)), "contaminated"
    ) == [False]
