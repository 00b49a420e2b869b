import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import near_duplicates
from orderlake.llm.components import connected_components
from orderlake.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    mark_near_duplicates,
)
from orderlake.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tests.llm.support import (
    make_edge_case_documents,
    make_document,
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    split_words,
    add_conflicting_columns,
)
from tests.support import values

REPEATED_PHRASE = "a b c d e f " * 12
TEXT_PAIRS = [
    (generate_text(1, 100), replace_words(generate_text(1, 100), 50)),
    (
        f"{generate_text(1, 30)} {REPEATED_PHRASE}",
        f"{generate_text(1, 20)} a b c d e f a b c d e",
    ),
    (generate_text(1, 40), generate_text(2, 40)),
    ("Two words", "two\nWORDS"),
]


def compute_reference_similarity(text_a, text_b):
    def compute_shingle_weights(text):
        words = split_words(text.lower())
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        return Counter(
            {shingle: 1 + math.log(count) for shingle, count in counts.items()}
        )

    x = compute_shingle_weights(text_a)
    y = compute_shingle_weights(text_b)
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    shared_weights = [
        (xi, yi, n) for (xi, yi), n in weight_pair_counts.items() if xi and yi
    ]
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weight_pair_counts.items())
        for xi, yi, n in shared_weights
    )


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def compute_brute_force_classes(texts):
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if compute_reference_similarity(texts[a], texts[b]) >= 0.8 - 1e-9
    ]
    return find_connected_components(range(len(texts)), edges)


def compute_duplicate_classes(spark, texts, similarity=Similarity()):
    return dict(
        values(
            mark_near_duplicates(documents(spark, texts), similarity),
            "doc_id",
            "class_id",
        )
    )


@pytest.mark.parametrize("pair", TEXT_PAIRS)
def test_similarity_matches_reference_and_signatures_approximate_it(pair):
    shingles = weighted_shingles(pa.array(pair), 5)
    expected = compute_reference_similarity(*pair)
    assert probability_jaccard(shingles.of(0), shingles.of(1)) == pytest.approx(
        expected
    )
    signature_a, signature_b = compute_signatures(shingles, 4096)
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.025)


def test_signature_is_independent_of_other_texts_in_block():
    texts = [generate_text(1, 2000), "", generate_text(2, 8), REPEATED_PHRASE]
    batch_signatures = compute_signatures(weighted_shingles(pa.array(texts), 5), 128)
    individual_signatures = [
        compute_signatures(weighted_shingles(pa.array([text]), 5), 128)[0]
        for text in texts
    ]
    assert np.array_equal(batch_signatures, individual_signatures)


def test_finds_connected_components_of_long_chain_and_random_graph(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, *edges[:5], (7, None)], "node long, other long")
    )
    expected = find_connected_components(range(300), edges)
    assert values(components_df, "node", "other") == [
        (node, label) for node, label in expected.items() if node != label
    ]


def test_similarity_threshold_is_inclusive(spark):
    # The two pairs share 80 and 79 of 100 shingles, respectively.
    texts = [
        generate_text(1, 104),
        generate_text(1, 84),
        generate_text(2, 104),
        generate_text(2, 83),
    ]
    assert compute_duplicate_classes(spark, texts) == {0: 0, 1: 0, 2: 2, 3: 3}


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(bands=12, slots_per_band=1)]
)
def test_classes_match_brute_force_for_chained_edits_in_large_lsh_buckets(
    spark, similarity
):
    rng = random.Random(3)
    texts = [generate_text("base", 100)]
    for edit_id in range(90):
        texts.append(
            replace_words(
                rng.choice(texts),
                *rng.sample(range(100), rng.randint(1, 4)),
                mark=edit_id,
            )
        )
    texts += [
        f"{generate_text('notice', 80)} {generate_text(seed, rng.randint(8, 30))}"
        for seed in range(40)
    ] + texts[:3]
    rng.shuffle(texts)
    assert compute_duplicate_classes(
        spark, texts, similarity
    ) == compute_brute_force_classes(texts)


def test_avoids_all_pairs_comparison_for_large_classes_and_shared_passages(
    spark, monkeypatch
):
    original_verified = near_duplicates._verified
    pair_counts = []

    def count_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_pairs)
    near_duplicate_texts = [
        replace_words(generate_text("base", 200), edit_id % 200, mark=edit_id)
        for edit_id in range(600)
    ]
    shared_passage_texts = [
        f"{generate_text('notice', 80)} {generate_text(seed, 25)}"
        for seed in range(600)
    ]
    assert compute_duplicate_classes(
        spark, near_duplicate_texts + shared_passage_texts
    ) == {doc_id: 0 if doc_id < 600 else doc_id for doc_id in range(1200)}
    assert sum(pair_counts) < 15 * 1200


def test_assigns_duplicate_classes_to_edge_case_documents(spark):
    input_df = add_conflicting_columns(
        documents(spark, make_edge_case_documents()), "class_id"
    )
    marked_df = mark_near_duplicates(input_df)
    duplicates = values(marked_df.where("class_size > 1"), "class_id", "doc_id")
    assert duplicates == [(-8, -8), (-8, 1), (-8, 1), (4, None), (4, 4), (4, 5), (4, 6)]
    assert marked_df.count() == input_df.count() and preserves_conflicting_columns(
        marked_df
    )


def test_keeps_exactly_one_row_per_class_even_with_identical_rows(spark):
    input_df = add_conflicting_columns(documents(spark, make_edge_case_documents() * 2))
    deduplicated_df = drop_near_duplicates(input_df)
    assert values(deduplicated_df, "doc_id") == [None, None, -8, 2, 2, 3, 4, 7, 2**62]
    assert (
        deduplicated_df.columns == input_df.columns
        and preserves_conflicting_columns(deduplicated_df)
    )


def test_breaks_ties_on_id_and_text_using_remaining_columns(spark):
    docs_df = documents(
        spark, [make_document(1, "the same words", source=source) for source in "bac"]
    )
    assert values(drop_near_duplicates(docs_df), "source") == ["a"]


def test_empty_input_returns_no_rows(spark):
    assert compute_duplicate_classes(spark, []) == {}
