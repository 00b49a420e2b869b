import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlake.llm import queries
from orderlake.llm.katz import KatzModel, good_turing_discounts
from orderlake.llm.scoring import score_documents
from orderlake.sources.archive import read
from tests.llm.support import (
    make_edge_case_documents,
    documents,
    split_words,
    add_conflicting_columns,
)
from tests.support import collect_records, values

START, END = ("start",), ("end",)
VOCABULARY = [f"w{rank}" for rank in range(60)]


def tokens(text):
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END,
    ]


class ReferenceKatzModel:
    """Pure-Python reference implementation of the Katz backoff model, written directly from the formulas."""

    def __init__(self, texts, order, min_count):
        self.order = order
        self.min_count = min_count
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(order):
                    self.followers[history[start:]][token] += 1
        count_histograms = [Counter() for _ in range(order)]
        for history, counts in self.followers.items():
            count_histograms[len(history)].update(counts.values())
        self.discounts = [
            good_turing_discounts(histogram) for histogram in count_histograms
        ]
        self.known = {}

    def events(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[end - self.order + 1 : end]), padded[end])
            for end in range(self.order - 1, len(padded))
        ]

    def probability(self, history, token):
        if history not in self.known:
            counts = self.followers[history]
            discounts = self.discounts[len(history)]
            total = counts.total()
            min_count = self.min_count if history else 1
            discounted_probs = {
                word: (n - discounts[min(n, 6) - 1]) / total
                for word, n in counts.items()
                if n >= min_count
            }
            lower_order_mass = (
                sum(self.probability(history[1:], word) for word in discounted_probs)
                if history
                else 0
            )
            self.known[history] = discounted_probs, (
                1 - sum(discounted_probs.values())
            ) / (1 - lower_order_mass)
        discounted_probs, backoff = self.known[history]
        return discounted_probs.get(token) or backoff * (
            self.probability(history[1:], token) if history else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def generate_markov_texts(seed, n_texts):
    """Generate texts from a first-order Markov chain in which each word has a few likely successors."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n_texts):
        word_ids = [0]
        while rng.random() < 0.95:
            word_ids.append(
                (7 * word_ids[-1] + int(rng.paretovariate(1.2))) % len(VOCABULARY)
            )
        texts.append(" ".join(VOCABULARY[word_id] for word_id in word_ids))
    return texts


def compute_scores(spark, texts, model, column="score"):
    return [
        score
        for _, score in values(
            score_documents(documents(spark, texts), model, passes=2), "doc_id", column
        )
    ]


def test_total_discount_equals_singleton_ngram_count():
    n_grams = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_discounts(n_grams)
    assert discounts[0] == pytest.approx(1 - (0.6 - 0.216) / (1 - 0.216))
    assert sum(
        n_grams[count] * discounts[count - 1] for count in range(1, 6)
    ) == pytest.approx(1000)


@pytest.mark.parametrize(
    "n_grams", [{}, {1: 5}, {2: 9}, {1: 3, 2: 40, 6: 1}, {1: 100, 2: 90, 3: 1}]
)
def test_irregular_counts_are_discounted_and_remain_positive(n_grams):
    assert all(
        0 < discount < count
        for count, discount in enumerate(good_turing_discounts(n_grams), start=1)
    )


@pytest.mark.parametrize(("order", "min_count"), [(1, 1), (2, 1), (3, 2), (4, 1)])
def test_scores_match_reference_model_whose_probabilities_sum_to_one(
    spark, order, min_count
):
    train_texts = generate_markov_texts(1, 150)
    test_texts = [*generate_markov_texts(2, 20), "W0 never heard w1", ""]
    reference = ReferenceKatzModel(train_texts, order, min_count)
    model = KatzModel.train(
        documents(spark, train_texts).repartition(3),
        order=order,
        min_count=min_count,
        passes=2,
    )
    assert compute_scores(spark, test_texts, model) == pytest.approx(
        [reference.score(text) for text in test_texts]
    )
    for history in list(reference.known):
        words = [*reference.followers[()], "unknown"]
        assert sum(
            reference.probability(history, word) for word in words
        ) == pytest.approx(1, abs=1e-9)


def test_singleton_ngrams_are_retained_and_affect_scores(spark):
    model = KatzModel.train(documents(spark, ["a b c", "d b e"]), passes=1)
    assert Counter(values(model.entries().where("count = 1"), "order")) == {
        1: 4,
        2: 8,
        3: 8,
    }
    seen_score, unseen_score = compute_scores(spark, ["a b c", "a b e"], model)
    assert seen_score == pytest.approx(math.log10(0.25 * 0.5**3))
    assert unseen_score < seen_score


@pytest.mark.parametrize(("order", "common_count"), [(3, 1), (4, 12)])
def test_skew_handling_for_frequent_ngrams_preserves_scores(
    spark, monkeypatch, order, common_count
):
    train_texts = generate_markov_texts(1, 150)
    test_texts = generate_markov_texts(2, 20)
    monkeypatch.setattr("orderlake.llm.katz._COMMON_COUNT", common_count)
    model = KatzModel.train(
        documents(spark, train_texts).repartition(3), order=order, passes=1
    )
    assert compute_scores(spark, test_texts, model) == pytest.approx(
        list(map(ReferenceKatzModel(train_texts, order, 1).score, test_texts))
    )


def test_saved_model_outperforms_unigram_baseline_on_held_out_texts(spark, tmp_path):
    KatzModel.train(
        documents(spark, generate_markov_texts(1, 400)), str(tmp_path), passes=1
    )
    model = KatzModel.open(spark, str(tmp_path))
    assert {
        partition_dir.name for partition_dir in (tmp_path / "entries").iterdir()
    } == {f"order={n}" for n in range(4)}
    assert values(model.entries().where("order = 0"), "count") == [model.train_tokens]

    scored_rows = collect_records(
        score_documents(documents(spark, generate_markov_texts(2, 50)), model, passes=1)
    )
    assert sum(row["score"] for row in scored_rows) > 0.6 * sum(
        row["base_score"] for row in scored_rows
    )


def test_rejects_model_saved_in_legacy_format(spark, tmp_path):
    summary = {
        "shards": 4,
        "discounts": [[0.5]],
        "train_tokens": 3,
        "vocabulary_size": 2,
    }
    pq.write_to_dataset(pa.Table.from_pylist([summary]), tmp_path / "summary")
    with pytest.raises(ValueError, match="trained again"):
        KatzModel.open(spark, str(tmp_path))


def test_scores_are_unchanged_when_corpus_is_much_larger_than_model(spark, monkeypatch):
    texts = generate_markov_texts(1, 80)
    model = KatzModel.train(documents(spark, texts), passes=1)
    monkeypatch.setattr(
        "orderlake.llm.scoring.group_count", lambda *_: 3 * model.shards
    )
    assert compute_scores(spark, texts, model) == pytest.approx(
        list(map(ReferenceKatzModel(texts, 3, 1).score, texts))
    )


def test_scores_every_edge_case_document(spark):
    input_df = add_conflicting_columns(
        documents(spark, make_edge_case_documents()), "score", "block"
    )
    input_rows = make_edge_case_documents()
    reference = ReferenceKatzModel([row["text"] for row in input_rows], 3, 1)
    scored_rows = collect_records(
        score_documents(input_df, KatzModel.train(input_df, passes=1), passes=1)
    )
    actual = Counter(
        (row["doc_id"], row["n_tokens"], round(row["score"], 3)) for row in scored_rows
    )
    assert actual == Counter(
        (r["doc_id"], len(tokens(r["text"])), round(reference.score(r["text"]), 3))
        for r in input_rows
    )


def test_empty_model_has_no_known_tokens_and_empty_input_returns_no_rows(spark):
    model = KatzModel.train(documents(spark, []), passes=1)
    assert values(
        score_documents(documents(spark, ["a b"]), model, 1),
        "n_tokens",
        "n_known",
        "score",
    ) == [(3, 0, 0)]
    assert compute_scores(spark, [], model) == []


def test_query_excludes_held_out_documents_from_training(spark, sample_archive):
    texts = dict(values(read(spark, sample_archive, "documents"), "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 3, 1
    )
    unigram_counts = reference.followers[()]
    total = reference.followers[()].total()
    scored_rows = collect_records(queries.katz_scores(spark, sample_archive))
    assert sorted(row["doc_id"] for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        token_counts = [unigram_counts[token] for token in tokens(texts[row["doc_id"]])]
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            total,
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            len(token_counts) - token_counts.count(0),
        )
        assert row["base_score"] == pytest.approx(
            sum(
                math.log10((n + 1) / (total + len(unigram_counts) + 1))
                for n in token_counts
            )
        )
        assert row["score"] == pytest.approx(reference.score(texts[row["doc_id"]]))
