import os
from collections import Counter
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, models, normalizers
from tokenizers.pre_tokenizers import ByteLevel

from orderlake.llm import queries, token_counts
from orderlake.llm.token_counts import Vocabulary, count_tokens
from tests.llm.support import (
    make_edge_case_documents,
    make_document,
    documents,
    preserves_conflicting_columns,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import values


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path())


@pytest.fixture
def encoded(monkeypatch):
    """Record every string passed to the tokenizer."""
    encoded_texts = []
    tokenizer = Tokenizer.from_file(get_tokenizer_path())

    class TokenizerSpy:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            encoded_texts.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(
        "tokenizers.Tokenizer", Mock(from_buffer=lambda content: TokenizerSpy())
    )
    return encoded_texts


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "piece_bpe_32k.model"])
def test_edge_case_counts_match_reference_tokenizer(spark, tmp_path, name):
    df = add_conflicting_columns(
        documents(spark, make_edge_case_documents()), "n_tokens"
    )
    reference_counter = make_reference_token_counter(name)
    counts_df = count_tokens(
        df, Vocabulary.from_file(get_tokenizer_path(name)), str(tmp_path)
    )
    expected = Counter(
        (row["doc_id"], reference_counter(row["text"] or ""))
        for row in make_edge_case_documents()
    )
    assert Counter(
        values(counts_df, "doc_id", "n_tokens")
    ) == expected and preserves_conflicting_columns(counts_df)


def test_each_word_is_encoded_once_across_texts(vocabulary, encoded):
    counter = vocabulary.counter()
    assert counter(["one two two, two.", "one two three", ""]) == [6, 3, 0]
    assert counter(["one three four."]) == [4] and counter(["one four"]) == [2]
    assert sorted(encoded) == [" four", " three", " two", ",", ".", "one"]


def test_words_are_evicted_when_cache_is_full(vocabulary, encoded, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_BYTES", 1_000)
    counter = vocabulary.counter()
    reference_counter = make_reference_token_counter(queries.TOKENIZER_FILE)
    for text in ("one two", f"one {'x' * 1_000}", "one two", "one three"):
        assert counter([text]) == [reference_counter(text)]
    assert encoded.count("one") == 2


def test_per_word_counts_sum_to_full_text_count_for_any_separator(vocabulary):
    # Synthetic text fragments, combined in every order.
    fragments = [
        "it",
        "'",
        "s",
        "7",
        "é",
        "語",
        ".",
        ",",
        '"',
        " ",
        "\n",
        "\n\n",
        "\xa0",
        "\x1c",
        "<|endoftext|>",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=4)]
    texts += [
        f"a\n\n{chr(code)}\n\n{chr(code)}{chr(code)} b.{chr(code)}"
        for code in range(0x3100)
    ]
    assert vocabulary.counter()(texts) == list(
        map(make_reference_token_counter(queries.TOKENIZER_FILE), texts)
    )


@pytest.mark.parametrize(
    ("parts", "added"),
    [
        ({"normalizer": normalizers.Strip()}, []),
        ({"pre_tokenizer": ByteLevel(add_prefix_space=True)}, []),
        ({"pre_tokenizer": ByteLevel(add_prefix_space=False, use_regex=False)}, []),
        ({"pre_tokenizer": None}, []),
        ({}, ["a b"]),
        ({}, ["b."]),
        ({}, [AddedToken("<x>", rstrip=True)]),
        ({}, [AddedToken("<x>", lstrip=True), AddedToken("b", single_word=True)]),
    ],
)
def test_tokenizers_that_cross_word_boundaries_match_full_text_counts(parts, added):
    tokens = [*sorted(ByteLevel.alphabet()), "aĠ", "b."]
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [("a", "Ġ"), ("b", ".")],
        )
    )
    for name, component in {
        "pre_tokenizer": ByteLevel(add_prefix_space=False),
        **parts,
    }.items():
        setattr(tokenizer, name, component)
    tokenizer.add_tokens(added)
    text = "a b.\nc  <x>  d"
    assert Vocabulary("tokenizers", tokenizer.to_str().encode()).counter()([text]) == [
        len(tokenizer.encode(text))
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, vocabulary
):
    for texts, expected_entries in (
        (["one", "one", None, ""], 2),
        (["one", "two words"], 3),
        (["two words"], 3),
    ):
        counts_df = count_tokens(documents(spark, texts), vocabulary, str(tmp_path))
        assert spark.read.parquet(str(tmp_path)).count() == expected_entries
    assert values(counts_df, "n_tokens") == [2]


def test_tokenizer_versions_do_not_share_cache_entries(spark, tmp_path, vocabulary):
    for version in (
        vocabulary,
        Vocabulary(vocabulary.library, vocabulary.content + b"\n"),
    ):
        count_tokens(documents(spark, ["one"]), version, str(tmp_path))
    assert values(
        spark.read.parquet(str(tmp_path)).groupBy("tokenizer").count(), "count"
    ) == [1, 1]


def test_duplicate_cache_entries_do_not_duplicate_documents(
    spark, tmp_path, vocabulary
):
    df = documents(spark, ["one"])
    count_tokens(df, vocabulary, str(tmp_path))
    (partition,) = map(str, tmp_path.iterdir())
    spark.read.parquet(partition).write.parquet(partition, mode="append")
    assert values(count_tokens(df, vocabulary, str(tmp_path)), "n_tokens") == [1]


def test_texts_equal_after_normalisation_share_cache_entry(spark, tmp_path, vocabulary):
    counts_df = count_tokens(
        documents(spark, ["one", "  one  "]), vocabulary, str(tmp_path), normalise=trim
    )
    assert values(counts_df, "text", "n_tokens") == [("  one  ", 1), ("one", 1)]
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_empty_input_produces_empty_result(spark, tmp_path, vocabulary):
    assert (
        values(
            count_tokens(documents(spark, []), vocabulary, str(tmp_path)), "n_tokens"
        )
        == []
    )


def test_query_flags_texts_exceeding_context_length(spark, tmp_path):
    corpus = write_corpus(
        tmp_path,
        [
            make_document(1, " a" * 1024),
            make_document(2, " a" * 1025),
            make_document(3, None),
        ],
        {},
    )
    actual = values(
        queries.cached_token_counts(spark, corpus), "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == [(0, 0, False), (2048, 1024, False), (2050, 1025, True)]
