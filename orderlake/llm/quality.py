"""Quality filters that compare each document with reference distributions for its language.

Prose in a given language has stable distributions of character classes and common words. Navigation menus, all-caps
text and noise do not. Both histograms are compared with the language reference using Jensen-Shannon distance. Every
measure is a row-level expression, so texts are never shuffled.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_union,
    asc,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    find_in_set,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    octet_length,
    percentile,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from orderlake.functions.binding import let
from orderlake.llm.frames import pack_rows, stored, unpack_rows
from orderlake.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    between,
    indexes,
    null_to_empty,
    words,
)
from orderlake.operators.joins import join_groups
from orderlake.operators.ranking import top_n_per_group

# Lowercase and caseless letters, whitespace, sentence punctuation, uppercase letters and digits.
# All other characters fall into an implicit final class.
CHARACTER_CLASSES = (
    r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    WHITESPACE_CHARS + r"\p{Z}",
    r".,;:?'\x22()\p{Pd}\p{Pi}\p{Pf}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 3
_MIN_COMMON_WORD_SHARE = 1e-4
# Delimiters that end a line, sentence or menu entry.
_SEGMENT_END_PATTERN = r"[\n.!?|]"
# Default weight of a document. A group of duplicates is capped at 1 / _PARTS of its language's total weight.
_PARTS = 1000


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds a document must meet to be kept. Distances range from 0 (identical histograms) to 1.

    Sampling noise alone puts a short text's histogram far from any reference. Each distance is therefore checked only
    for texts of a minimum length, and its limit is relaxed by ``chance_factor`` times the expected sampling divergence.

    Each limit applies to a single distance, and the squared distance-to-limit ratios must also sum to at most 1. This
    rejects menus, which deviate moderately on both, but keeps prose that quotes another language or a few numbers.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    character_distance: float = 0.32
    min_characters_to_judge: int = 200
    word_distance: float = 0.25
    min_words_to_judge: int = 100
    chance_factor: float = 2.0


def build_language_references(
    documents: DataFrame, common_words: int = 20
) -> DataFrame:
    """Build one reference row per ``lang`` with ``character_shares``, ``common_words`` and ``word_shares``.

    Character shares are medians across documents, for robustness to outliers. Word shares cover the most frequent
    alphabetic words, with ties broken by code point, followed by the combined share of all other words. Documents with
    a null language could be in any language, so their reference has character shares only.

    Every document contributes, but the total weight of a group of duplicate rows, duplicate texts and near-duplicates
    is capped at 0.1% of its language's documents or one document, whichever is greater. Otherwise, a heavily
    duplicated page would dominate the reference and make normal prose look anomalous.
    """
    texts = documents.where(col("text") != "").select(
        "lang", "text", _family_minhash(col("text")).alias("family")
    )
    # Rounding limits the exact median's aggregation state to about 1,000 distinct values, regardless of corpus size.
    rounded = transform(
        _shares(_character_counts(col("text"))), lambda share: F.round(share, 3)
    )
    shares = stored(texts.select("lang", "family", rounded.alias("shares")))
    oversized_groups = stored(_find_oversized_families(shares))

    def with_weights(df: DataFrame) -> DataFrame:
        return join_groups(df, oversized_groups, ["lang", "family"], "left").fillna(
            {"votes": _PARTS}
        )

    medians = [
        percentile(col("shares")[i], 0.5, col("votes"))
        for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    character_medians = (
        with_weights(shares).groupBy("lang").agg(array(*medians).alias("medians"))
    )

    weighted_texts = with_weights(texts.where(isnotnull("lang")))
    weighted_words = weighted_texts.select(
        "lang", "votes", explode(words("text")).alias("word")
    )
    counts = stored(
        weighted_words.groupBy("lang", "word").agg(F.sum("votes").alias("count"))
    )
    totals = stored(counts.groupBy("lang").agg(F.sum("count").alias("total")))
    frequent = counts.join(totals, "lang").where(
        col("count") >= col("total") * _MIN_COMMON_WORD_SHARE
    )
    candidates = frequent.where(col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    top_words = (
        top_n_per_group(
            candidates, ["lang"], [desc("count"), asc("word")], common_words, "rank"
        )
        .groupBy("lang", "total")
        .agg(
            sort_array(collect_list(struct("rank", "word", "count"))).alias("top"),
            F.sum("count").alias("used"),
        )
    )
    references = character_medians.join(top_words, "lang", "left").select(
        "lang",
        _shares(col("medians")).alias("character_shares"),
        col("top.word").alias("common_words"),
        _shares(array_append(col("top.count"), col("total") - col("used"))).alias(
            "word_shares"
        ),
    )
    return stored(references)


def evaluate_quality(
    documents: DataFrame, references: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add quality measures and pass/fail flags to each document.

    ===========================  ========================================================================
    ``n_words``, ``word_chars``  number of words (split on ASCII whitespace) and their total code points
    ``n_symbols``                number of characters matching :data:`SYMBOL_PATTERN`
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``           number of words covered by a trigram that repeats within the text
    ``base_failed``              whether the text has too few words or too many repeated words
    ``kept``                     whether it passes the base checks and the distance limits (inclusive)
    ``character_distance``       distance of the character class distribution from the reference
    ``word_distance``            distance of the common word distribution from the reference
    ===========================  ========================================================================

    A null or empty text gets zero counts and null distances, and fails. A distance is also null if the language has no
    reference, in which case it does not affect the result. Rows are evaluated independently, so duplicate rows get the
    same result. Existing columns with the names above are overwritten. Empty input produces empty output.
    """
    rows = join_groups(
        pack_rows(documents, lang=col("lang"), text=null_to_empty("text")),
        references,
        ["lang"],
        "left",
    )
    measured = _with_quality_measures(rows)

    n_words = col("n_words")
    failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )

    def penalty(
        distance_col: str,
        limit: float,
        length: Column,
        min_length: int,
        degrees_of_freedom: Column,
    ) -> Column:
        expected_divergence = try_divide(degrees_of_freedom, 8 * math.log(2) * length)
        squared_ratio = col(distance_col) ** 2 / (
            limit**2 + limits.chance_factor * expected_divergence
        )
        return zeroifnull(when(length >= min_length, squared_ratio))

    char_penalty = penalty(
        "character_distance",
        limits.character_distance,
        col("n_characters"),
        limits.min_characters_to_judge,
        lit(len(CHARACTER_CLASSES)),
    )
    word_penalty = penalty(
        "word_distance",
        limits.word_distance,
        n_words,
        limits.min_words_to_judge,
        col("n_common"),
    )
    evaluated = measured.withColumns(
        {"base_failed": failed, "kept": ~failed & (char_penalty + word_penalty <= 1)}
    )
    return unpack_rows(
        evaluated,
        *BASE_MEASURES,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the distance between two probability arrays: the square root of their JS divergence in bits."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(F.abs(_sum(terms)))


def _family_minhash(text: Column) -> Column:
    """Compute a MinHash of lines and sentences. Two texts collide with probability equal to their Jaccard index."""
    segments = array_remove(split(text, _SEGMENT_END_PATTERN), "")
    return array_min(transform(segments, lambda segment: xxhash64(segment)))


def _find_oversized_families(members: DataFrame) -> DataFrame:
    """Find duplicate groups over the weight cap (under 1,000 per language), with the per-member weight in ``votes``."""
    sizes = (
        members.groupBy("lang", "family")
        .agg(F.count("*").alias("size"))
        .where(col("size") > 1)
    )
    quotas = members.groupBy("lang").agg(
        greatest(F.count("*"), lit(_PARTS)).alias("quota")
    )
    weight = ceil(col("quota") / col("size"))
    return (
        join_groups(sizes, quotas, ["lang"])
        .where(weight < _PARTS)
        .select("lang", "family", weight.alias("votes"))
    )


def _with_quality_measures(df: DataFrame) -> DataFrame:
    """Compute the quality measures for each row.

    Shared subexpressions get their own columns, so Spark evaluates them once and can use codegen outside of lambdas.
    """
    text, tokens, lines, common_words = map(
        col, ("text", "tokens", "lines", "common_words")
    )
    with_common_list = df.withColumn(
        "common_list", explode(array(array_join(common_words, ",")))
    )
    prepared = with_common_list.withColumn("tokens", words(text)).withColumns(
        {
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            "windows": _sorted_windows(tokens),
            "ranks": array_remove(
                transform(tokens, lambda word: find_in_set(word, "common_list")), 0
            ),
        }
    )
    counts = {
        "n_words": size(tokens),
        "word_chars": F.length(array_join(tokens, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _repeated_words(tokens, col("windows")),
        "n_characters": F.length(text),
        "n_common": size(common_words),
    }
    word_shares = _shares(_word_counts(col("ranks"), size(common_words), size(tokens)))
    character_shares = _shares(_character_counts(text))
    measures = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        jensen_shannon_distance(character_shares, col("character_shares")).alias(
            "character_distance"
        ),
        jensen_shannon_distance(word_shares, col("word_shares")).alias("word_distance"),
    )
    # Emit the measures from a generator so a downstream filter on the pass/fail flags does not recompute them.
    return prepared.select("row", inline(array(measures)))


def _sorted_windows(tokens: Column) -> Column:
    """Pack each window's hash (high bits) and start (low bits) into a long, then sort to group equal windows."""

    def encode_window(start: Column) -> Column:
        window = (tokens[start + offset] for offset in range(_REPEAT_WINDOW))
        return shiftleft(xxhash64(*window), 32).bitwiseOR(zeroifnull(start))

    return sort_array(
        transform(indexes(size(tokens) - _REPEAT_WINDOW + 1), encode_window)
    )


def _repeated_words(tokens: Column, windows: Column) -> Column:
    """Count the words in repeated windows. Only the few windows with duplicate hashes are compared as text."""

    def decode_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        window = array_join(between(tokens, start, start + _REPEAT_WINDOW), " ")
        return struct(window.alias("words"), start.alias("start"))

    candidates = sort_array(
        transform(
            _adjacent_duplicates(windows, lambda x: shiftright(x, 32)), decode_window
        )
    )
    starts = let(
        candidates,
        lambda items: _adjacent_duplicates(items, lambda window: window["words"]),
    )["start"]
    covered = transform(
        starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(covered)))


def _adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same ``key`` as an adjacent element."""

    def index_if_duplicate(item: Column, index: Column) -> Column:
        return when(key(item) == key(get(sorted_items, index - 1)), index).otherwise(0)

    duplicate_indices = array_remove(transform(sorted_items, index_if_duplicate), 0)
    all_indices = let(
        duplicate_indices,
        lambda indices: array_union(indices, transform(indices, lambda i: i - 1)),
    )
    return transform(all_indices, lambda i: sorted_items[i])


def _character_counts(text: Column) -> Column:
    """Count the characters in each class.

    Runs of lowercase ASCII letters and spaces are stripped first to reduce the input to the slower regex passes.
    """

    def count_by_class(rest: Column) -> Column:
        spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        ascii_counts = let(
            spaces,
            lambda n_spaces: array(
                F.length(text) - F.length(rest) - n_spaces, n_spaces
            ),
        )
        return zip_with(
            _class_sizes(rest, CHARACTER_CLASSES),
            ascii_counts,
            lambda n, extra: n + zeroifnull(extra),
        )

    return let(
        regexp_replace(text, f"[{string.ascii_lowercase} ]+", ""), count_by_class
    )


def _class_sizes(text: Column, classes: Sequence[str]) -> Column:
    if not classes:
        return array(F.length(text))
    return let(
        regexp_replace(text, f"[{classes[0]}]+", ""),
        lambda rest: concat(
            array(F.length(text) - F.length(rest)), _class_sizes(rest, classes[1:])
        ),
    )


def _word_counts(ranks: Column, n_common: Column, n_words: Column) -> Column:
    """Count the occurrences of each 1-based rank, then append the number of unranked words."""
    rank_counts = transform(
        indexes(n_common), lambda i: size(ranks) - size(array_remove(ranks, i + 1))
    )
    return concat(rank_counts, array(n_words - size(ranks)))


def _shares(counts: Column) -> Column:
    """Normalize counts by their sum, returning nulls if the sum is 0."""
    return let(
        counts,
        lambda arr: let(
            _sum(arr), lambda total: transform(arr, lambda n: try_divide(n, total))
        ),
    )


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
