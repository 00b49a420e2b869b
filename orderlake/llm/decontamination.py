"""Detect benchmark contamination in training documents using phrase search over a positional index of the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    collect_set,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from orderlake.functions.binding import let
from orderlake.llm.frames import DOCUMENT_KEY, pack_documents, stored, unpack_rows
from orderlake.llm.positional_index import PositionalIndex, terms
from orderlake.llm.text import between, digest, indexes
from orderlake.operators.joins import join_groups


def benchmark_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Return each item's distinct sliding windows of ``width`` terms, as ``phrase_id``, ``terms`` and ``item_id``.

    An item shorter than ``width`` yields one window. An item with no terms or null text yields none.
    """
    if width < 1:
        raise ValueError("width must be positive")

    def build_windows(item_terms: Column) -> Column:
        n_windows = greatest(
            size(item_terms) - width + 1, least(size(item_terms), lit(1))
        )
        return transform(
            indexes(n_windows), lambda start: between(item_terms, start, start + width)
        )

    windows = benchmark.select(
        "item_id", explode(let(terms("text"), build_windows)).alias("terms")
    ).distinct()
    return windows.select(
        digest(array_join("terms", " ")).alias("phrase_id"), "terms", "item_id"
    )


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Adds ``n_words``, ``hit_positions`` (zero-based positions of the words in any matched window), ``item_ids`` (sorted
    ids of the matched items) and ``contaminated``. Existing columns with these names are overwritten.

    Null or empty text has zero words and is never flagged, and an empty benchmark flags nothing. Duplicate documents
    get the same result, and duplicate items count once. An item with a null id still flags documents but is omitted
    from ``item_ids``. Empty input gives empty output.

    Args:
        slop: Maximum displacement of a word, to catch reordered copies. See :meth:`PositionalIndex.search`.
        index: A prebuilt index of these documents, to avoid rebuilding it for each benchmark.
    """
    index = index or PositionalIndex.build(documents)
    windows = stored(benchmark_windows(benchmark, width))
    phrase_items = windows.select("phrase_id", "item_id", size("terms").alias("length"))
    hits = (
        index.search(windows, slop)
        .join(phrase_items, "phrase_id")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(struct("start", "length")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
    )

    n_words = zeroifnull("n_terms")
    spans = transform(
        "spans",
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    hit_positions = F.filter(
        array_distinct(flatten(spans)), lambda pos: (pos >= 0) & (pos < n_words)
    )
    results = join_groups(index.lengths(), hits, DOCUMENT_KEY, "left")
    return unpack_rows(
        join_groups(pack_documents(documents), results, DOCUMENT_KEY, "left"),
        n_words=n_words,
        hit_positions=coalesce(sort_array(hit_positions), array()),
        item_ids=coalesce(sort_array("item_ids"), array()),
        contaminated=isnotnull("spans"),
    )
