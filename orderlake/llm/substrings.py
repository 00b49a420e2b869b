"""Exact substring deduplication using a compacted de Bruijn graph of the corpus.

Each k-word window is an edge from its first k - 1 words to its last k - 1, so a text is a walk in the graph. A node is
a junction if the walks through it differ in their previous or next word. Paths between junctions do not branch, so a
walk that traverses one edge of such a path traverses all of them. Splitting the walks at junctions therefore compacts
a repeated passage of any length into a few paths that can each be compared as a unit.

Hashes only determine the split points. A path counts as a duplicate only if the source words at both positions have
the same SHA-256 digest. Spans use zero-based word offsets, and ``end`` is exclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from orderlake.functions.binding import let
from orderlake.llm.frames import (
    DOCUMENT_KEY,
    pack_documents,
    select_keyed_text,
    prefilter_by_bitmap,
    stored,
    unpack_rows,
)
from orderlake.llm.repeat_sieve import find_candidate_repeats
from orderlake.llm.text import between, digest, indexes, words
from orderlake.operators.joins import join_groups
from orderlake.operators.ranking import first_row_per_group

_POSITION_KEY = [*DOCUMENT_KEY, "start"]


def find_repeated_spans(documents: DataFrame, width: int = 20) -> DataFrame:
    """Find spans of at least ``width`` words that occur earlier in the corpus, along with the earlier position.

    Together, the spans cover exactly the windows that duplicate an earlier window. Words are split on ASCII whitespace
    and compared without normalization. Occurrences are ordered by ``doc_id`` (nulls first), then by start offset within
    a document. Different texts with the same ID are ordered by hash, and duplicate rows do not match each other.

    Returns:
        ``doc_id``, ``text_hash``, ``start``, ``end``, ``earlier_doc_id`` and ``earlier_start``.
    """
    if width < 2:
        raise ValueError("width must be at least 2")
    walks = stored(_candidate_walks(select_keyed_text(documents), width))
    # Identical walks add nothing to the graph, so deduplicate them to process large duplicate groups only once.
    distinct_walks = stored(first_row_per_group(walks, ["digest"], _POSITION_KEY))
    paths = stored(_split_at_junctions(distinct_walks, width))
    return _find_duplicate_spans(walks).union(_find_duplicate_spans(paths)).distinct()


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans returned by :func:`find_repeated_spans` from the documents.

    Replaces ``text`` with the remaining words joined by single spaces. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (which may overlap), overwriting existing columns with those names. A null text becomes an empty
    string, and duplicate rows get the same result. Empty input produces empty output.
    """
    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    joined = join_groups(
        pack_documents(documents).drop("text"), doc_spans, DOCUMENT_KEY, "left"
    )
    removed = col("removed_spans")

    def strip_spans(tokens: Column) -> Column:
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], size(tokens))
        return let(
            flatten(
                zip_with(starts, ends, lambda start, end: between(tokens, start, end))
            ),
            lambda remaining_tokens: struct(
                array_join(remaining_tokens, " ").alias("text"),
                size(tokens).cast("long").alias("n_words"),
                (size(tokens) - size(remaining_tokens)).cast("long").alias("n_removed"),
            ),
        )

    marked = joined.select("row", coalesce("spans", array()).alias("removed_spans"))
    result = marked.select("*", inline(array(let(words("row.text"), strip_spans))))
    return unpack_rows(result, "text", "n_words", "n_removed", "removed_spans")


def _candidate_walks(texts: DataFrame, width: int) -> DataFrame:
    """Extract the maximal spans whose edges may all be duplicates. A unique edge cannot be in a repeated path."""
    keyed = texts.withColumn(
        "key", coalesce(col("doc_id").try_cast("long"), "text_hash")
    )

    def extract_spans(tokens: Column) -> Column:
        return zip_with(
            "firsts", "lasts", lambda first, last: _span(tokens, first, last + width)
        )

    candidates = keyed.join(find_candidate_repeats(keyed, width), "key")
    spans = candidates.select(*DOCUMENT_KEY, inline(let(words("text"), extract_spans)))
    return spans.where(col("end") - col("start") >= width).withColumn(
        "digest", digest("passage")
    )


def _split_at_junctions(walks: DataFrame, width: int) -> DataFrame:
    """Split the walks at every junction. Each segment is one occurrence of a non-branching path."""
    visits = walks.select(
        *_POSITION_KEY,
        inline(let(split("passage", " "), lambda tokens: _visits(tokens, width))),
    )
    nodes = visits.groupBy("node").agg(
        (F.min("turn") != F.max("turn")).alias("branches")
    )
    junctions = stored(nodes.where("branches").select("node"))
    split_points = (
        prefilter_by_bitmap(visits, junctions, "node")
        .join(junctions, "node", "left_semi")
        .groupBy(*_POSITION_KEY)
        .agg(collect_list("step").alias("cuts"))
    )

    def split_walk(tokens: Column) -> Column:
        endpoints = array(lit(0), size(tokens) - width + 1)
        return let(
            sort_array(array_union(endpoints, coalesce("cuts", endpoints))),
            lambda pos: transform(
                indexes(size(pos) - 1),
                lambda i: _span(tokens, pos[i], pos[i + 1] + width - 1),
            ),
        )

    segments = join_groups(walks, split_points, _POSITION_KEY, "left")
    segments = segments.select(
        *_POSITION_KEY, explode(let(split("passage", " "), split_walk)).alias("piece")
    )
    return segments.select(
        *DOCUMENT_KEY,
        (col("start") + col("piece.start")).alias("start"),
        (col("start") + col("piece.end")).alias("end"),
        digest("piece.passage").alias("digest"),
    )


def _visits(tokens: Column, width: int) -> Column:
    """Return each ``step`` of a walk with its ``node`` and ``turn``, a hash of the previous and next words (if any)."""

    def build_visits(hashes: Column) -> Column:
        def build_visit(step: Column) -> Column:
            prev_hash, next_hash = (
                zeroifnull(get(hashes, i)) for i in (step - 1, step + width - 1)
            )
            node = xxhash64(between(hashes, step, step + width - 1))
            return struct(
                step.alias("step"),
                node.alias("node"),
                xxhash64(prev_hash, next_hash).alias("turn"),
            )

        return transform(indexes(size(hashes) - width + 2), build_visit)

    return let(transform(tokens, lambda word: xxhash64(word)), build_visits)


def _span(tokens: Column, start: Column, end: Column) -> Column:
    passage = array_join(between(tokens, start, end), " ")
    return struct(
        start.alias("start"),
        least(end, size(tokens)).alias("end"),
        passage.alias("passage"),
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans that have the same digest as an earlier span."""
    position = struct(*_POSITION_KEY)
    earliest = spans.groupBy("digest").agg(
        F.min(position).alias("earlier"), count("*").alias("n_copies")
    )
    return (
        join_groups(spans, earliest.where(col("n_copies") > 1), ["digest"])
        .where(position > col("earlier"))
        .select(
            *_POSITION_KEY,
            "end",
            *(
                col("earlier")[name].alias(f"earlier_{name}")
                for name in ("doc_id", "start")
            ),
        )
    )
