"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

1. Exact duplicates collapse into one node, and each node's signature is split into bands. Equal bands form a bucket.
2. Each member of a bucket is verified against the bucket's first member only, and the connected components of the
   resulting edges become classes. This resolves a bucket of any size if its members are duplicates of one another.
3. A bucket that still spans several classes may contain a missed edge, or only texts that share a passage. Its texts
   go through an exact prefix filter on their rarest shingles, which prunes the latter without generating pairs.

Every edge is verified on the full texts, and buckets are never truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from orderlake.llm.blocks import signed, iter_text_blocks
from orderlake.llm.components import connected_components
from orderlake.llm.frames import pack_rows, sortable_fields, stored, unpack_rows
from orderlake.llm.prefix_filter import (
    find_cross_class_groups,
    non_centre_pairs,
    pairs_with_centre,
    select_prefix_passages,
    with_centres,
)
from orderlake.llm.probminhash import (
    band_hashes,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from orderlake.llm.text import digest, null_to_empty
from orderlake.operators.joins import join_groups
from orderlake.operators.ranking import first_row_per_group

_TOLERANCE = 1e-9
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Matching parameters. Texts match if the probability Jaccard similarity of their shingles is at least ``threshold``.

    A pair with similarity s shares no band with probability ``(1 - s ** slots_per_band) ** bands``. With the defaults,
    this false negative rate is one in twenty million at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.slots_per_band) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )


def mark_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in the row's connected component, and ``class_size``, its row count.

    Case and whitespace are ignored. A text shorter than a shingle matches only texts with the same words, so all null,
    empty and blank texts form one class. ``class_id`` is null only if every id in the class is null. Duplicate rows
    share a class and count toward its size. Columns with the new names are replaced. Empty input produces empty output.
    """
    classes = _cluster_texts(documents, similarity).select(
        "digest", "class_id", "class_size"
    )
    rows = join_groups(
        pack_rows(documents, digest=digest("text")), classes, ["digest"], "left"
    )
    return unpack_rows(rows, "class_id", "class_size")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per class of :func:`mark_near_duplicates`, with all its columns unchanged.

    The row with the lowest id is kept, nulls last. Ties are broken by text digest, then by the other columns.
    """
    representatives = (
        _cluster_texts(documents, similarity).where("leads").select("doc_id", "digest")
    )
    rows = pack_rows(
        documents, identity=struct("doc_id", digest("text").alias("digest"))
    )
    # The only remaining ties are rows with the same id and text, which are reduced map-side before the shuffle.
    deduped = first_row_per_group(rows, ["identity"], sortable_fields(documents))
    return unpack_rows(
        deduped.join(
            representatives.select(struct("doc_id", "digest").alias("identity")),
            "identity",
            "left_semi",
        )
    )


def _cluster_texts(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each distinct text's ``digest``, minimum ``doc_id`` and class. ``leads`` flags the class representative."""
    texts = documents.select(
        "doc_id", digest("text").alias("digest"), null_to_empty("text").alias("text")
    )
    nodes = stored(
        _compute_lsh_buckets(texts, similarity).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("other"), count("*").alias("size")
    )
    members = stored(
        join_groups(
            members, bucket_stats.where(col("size") > 1).drop("size"), ["bucket"]
        )
    )
    candidates = stored(
        _get_node_texts(nodes.join(members, "node", "left_semi"), texts)
    )
    classes = connected_components(_verified(members, candidates, similarity))

    unresolved = candidates.join(
        _nodes_in_mixed_buckets(_with_class_labels(members, classes)),
        "node",
        "left_semi",
    )
    classes = _merge_linked_classes(
        classes, stored(_with_class_labels(unresolved, classes)), similarity
    )

    labelled = _with_class_labels(nodes.drop("buckets"), classes)
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "digest")
    class_stats = labelled.groupBy("label").agg(
        F.min(sort_key).alias("leader"), F.sum("copies").alias("class_size")
    )
    return stored(
        join_groups(labelled, class_stats, ["label"]).select(
            "digest",
            "doc_id",
            col("leader.doc_id").alias("class_id"),
            "class_size",
            (col("digest") == col("leader.digest")).alias("leads"),
        )
    )


def _compute_lsh_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each distinct text's buckets. Sketching duplicates is cheaper than a shuffle to deduplicate texts first."""
    width = similarity.shingle_words
    n_bands = similarity.bands
    n_slots = similarity.bands * similarity.slots_per_band

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, "text", block_bytes=_BLOCK_BYTES):
            buckets = signed(
                band_hashes(
                    compute_signatures(
                        weighted_shingles(block["text"], width), n_slots
                    ),
                    n_bands,
                ).ravel()
            )
            offsets = np.arange(0, len(buckets) + 1, n_bands, dtype=np.int32)
            yield block.drop_columns("text").append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets)
            )

    schema = texts.select(
        "doc_id", "digest", lit(None).cast("array<long>").alias("buckets")
    ).schema
    grouped = texts.mapInArrow(sketch_texts, schema).groupBy("digest", "buckets")
    return grouped.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    joined = join_groups(
        texts, nodes.select("doc_id", "digest", "node"), ["doc_id", "digest"]
    )
    return joined.select("node", "text").dropDuplicates(["node"])


def _with_class_labels(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Set ``label`` to the current class representative of each row's ``node``."""
    joined = rows.drop("label").join(
        classes.withColumnRenamed("other", "label"), "node", "left"
    )
    return joined.withColumn("label", coalesce("label", "node"))


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct pairs of ``node`` and ``other`` whose full texts meet the similarity threshold."""
    width = similarity.shingle_words
    threshold = similarity.threshold - _TOLERANCE

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, "text", "other_text"):
            encoded = pa.concat_arrays(
                [block["text"], block["other_text"]]
            ).dictionary_encode()
            shingles = weighted_shingles(encoded.dictionary, width)
            pair_indices = encoded.indices.to_numpy().reshape(2, -1)
            is_match = [
                probability_jaccard(shingles.of(i), shingles.of(j)) >= threshold
                for i, j in zip(*pair_indices)
            ]
            yield block.select(["node", "other"]).filter(pa.array(is_match))

    candidates = (
        pairs.where(col("node") != col("other")).select("node", "other").distinct()
    )
    other_texts = texts.select(
        col("node").alias("other"), col("text").alias("other_text")
    )
    text_pairs = join_groups(
        join_groups(candidates, texts.select("node", "text"), ["node"]),
        other_texts,
        ["other"],
    )
    return text_pairs.mapInArrow(verify_pairs, "node long, other long")


def _nodes_in_mixed_buckets(members: DataFrame) -> DataFrame:
    return join_groups(
        members, find_cross_class_groups(members, "bucket"), ["bucket"], "left_semi"
    ).select("node")


def _merge_linked_classes(
    classes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Merge all classes that are connected by a matching pair in ``texts``.

    Each passage's centre is compared first, as the other texts containing the passage are most likely duplicates of
    it. Only texts that remain outside the centre's class need further comparison.
    """
    threshold = similarity.threshold

    def merge_verified_pairs(components: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = stored(_verified(pairs, texts, similarity))
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges))
        )

    postings = with_centres(
        stored(select_prefix_passages(texts, similarity.shingle_words, threshold)),
        threshold,
    )
    if postings.where("is_outsider").isEmpty():
        return classes
    classes = merge_verified_pairs(classes, pairs_with_centre(postings, threshold))
    return merge_verified_pairs(
        classes,
        non_centre_pairs(
            with_centres(_with_class_labels(postings, classes), threshold), threshold
        ),
    )
