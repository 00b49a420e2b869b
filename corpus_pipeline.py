"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the corpus directory, which contains the
``documents`` and ``benchmark`` tables. Each result is materialized before the next stage reads it, so losing an
executor never requires recomputing more than one stage.

Every stage preserves all input columns, regardless of name, and the last adds ``shard`` and ``slot``.
No stage truncates text, and each returns an empty DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.llm import mixing, quality
from orderlake.llm.decontamination import mark_contamination
from orderlake.llm.frames import pack_rows, stored, unpack_rows
from orderlake.llm.near_duplicates import drop_near_duplicates
from orderlake.llm.queries import SHARD_WEIGHTS, SOURCE_WEIGHT_CYCLE
from orderlake.llm.sharding import assign_shards
from orderlake.sources.archive import read


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or atypical of their language.

    Null and empty texts are dropped. Documents with a null language skip the common-word check. Duplicate rows
    get the same result.
    """
    evaluated = quality.evaluate_quality(
        _apply_to_columns(docs, "text", "lang"), quality.build_language_references(docs)
    )
    return unpack_rows(evaluated.where("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group (nulls last).

    Duplicate rows are kept once, and all texts without words form a single group.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept, ids do not affect the result, and duplicate rows are kept or dropped together.
    """
    flagged = mark_contamination(
        _apply_to_columns(docs, "doc_id", "text"), read(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged.where(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match round-robin source weights of 5, 2 and 1.

    Copies keep the original document id. The null source sorts last, and duplicate rows count as separate documents.
    """
    source_weights = mixing.with_round_robin_weights(
        mixing.source_sizes(docs), SOURCE_WEIGHT_CYCLE
    )
    return unpack_rows(
        mixing.mix(
            _apply_to_columns(docs, "doc_id", "source"),
            mixing.repetition_rates(source_weights),
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of 16 shards by its id, which may be null, and to a unique slot in that shard."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory and return the training rows with their shard and slot assignments."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _apply_to_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Pack each row, exposing only the required columns, so an operator's output cannot overwrite the others."""
    return pack_rows(docs, **{name: col(name) for name in required_columns})
