"""Compact the small files created by frequent appends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    left,
    length,
    lit,
    pmod,
    struct,
    substring_index,
    xxhash64,
)

from orderlake.operators.joins import join_groups
from orderlake.sources.scratch import checkpoint_to_table
from orderlake.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20


class RowCountMismatchError(RuntimeError):
    """Raised when row counts differ after compaction. The table is left unchanged."""


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite each partition into files of about the target size, without increasing its file count.

    A large partition is rewritten with one task per output file. The new files are committed only after every
    partition's row count is verified, and an interrupted run loses no rows. Pause the table's writer first. Streaming
    sink tables are rejected, because Spark's file sink log must keep referencing the original files.
    """
    table.recover()
    partition_by = table.layout().partition_by
    repartitioned = _repartition_for_write(table.read(), target_file_bytes)
    table.rewrite(
        repartitioned,
        check=lambda compacted: _verify_row_counts(
            table.read(), compacted, partition_by
        ),
    )


def _repartition_for_write(df: DataFrame, target_file_bytes: int) -> DataFrame:
    """Repartition a file scan so that writing it produces the target number of files in each table partition."""
    file_name_length = length(substring_index("_metadata.file_path", "/", -1))
    with_metadata = df.select(
        "*",
        left(
            "_metadata.file_path", length("_metadata.file_path") - file_name_length
        ).alias("_partition"),
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_size").alias("_bytes"),
    )
    files = with_metadata.select("_partition", "_file", "_bytes").distinct()
    target_file_count = least(count("*"), ceil(F.sum("_bytes") / target_file_bytes))
    file_counts = checkpoint_to_table(
        files.groupBy("_partition").agg(target_file_count.alias("_files"))
    )
    total_files = file_counts.agg(F.sum("_files")).first()[0] or 1
    file_index = pmod(xxhash64("_file", *df.columns), "_files")
    shuffled = join_groups(with_metadata, file_counts, ["_partition"]).repartition(
        total_files, "_partition", file_index
    )
    return shuffled.select(df.columns)


def _verify_row_counts(
    original: DataFrame, compacted: DataFrame, partition_by: Sequence[str]
) -> None:
    partition = struct(*partition_by).alias("partition")
    signed_rows = original.select(partition, lit(1).alias("sign")).union(
        compacted.select(partition, lit(-1))
    )
    count_diffs = signed_rows.groupBy("partition").agg(
        F.sum("sign").alias("missing_rows")
    )
    mismatch = count_diffs.where(col("missing_rows") != 0).first()
    if mismatch:
        raise RowCountMismatchError(str(mismatch))
