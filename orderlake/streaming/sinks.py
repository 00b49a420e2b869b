"""Factories for streaming stages: named stream writers with their own checkpoints and the lakehouse's trigger.

Defining a stage creates its target table if it does not exist. The stage can then be started, and restarted
after a stop, either directly or through a supervisor.
"""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.lakehouse import Lakehouse
from orderlake.session import tuned
from orderlake.sources.tables import Table


@dataclass(frozen=True)
class Stage:
    """A named stream writer. ``options`` are Spark session defaults that apply while a supervisor runs the stage."""

    lake: Lakehouse
    name: str
    writer: DataStreamWriter
    options: dict[str, str] | None = None

    def start(self) -> StreamingQuery:
        """Start the query from its checkpoint. Without a trigger interval, it stops after processing the backlog."""
        trigger_seconds = self.lake.settings.streaming.trigger_seconds
        trigger = (
            {"availableNow": True}
            if trigger_seconds is None
            else {"processingTime": f"{trigger_seconds} seconds"}
        )
        checkpoint = self.lake.checkpoint(self.name)
        # Query names must be unique in a session, which may serve several lakehouses.
        query_name = f"{self.name}@{zlib.crc32(checkpoint.encode()):08x}"
        with tuned(self.lake.spark, self.options):
            return self.writer.trigger(**trigger).start(
                queryName=query_name, checkpointLocation=checkpoint
            )


def append_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    table: Table,
    partition_by: Sequence[str] = (),
) -> Stage:
    """Return a stage that appends each row exactly once. New columns in the stream are added to the table schema."""
    table.create_if_absent(stream_df.schema, partition_by)
    return Stage(lake, name, table.stream_appender(stream_df))


def append_shuffled_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    table: Table,
    partition_by: Sequence[str] = (),
) -> Stage:
    """Like :func:`append_stream`, but repartition a shuffled stream to avoid writing one file per shuffle partition."""
    files_per_partition = lake.settings.streaming.files_per_partition
    row_hash = xxhash64(*stream_df.columns)
    if partition_by:
        repartitioned_df = stream_df.repartition(
            *partition_by, pmod(row_hash, lit(files_per_partition))
        )
    else:
        repartitioned_df = stream_df.repartition(files_per_partition, row_hash)
    return append_stream(lake, name, repartitioned_df, table, partition_by)


def write_complete_output(
    lake: Lakehouse, name: str, aggregated_df: DataFrame, table: Table
) -> Stage:
    """Return a stage that overwrites the table with the complete result after each micro-batch.

    Intended for low-cardinality aggregations. An overwrite makes concurrent reads fail, so copy the table before
    using it for longer than one trigger interval.
    """
    table.create_if_absent(aggregated_df.schema)
    repartitioned_df = aggregated_df.repartition(
        lake.settings.streaming.files_per_partition
    )
    writer = repartitioned_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.rewrite(batch_df)
    )
    return Stage(lake, name, writer)


def for_each_batch(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
) -> Stage:
    """Return a stage that passes each micro-batch and its ID to ``handler``. A restart may replay the last batch."""
    return Stage(lake, name, stream_df.writeStream.foreachBatch(handler))
