"""Scheduled incremental loads of the batch feed, for when a full refresh takes too long.

Each run is a streaming query that stops after processing all available data. Checkpoints track progress, so an
interrupted run can simply be restarted. Incremental runs and full refreshes can be mixed in any order. A full refresh
bypasses the checkpoints, so the next incremental run creates new ones and costs about as much as a full refresh.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from orderlake.lakehouse import Lakehouse
from orderlake.operators.joins import join_groups
from orderlake.plans import merge, refresh
from orderlake.plans.gold import ALL_MARTS
from orderlake.schemas import EVENT_DATE_PARTITION_COLUMNS
from orderlake.sources.scratch import checkpoint_to_table
from orderlake.streaming.medallion import landed_events
from orderlake.streaming.sinks import for_each_batch
from orderlake.streaming.supervisor import run_until_caught_up


def load_new_files(lake: Lakehouse, load_no: int | None = None) -> None:
    """Append unprocessed landing files to bronze, tagging their rows with ``load_no`` if given."""
    tag_columns = {} if load_no is None else {"load_no": lit(load_no)}

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamp_row = batch_df.select(unix_micros("ingest_ts")).first()
        if timestamp_row is None:
            return
        # A retried batch has the same ingest_ts, and the first batch may contain rows loaded by a full refresh.
        ingest_ts = timestamp_micros(lit(timestamp_row[0]))
        bronze_df = lake.bronze.read()
        loaded_df = (
            bronze_df.where(col("ingest_ts") == ingest_ts) if batch_id else bronze_df
        )
        new_df = batch_df.drop("ingest_ts", *tag_columns)
        if not loaded_df.isEmpty():
            new_df = _find_unloaded_rows(loaded_df.select(new_df.columns), new_df)
        lake.bronze.append(
            new_df.withColumns({"ingest_ts": ingest_ts, **tag_columns}), widen=True
        )

    landing_df = landed_events(
        _with_single_batch_settings(lake), lake.batch_landing
    ).withColumns(tag_columns)
    lake.bronze.create_if_absent(landing_df.schema, EVENT_DATE_PARTITION_COLUMNS)
    lake.bronze.recover()
    _process_backlog(lake, "scheduled_load", landing_df, load_batch)


def refresh_incrementally(lake: Lakehouse) -> None:
    """Load new landing files, merge them into silver and update both gold tables.

    The result matches a full refresh. The first run is a full refresh, since there is nothing to merge into.
    """

    def rebuild_silver_and_gold(bronze_df: DataFrame) -> None:
        refresh.store_silver(lake, bronze_df)
        refresh.rebuild_gold(lake)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            rebuild_silver_and_gold(batch_df)
        else:
            merge.merge_into_silver(lake, batch_df, ALL_MARTS)

    load_new_files(lake)
    _process_backlog(lake, "scheduled_merge", lake.bronze.read_stream(), merge_batch)
    if not lake.silver.exists():
        rebuild_silver_and_gold(lake.bronze.read())


def _find_unloaded_rows(loaded_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Return landing rows not yet loaded. Rows are compared only for files whose row count or checksum differs."""
    # Exclude customer_id from the checksum because an erasure may have masked it since the load.
    checksum = F.sum(F.hash(*landing_df.drop("customer_id").columns)).alias("checksum")
    loaded_stats, landing_stats = (
        df.groupBy("source_file").agg(count("*"), checksum)
        for df in (loaded_df, landing_df)
    )
    pending_files_df = checkpoint_to_table(
        landing_stats.subtract(loaded_stats).select("source_file")
    )
    target_df, source_df = (
        join_groups(df, pending_files_df, ["source_file"], "left_semi")
        for df in (loaded_df, landing_df)
    )
    return source_df.exceptAll(target_df)


def _process_backlog(
    lake: Lakehouse,
    stage: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    run_until_caught_up(
        for_each_batch(
            _with_single_batch_settings(lake),
            f"{stage}_{lake.bronze.layout().generation}",
            stream_df,
            process_batch,
        )
    )


def _with_single_batch_settings(lake: Lakehouse) -> Lakehouse:
    stream_settings = replace(
        lake.settings.streaming, trigger_seconds=None, files_per_trigger=None
    )
    return lake.with_settings(streaming=stream_settings)
