"""Path-based tables with a declared schema, stored in one of Spark's file formats.

A table directory contains only Spark writer output, so any tool can read it by path and format, and a stream can
keep reading it across all changes. The declared schema is stored alongside it, in ``<path>.meta``.

Spark does not overwrite plain files atomically, so replacement rows are written to a staging directory first and
the table is then overwritten from there. If a job fails before staging completes, the table is unchanged. If it fails
later, the next writer completes the overwrite from the staged data. Staging also lets a job read the table that it
overwrites. A table supports one writer at a time, and an in-progress read fails if its files are replaced.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.session import run_concurrently, tuned
from orderlake.sources.files import Folder
from orderlake.sources.layout import BUCKET, Buckets, Layout, Partition, declared

# By default, Spark's file stream source ignores files more than a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_STREAM_METADATA_DIR = "_spark_metadata"
_DATA_FILE_GLOB = "[!_.]*"
_READY, _DONE = "_ready.json", "_done.json"

_log = logging.getLogger(__name__)


class TableNotFoundError(LookupError):
    """Raised when no table exists at the given path."""


class IncompatibleWriteError(ValueError):
    """Raised when a write is incompatible with the table. No data is written."""


@dataclass(frozen=True)
class _StagedOverwrite:
    """Target of a staged overwrite: the given partitions, or the whole table if ``partitions`` is ``None``."""

    layout: Layout
    partitions: frozenset[Partition] | None


@dataclass(frozen=True)
class Table:
    """A path-based table. ``format`` applies on create and overwrite; reads use the table's stored format."""

    spark: SparkSession
    path: str
    format: str = "parquet"

    def exists(self) -> bool:
        return self._published() is not None

    def layout(self) -> Layout:
        layout = self._published()
        if layout is None:
            raise TableNotFoundError(self.path)
        return layout

    def is_streamed(self) -> bool:
        """Return whether the table is or has been the target of a streaming file sink."""
        return Folder(self.spark, self.path).contains(_STREAM_METADATA_DIR)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, with the declared columns in schema order."""
        layout, df = self._open()
        return layout.conform(
            df if partitions is None else df.where(layout.is_among(partitions))
        )

    def read_buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``keys_df`` hash to. Triggers a Spark job to list those buckets."""
        layout, df = self._open()
        if layout.buckets:
            bucket_ids = keys_df.select(layout.buckets.number()).distinct().collect()
            df = df.where(col(BUCKET).isin([bucket_id for (bucket_id,) in bucket_ids]))
        return layout.conform(df)

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions that ``rows`` map to. Triggers a Spark job."""
        layout = self.layout()
        return {
            tuple(values)
            for (values,) in layout.with_bucket(rows)
            .select(layout.partition())
            .distinct()
            .collect()
        }

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` to reduce the number of files written per partition."""
        layout = self._admit(self.layout(), rows.schema, widen=False)
        return layout.conform(layout.arrange(rows))

    def read_stream(self) -> DataFrame:
        """Stream existing rows, then newly written ones. Rows rewritten by overwrite or compaction are read again."""
        layout = self.layout()
        reader = self.spark.readStream.schema(layout.stored_schema()).options(
            ignoreMissingFiles=True, **UNLIMITED_FILE_AGE_OPTIONS
        )
        return layout.conform(reader.load(self.path, layout.format))

    def create_if_absent(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> None:
        """Create an empty table that is immediately readable. Does nothing if the table already exists."""
        if not self.exists():
            self._publish(
                Layout(
                    1, 1, self.format, declared(schema), tuple(partition_by), buckets
                )
            )

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Replace the table's rows, schema, format and partitioning.

        Pass ``gather=False`` to skip the rebalance if the rows are already shuffled by the partition columns.
        """
        version = self._batch_layout().number + 1 if self.exists() else 1
        layout = Layout(
            version,
            version,
            self.format,
            declared(rows.schema),
            tuple(partition_by),
            buckets,
        )
        rows = layout.arrange(rows) if gather else layout.in_place(rows)
        if version == 1:
            self._write_whole(rows, layout)
        else:
            self._replace(rows, _StagedOverwrite(layout, None))

    def rewrite(
        self,
        rows: DataFrame,
        *,
        check: Callable[[DataFrame], None] | None = None,
        staged: bool = True,
    ) -> None:
        """Replace all rows without a shuffle, keeping the layout and adding any new columns to the schema.

        ``check`` validates the staged rows before they become visible, and can raise to keep the existing rows.
        Intermediate tables that are rebuilt on every run can use ``staged=False``.
        """
        layout = self._admit(self._batch_layout(), rows.schema, widen=True)
        rows = layout.in_place(rows)
        if staged:
            self._replace(rows, _StagedOverwrite(layout, None), check)
        else:
            _write(rows, layout, self.path, "overwrite")

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``partitions``.

        Remaining partitions are untouched. An unpartitioned table counts as one partition. Rows are written without a
        shuffle, which suits rows that come directly from :meth:`read`. Rebalance other input with :meth:`gathered`.
        """
        layout = self._admit(self._batch_layout(), rows.schema, widen=False)
        if layout.folders:
            self._replace(
                layout.in_place(rows), _StagedOverwrite(layout, frozenset(partitions))
            )
        elif partitions or not rows.isEmpty():
            self.rewrite(rows)

    def append(self, rows: DataFrame, *, widen: bool = False) -> None:
        """Append rows, filling missing columns with nulls. New columns are rejected unless ``widen`` is set."""
        layout = self._admit(self._batch_layout(), rows.schema, widen)
        _write(layout.arrange(rows), layout, self.path, "append")

    def stream_appender(
        self, stream_df: DataFrame, *, widen: bool = True
    ) -> DataStreamWriter:
        """Return a writer that appends ``stream_df`` with exactly-once semantics, using Spark's file sink."""
        if not self.is_streamed() and Folder(self.spark, self.path).count(
            _DATA_FILE_GLOB
        ):
            raise IncompatibleWriteError(
                f"{self.path} was written by a batch job, and a stream's file log would hide its rows"
            )
        layout = self._admit(self.layout(), stream_df.schema, widen)
        writer = (
            layout.with_bucket(layout.conform(stream_df))
            .writeStream.format(layout.format)
            .outputMode("append")
        )
        return writer.partitionBy(*layout.folders).option("path", self.path)

    def recover(self) -> None:
        """Complete an interrupted overwrite. Writes call this; so must a job before reading a table it writes to."""
        if pending := self._unfinished():
            self._swap_in(pending)

    @property
    def _staged(self) -> Folder:
        return Folder(self.spark, f"{self.path}.meta/staged")

    def _open(self) -> tuple[Layout, DataFrame]:
        """Return the layout and rows, reading any fully staged overwrite in place of the data it replaces."""
        pending = self._unfinished()
        if pending is None:
            layout = self.layout()
            return layout, self._scan(layout, self.path)
        df = self._scan(pending.layout, self._staged.path)
        if pending.partitions is not None:
            df = df.unionByName(
                self._scan(pending.layout, self.path).where(
                    ~pending.layout.is_among(pending.partitions)
                )
            )
        return pending.layout, df

    def _replace(
        self,
        rows: DataFrame,
        pending: _StagedOverwrite,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        staging_dir, layout = self._staged, pending.layout
        _write(rows, layout, staging_dir.path, "overwrite")
        if check:
            check(layout.conform(self._scan(layout, staging_dir.path)))
        partitions = (
            None
            if pending.partitions is None
            else sorted({*pending.partitions, *layout.folders_in(staging_dir)})
        )

        def commit() -> None:
            staging_dir.add_text(
                _READY,
                json.dumps({"layout": layout.to_json(), "partitions": partitions}),
            )
            self.recover()
            staging_dir.discard()

        # Stopping a stream interrupts its thread, so use a separate thread to let an in-progress commit finish.
        run_concurrently(self.spark, [commit])

    def _unfinished(self) -> _StagedOverwrite | None:
        staging_dir = self._staged
        if not staging_dir.contains(_READY):
            return None
        manifest = json.loads(staging_dir.read_text(_READY))
        partitions = (
            None
            if manifest["partitions"] is None
            else frozenset(map(tuple, manifest["partitions"]))
        )
        return _StagedOverwrite(Layout.from_json(manifest["layout"]), partitions)

    def _swap_in(self, pending: _StagedOverwrite) -> None:
        staging_dir, layout = self._staged, pending.layout
        staged_df = self._scan(layout, staging_dir.path)
        if pending.partitions is None:
            self._write_whole(staged_df, layout)
        elif pending.partitions:
            _write(staged_df, layout, self.path, "overwrite", "dynamic")
            if (
                partitions_to_truncate := pending.partitions
                - layout.folders_in(staging_dir).keys()
            ):
                partition_paths = layout.folders_in(Folder(self.spark, self.path))
                for partition in partitions_to_truncate & partition_paths.keys():
                    empty_df = staged_df.drop(*layout.folders).limit(0)
                    empty_df.write.save(
                        f"{self.path}/{partition_paths[partition]}",
                        layout.format,
                        "overwrite",
                    )
        staging_dir.rename(_READY, _DONE)

    def _write_whole(self, rows: DataFrame, layout: Layout) -> None:
        _write(rows, layout, self.path, "overwrite")
        if not Folder(self.spark, self.path).count(_DATA_FILE_GLOB):
            # An empty write creates no partitions, but other tools need a file to infer the schema from.
            self._scan(layout, self.path).write.save(self.path, layout.format, "append")
        if layout != self._published():
            self._publish(layout)

    def _batch_layout(self) -> Layout:
        if self.is_streamed():
            raise IncompatibleWriteError(
                f"{self.path} is written by a stream, and readers see only the files in its log"
            )
        self.recover()
        return self.layout()

    def _admit(
        self, layout: Layout, incoming_schema: StructType, widen: bool
    ) -> Layout:
        """Validate the incoming schema, adding new columns if ``widen`` is set. Existing files need no rewrite."""
        column_types = {
            field.name.lower(): field.dataType.simpleString() for field in layout.schema
        }
        for field in incoming_schema:
            incoming_type = field.dataType.simpleString()
            expected_type = column_types.get(field.name.lower(), incoming_type)
            if incoming_type != expected_type:
                raise IncompatibleWriteError(
                    f"{field.name} is {expected_type} in {self.path}, not {incoming_type}"
                )
        new_fields = [
            field for field in incoming_schema if field.name.lower() not in column_types
        ]
        if not new_fields:
            return layout
        if not widen:
            raise IncompatibleWriteError(
                f"{self.path} has no column {', '.join(field.name for field in new_fields)}"
            )
        evolved_layout = replace(
            layout,
            number=layout.number + 1,
            schema=declared([*layout.schema, *new_fields]),
        )
        self._publish(evolved_layout)
        return evolved_layout

    def _publish(self, layout: Layout) -> None:
        Folder(self.spark, self.path).create()
        Folder(self.spark, f"{self.path}.meta").add_text(
            f"schema/{layout.number}.json", json.dumps(layout.to_json())
        )
        _log.info("declared schema %d of %s", layout.number, self.path)

    def _published(self) -> Layout | None:
        metadata_dir = Folder(self.spark, f"{self.path}.meta")
        latest_file = max(
            metadata_dir.glob("schema/*.json"),
            key=lambda name: int(PurePosixPath(name).stem),
            default=None,
        )
        return latest_file and Layout.from_json(
            json.loads(metadata_dir.read_text(latest_file))
        )

    def _scan(self, layout: Layout, path: str) -> DataFrame:
        with tuned(self.spark):
            return self.spark.read.load(path, layout.format, layout.stored_schema())


def _write(
    rows: DataFrame, layout: Layout, path: str, mode: str, partitions: str = "static"
) -> None:
    with tuned(rows.sparkSession):
        rows.write.save(
            path,
            layout.format,
            mode,
            list(layout.folders),
            partitionOverwriteMode=partitions,
        )
