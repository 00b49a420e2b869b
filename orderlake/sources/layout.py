"""Table layout metadata: file format, schema and partitioning."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from orderlake.sources.files import Folder

BUCKET = "bucket"
# The partition value that Spark uses for nulls and empty strings.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Identifies a leaf partition directory: the partition column values as strings, followed by the bucket, if any.
Partition = tuple[str, ...]


class Buckets(NamedTuple):
    """Innermost partition level, based on a hash of ``key``, which limits the data rewritten to update one key."""

    key: str
    count: int

    def number(self) -> Column:
        return pmod(xxhash64(self.key), lit(self.count)).cast("int")


@dataclass(frozen=True)
class Layout:
    """Table metadata. ``number`` increases on schema evolution or overwrite, ``generation`` only on overwrite."""

    number: int
    generation: int
    format: str
    schema: StructType
    partition_by: tuple[str, ...]
    buckets: Buckets | None

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Layout:
        parsed_fields = {
            "schema": StructType.fromJson(data["schema"]),
            "partition_by": tuple(data["partition_by"]),
            "buckets": data["buckets"] and Buckets(*data["buckets"]),
        }
        return cls(**data | parsed_fields)

    def to_json(self) -> dict[str, Any]:
        return vars(self) | {"schema": self.schema.jsonValue()}

    @property
    def folders(self) -> tuple[str, ...]:
        """The partition columns in directory order, including the bucket column, if any."""
        return (*self.partition_by, BUCKET) if self.buckets else self.partition_by

    def stored_schema(self) -> StructType:
        """Return the schema as Spark's file sources read it, with partition columns last."""
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        schema = StructType(
            [*data_fields, *(self.schema[name] for name in self.partition_by)]
        )
        return schema.add(BUCKET, "integer") if self.buckets else schema

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the declared columns, filling missing ones with nulls."""
        if df.columns == self.schema.names:
            return df
        existing_columns = {name.lower() for name in df.columns}
        missing_fields = [
            field for field in self.schema if field.name.lower() not in existing_columns
        ]
        if missing_fields:
            df = df.withColumns(
                {field.name: lit(None).cast(field.dataType) for field in missing_fields}
            )
        return df.select(self.schema.names)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, self.buckets.number()) if self.buckets else df

    def arrange(self, df: DataFrame) -> DataFrame:
        """Prepare rows for writing. Rebalancing produces few files per partition while splitting large partitions."""
        df = self.in_place(df)
        return df.hint("rebalance", *self.folders) if self.folders else df

    def in_place(self, df: DataFrame) -> DataFrame:
        """Prepare rows for writing without a shuffle."""
        return self.with_bucket(self.conform(df))

    def partition(self) -> Column:
        """Return an expression for each row's :data:`Partition`. Any bucket column must already be present."""
        values = (nullif(col(name).cast("string"), lit("")) for name in self.folders)
        return array(
            *(coalesce(value, lit(_HIVE_DEFAULT_PARTITION)) for value in values)
        ).cast("array<string>")

    def is_among(self, partitions: Collection[Partition]) -> Column:
        """Return a partition pruning predicate that matches only ``partitions``."""
        return array_join(self.partition(), "/").isin(
            ["/".join(partition) for partition in partitions]
        )

    def folders_in(self, root: Folder) -> dict[Partition, str]:
        """Map each existing partition under ``root`` to its relative path."""
        paths = root.glob("/".join(f"{name}=*" for name in self.folders))
        return {
            tuple(
                unquote(segment.partition("=")[2]) for segment in path.split("/")
            ): path
            for path in paths
        }


def declared(fields: Iterable[StructField]) -> StructType:
    """Keep only field names and types. Nullability and metadata such as watermarks are specific to a writer's plan."""
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toNullable()
