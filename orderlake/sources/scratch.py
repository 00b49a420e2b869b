"""Shared scratch storage that survives executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import runs_on_one_machine, tuned
from orderlake.sources.files import Folder


def get_scratch_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    If neither is set, use the system temporary directory on a single machine and raise an error on a cluster.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not runs_on_one_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (checkpoint_dir or tempfile.gettempdir()).rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the scratch root. It is deleted when the application exits."""
    return Folder(spark, get_scratch_root(spark)).add_work_folder()


def passing_work_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create an empty directory under the scratch root. It is deleted when the ``with`` block exits."""
    return Folder(spark, get_scratch_root(spark)).passing_work_folder()


def checkpoint_to_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in scratch storage, so the result survives executor loss.

    Downstream jobs benefit from column pruning, and Spark picks join strategies based on the table's actual size.
    """
    spark = rows.sparkSession
    checkpoint_path = f"{create_scratch_folder(spark)}/rows"
    with tuned(spark):
        rows.write.parquet(checkpoint_path)
    return spark.read.schema(rows.schema).parquet(checkpoint_path)
