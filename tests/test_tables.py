import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, nullif

from orderlake.plans.compaction import RowCountMismatchError, compact
from orderlake.schemas import EVENT_DATE_PARTITION_COLUMNS
from orderlake.sources import tables
from orderlake.sources.layout import Buckets
from orderlake.sources.tables import Table, TableNotFoundError, IncompatibleWriteError
from orderlake.streaming.sinks import append_stream
from orderlake.streaming.supervisor import run_until_caught_up
from tests.support import BronzeTestStream, to_multiset, list_data_files, event, values


@pytest.fixture
def table(lake):
    return lake.table("numbers")


@pytest.fixture
def numbers(spark):
    """Return six IDs across three partition values, including null, with the partition column first."""
    return spark.range(6).select(nullif(col("id") % 3, lit(0)).alias("part"), "id")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()


def test_create_if_absent_creates_empty_table_with_schema_and_preserves_existing_table(
    table, numbers
):
    table.create_if_absent(numbers.schema, ["part"])
    assert table.read().dtypes == numbers.dtypes and table.read().isEmpty()

    table.append(numbers)
    table.create_if_absent(numbers.select("id").schema)
    assert to_multiset(table.read()) == to_multiset(numbers)


def test_overwrite_replaces_rows_schema_and_partitioning(table, numbers):
    table.overwrite(numbers, ["part"])
    table.overwrite(table.read().where("id > 3"), ["part"])
    assert values(table.read(), "id") == [4, 5]

    table.overwrite(table.read().select(col("id").cast("string").alias("label")))
    assert table.read().dtypes == [("label", "string")]
    assert values(table.read(), "label") == ["4", "5"]


def test_failed_overwrite_leaves_table_unchanged(table, numbers):
    table.overwrite(numbers, ["part"])
    with pytest.raises(PySparkException):
        table.overwrite(numbers.where(assert_true(col("id") < 5).isNull()), ["part"])
    assert to_multiset(table.read()) == to_multiset(numbers)

    table.overwrite(numbers.where("id = 1"))
    assert values(table.read(), "id") == [1]


def test_append_with_incompatible_schema_writes_nothing(table, numbers):
    table.overwrite(numbers)
    files_before = list_data_files(table.path)
    with pytest.raises(IncompatibleWriteError, match="no column note"):
        table.append(numbers.withColumn("note", lit("new")))
    with pytest.raises(IncompatibleWriteError, match="id is bigint"):
        table.append(
            numbers.withColumns({"id": lit("1"), "note": lit("new")}), widen=True
        )
    assert (
        list_data_files(table.path) == files_before
        and table.read().columns == numbers.columns
    )


def test_schema_evolution_preserves_files_and_is_visible_to_new_readers(
    spark, table, numbers
):
    table.overwrite(numbers.where("id = 1"), ["part"])
    files_before = list_data_files(table.path)
    table.append(numbers.where("id = 2").withColumn("note", lit("new")), widen=True)
    table.append(numbers.where("id = 3").select("id"))

    assert files_before < list_data_files(table.path)
    stored_df = Table(spark, table.path).read()
    assert values(stored_df, "id", "part", "note") == [
        (1, 1, None),
        (2, 2, "new"),
        (3, None, None),
    ]


def test_replace_partitions_does_not_rewrite_other_partitions(table, numbers):
    table.overwrite(numbers, ["part"])
    other_partition_files = {
        file for file in list_data_files(table.path) if file.parent.name != "part=1"
    }
    table.replace_partitions(table.read().where("id = 4"))
    assert values(table.read(), "id") == [0, 2, 3, 4, 5]
    assert other_partition_files < list_data_files(table.path)


def test_mixing_batch_and_streaming_writes_raises(lake, tmp_path, table, numbers):
    feed = BronzeTestStream(lake.spark, tmp_path)
    feed.deliver(event())
    run_until_caught_up(append_stream(lake, "copy", feed.stream, lake.stream_bronze))
    with pytest.raises(IncompatibleWriteError, match="written by a stream"):
        lake.stream_bronze.append(lake.stream_bronze.read())

    table.overwrite(numbers)
    with pytest.raises(IncompatibleWriteError, match="written by a batch job"):
        append_stream(lake, "other", feed.stream, table)


def test_compaction_leaves_one_file_per_small_partition(table, numbers):
    table.create_if_absent(numbers.schema, ["part"])
    for _ in range(3):
        table.append(numbers)
    rows_before = to_multiset(table.read())
    compact(table)
    assert to_multiset(table.read()) == rows_before
    assert len(list_data_files(table.path)) == 3


def test_compaction_does_not_increase_file_count(spark, table):
    table.overwrite(spark.range(2000, numPartitions=3))
    compact(table, target_file_bytes=1)
    assert table.read().count() == 2000 and len(list_data_files(table.path)) <= 3


def test_compaction_aborts_without_data_loss_on_concurrent_append(
    table, numbers, monkeypatch
):
    table.overwrite(numbers, ["part"])
    original_rewrite = Table.rewrite

    def rewrite_with_concurrent_append(self, rows, check):
        original_rewrite(
            self,
            rows,
            check=lambda rewritten_df: (self.append(numbers), check(rewritten_df)),
        )

    monkeypatch.setattr(Table, "rewrite", rewrite_with_concurrent_append)
    with pytest.raises(RowCountMismatchError):
        compact(table)
    assert table.read().count() == 12


def test_streaming_table_rejects_compaction_and_overwrite(lake, tmp_path, table):
    feed = BronzeTestStream(lake.spark, tmp_path)
    feed.deliver(event())
    run_until_caught_up(
        append_stream(lake, "writer", feed.stream, table, EVENT_DATE_PARTITION_COLUMNS)
    )
    for operation in (lambda: compact(table), lambda: table.overwrite(table.read())):
        with pytest.raises(IncompatibleWriteError, match="written by a stream"):
            operation()
    assert table.read().count() == 1


def test_replace_partitions_clears_target_partition_with_no_new_rows(table, numbers):
    table.overwrite(numbers, ["part"], Buckets("id", 2))
    partitions = table.partitions_of(numbers.where("part IS NULL OR id = 4"))
    table.replace_partitions(table.read(partitions).where("id = 1"), partitions)
    assert (
        values(table.read(), "id")
        == values(table.spark.read.parquet(table.path), "id")
        == [1, 2, 5]
    )


def test_key_lookup_reads_only_matching_buckets(spark, table):
    table.overwrite(spark.range(400), buckets=Buckets("id", 8))
    bucket_df = table.read_buckets_of(spark.range(7, 8))
    assert (
        7 in values(bucket_df, "id")
        and bucket_df.select("_metadata.file_path").distinct().count() == 1
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_reading_table_path_directly_returns_only_latest_rows(
    spark, tmp_path, numbers, table_format
):
    table = Table(spark, str(tmp_path / "numbers"), table_format)
    for df in (numbers, numbers.where("id > 3"), numbers.where("id > 9"), numbers):
        table.overwrite(df, ["part"])
        compact(table)
        assert values(
            spark.read.load(table.path, table_format), "id", "part"
        ) == values(df, "id", "part")
    assert not list((tmp_path / "numbers.meta").rglob(f"*.{table_format}"))


@pytest.mark.parametrize("whole", [True, False])
def test_interrupted_swap_does_not_lose_data(table, numbers, monkeypatch, whole):
    table.overwrite(numbers, ["part"])
    original_write = tables._write

    def clear_partition_and_fail(rows, layout, path, *args):
        if path != table.path:
            return original_write(rows, layout, path, *args)
        numbers.select("id").limit(0).write.parquet(f"{path}/part=1", mode="overwrite")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "_write", clear_partition_and_fail)
        if whole:
            table.overwrite(table.read().where("id <> 1"), ["part"])
        table.replace_partitions(table.read().where("id = 4"))
    assert values(table.read(), "id") == [0, 2, 3, 4, 5]

    table.append(numbers.where("id = 0"))
    assert values(table.spark.read.parquet(table.path), "id") == [0, 0, 2, 3, 4, 5]
