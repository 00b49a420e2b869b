"""DataFrame helpers shared by all document operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType, VariantType

from orderlake.llm.text import byte_count, null_to_empty
from orderlake.session import tuned
from orderlake.sources.scratch import create_scratch_folder

# The hash distinguishes different texts with duplicate or null ids.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_BITMAP_WORDS = 1 << 18
_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Python workers hold on to the memory of their largest batch, even while idle.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
    # A materialised table is never recomputed, so shuffle file cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct, so ``extra_cols`` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into a ``row`` struct alongside the :data:`DOCUMENT_KEY` columns and a non-null ``text``."""
    return pack_rows(
        documents,
        doc_id=col("doc_id"),
        text_hash=xxhash64(null_to_empty("text")),
        text=null_to_empty("text"),
    )


def select_keyed_text(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select the :data:`DOCUMENT_KEY` columns, ``text`` and any ``extra_cols``, ready for the text to be exploded."""
    # As a plain column, the hash would be recomputed for every exploded row.
    text_hash = explode(array(xxhash64(null_to_empty("text")))).alias("text_hash")
    aliased_cols = (value.alias(name) for name, value in extra_cols.items())
    return documents.select(
        "doc_id", text_hash, null_to_empty("text").alias("text"), *aliased_cols
    )


def sortable_fields(rows: DataFrame) -> list[Column]:
    """Return the columns Spark can hash and sort (no maps or variants), as fields of the packed ``row`` struct."""

    def is_sortable(data_type: DataType) -> bool:
        if isinstance(data_type, ArrayType):
            return is_sortable(data_type.elementType)
        if isinstance(data_type, StructType):
            return all(is_sortable(field.dataType) for field in data_type)
        return isinstance(data_type, AtomicType) and not isinstance(
            data_type, VariantType
        )

    return [
        col("row")[field.name] for field in rows.schema if is_sortable(field.dataType)
    ]


def unpack_rows(rows: DataFrame, *col_names: str, **computed_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and append the result columns. A result replaces a same-named column in place."""
    result_cols = {name: col(name) for name in col_names} | {
        name: value.alias(name) for name, value in computed_cols.items()
    }
    input_cols = [
        result_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*input_cols, *result_cols.values())


def stored(
    rows: DataFrame,
    path: str | None = None,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> DataFrame:
    """Materialise a DataFrame as Parquet and read it back, so it survives executor loss.

    Writes to the shared scratch folder by default.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    with tuned(spark, _WRITE_CONF):
        rows.write.mode(mode).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def prefilter_by_bitmap(
    rows: DataFrame, build_side: DataFrame, hash_col: str
) -> DataFrame:
    """Prefilter rows before a join, keeping those whose 64-bit ``hash_col`` may occur in ``build_side``.

    Only a bitmap of at most 2 MB is broadcast. There are no false negatives, but the false positive rate grows with
    the size of ``build_side``.
    """
    word = pmod(shiftright(hash_col, 6), lit(_BITMAP_WORDS))
    bit = col(hash_col).bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = build_side.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bitmap),
        (word == col("_word")) & (bit_get("_bits", bit) == 1),
        "left_semi",
    )


def total_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(byte_count("text"))).first()[0] or 0


def group_count(spark: SparkSession, size: int, size_per_group: int) -> int:
    """Return the number of hash groups needed for each to fit in memory and for every core to get several."""
    return max(
        math.ceil(size / size_per_group), 4 * spark.sparkContext.defaultParallelism
    )
