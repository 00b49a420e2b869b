"""A Katz backoff language model, trained and applied as Spark jobs.

For a token w after the context h, with h' being h without its first token::

    P(w | h) = discounted(count(h w)) / count(h)     if the model contains h w
             = backoff(h) * P(w | h')                otherwise

The backoff weight redistributes exactly the probability mass freed by discounting, so each context's probabilities
sum to 1. In the base case, the weight of the empty context is the probability of an out-of-vocabulary word.

See Katz, "Estimation of Probabilities from Sparse Data" (1987).
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, least, lit

from orderlake.llm.blocks import factorize_hashes, signed
from orderlake.llm.frames import group_count, stored, total_bytes
from orderlake.llm.gram_rows import (
    GRAM_ROWS_CONF,
    LARGE_PARTITIONS_CONF,
    PACKING_VERSION,
    pack_by_shard,
    decode_column,
    shard_ranges,
)
from orderlake.llm.ngrams import (
    EMPTY_CONTEXT,
    NgramCounter,
    apply_discounts,
    ready_worker,
)
from orderlake.llm.text import null_to_empty
from orderlake.session import tuned
from orderlake.sources.files import Folder
from orderlake.sources.scratch import create_scratch_folder, passing_work_folder

PACKED_ENTRIES_SCHEMA = "grams binary, counts binary, backoffs binary"

_TEXT_BYTES_PER_GROUP = 4 << 20
# Hot-key threshold, about a tenth of the tokens in a group. It affects only partitioning, not the model.
_COMMON_COUNT = 50_000
# Counts above this are considered reliable and are exempt from Good-Turing discounting.
_MAX_DISCOUNTED_COUNT = 5
# Applied even to reliable counts, so that no context assigns zero probability to unseen words.
_MIN_DISCOUNT = 0.01
_FALLBACK_DISCOUNT = 0.5


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model.

    Attributes:
        table: The entries, partitioned by ``order``. Each row packs a batch of entries that hash to one ``shard``.
        shards: The number of shards.
        discounts: For each order from 1, the discounts for counts 1, 2 and so on. The last applies to all higher counts.
        train_tokens: The number of training tokens, including end tokens.
        vocabulary_size: The number of distinct training tokens.
    """

    table: DataFrame
    shards: int
    discounts: Sequence[Sequence[float]]
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        path: str | None = None,
        order: int = 3,
        min_count: int = 1,
        passes: int = 4,
    ) -> Self:
        """Train on the ``text`` column and write the model to a new ``path``, or to a scratch folder by default.

        A null or empty text contributes only an end token, and duplicate rows are counted each time. A model trained
        on no documents has an empty vocabulary and assigns probability 1 to the unknown word.

        Args:
            min_count: Above order 1, n-grams with a lower count are pruned, so 1 disables pruning. Pruned n-grams still
                contribute to context counts and discounts, and their probability mass goes to the backoff weights.
            passes: The number of passes to split the counting into. More passes use less disk but rescan the texts.
        """
        if min(order, min_count, passes) < 1:
            raise ValueError("order, min_count and passes must be positive")
        spark = documents.sparkSession
        path = path or create_scratch_folder(spark)
        texts = documents.select(null_to_empty("text").alias("text"))
        text_bytes = total_bytes(texts)
        n_texts = texts.count()
        n_shards = group_count(spark, text_bytes, _TEXT_BYTES_PER_GROUP)
        common_counts = dict.fromkeys(range(1, order), n_texts)
        discounts = []
        counts_by_pass = {}

        def get_pass_count(n: int) -> int:
            # Disk usage is still low while unigrams and bigrams are counted, so they can use fewer, larger passes.
            return passes if n > 2 else math.ceil(passes / 4)

        with passing_work_folder(spark) as scratch_folder, tuned(spark, GRAM_ROWS_CONF):

            def write_entries(n: int) -> None:
                sources = {
                    f"{k}-{pass_id}": df
                    for (k, pass_id), df in counts_by_pass.items()
                    if k in (n, n + 1)
                }
                partials = reduce(DataFrame.union, sources.values()).where(
                    col("entry_order") == n
                )
                for pass_id, in_range in enumerate(
                    shard_ranges(n_shards, get_pass_count(n + 1))
                ):
                    entries = _build_entries(
                        partials.where(in_range),
                        n_shards,
                        min_count if n > 1 else 1,
                        discounts[n:],
                    )
                    with tuned(spark, LARGE_PARTITIONS_CONF):
                        stored(
                            entries,
                            f"{path}/entries/order={n}",
                            "append" if pass_id else "errorifexists",
                        )
                for name in sources:
                    Folder(spark, f"{scratch_folder}/{name}/entry_order={n}").discard()

            for n in range(1, order + 1):
                counter = NgramCounter(
                    order=n,
                    is_highest=n == order,
                    min_count=min_count if n > 1 else 1,
                    common_count=_COMMON_COUNT,
                    common=np.fromiter(common_counts, np.int64).view(np.uint64),
                    common_counts=np.fromiter(common_counts.values(), np.int64),
                    lower_discounts=discounts[-1] if discounts else (),
                    shards=n_shards,
                )
                n_passes = get_pass_count(n)
                n_buckets = group_count(
                    spark, text_bytes, n_passes * _TEXT_BYTES_PER_GROUP
                )
                for pass_id in range(n_passes):
                    counts = counter.count(texts, n_buckets, pass_id, n_passes)
                    counts_by_pass[n, pass_id] = stored(
                        counts,
                        f"{scratch_folder}/{n}-{pass_id}",
                        partition_by="entry_order",
                    )
                count_stats = _tally(
                    reduce(
                        DataFrame.union,
                        (counts_by_pass[n, pass_id] for pass_id in range(n_passes)),
                    )
                )
                count_of_counts = Counter()
                for row in count_stats:
                    count_of_counts[row.times] += row.n_grams
                discounts.append(good_turing_discounts(count_of_counts))
                common_counts |= {
                    row.gram: row.n_tokens
                    for row in count_stats
                    if row.gram is not None
                }
                if n == 1:
                    common_counts[EMPTY_CONTEXT] = train_tokens = sum(
                        row.n_tokens for row in count_stats
                    )
                    vocabulary_size = count_of_counts.total()
                if n == order:
                    write_entries(n)
                write_entries(n - 1)

        summary = spark.range(1, numPartitions=1).select(
            lit(PACKING_VERSION).alias("packing"),
            lit(n_shards).alias("shards"),
            array(*map(lit, discounts)).alias("discounts"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            lit(vocabulary_size).cast("long").alias("vocabulary_size"),
        )
        stored(summary, f"{path}/summary")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        summary = spark.read.parquet(f"{path}/summary").first().asDict()
        if summary.pop("packing", None) != PACKING_VERSION:
            raise ValueError(
                f"the model at {path} was packed by another version, and must be trained again"
            )
        table = spark.read.schema(
            f"shard long, {PACKED_ENTRIES_SCHEMA}, order int"
        ).parquet(f"{path}/entries")
        return cls(table, **summary)

    def entries(self) -> DataFrame:
        """Return one row per n-gram: ``order``, ``gram``, ``count`` and its ``backoff`` weight as a context."""

        def explode_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                pa.table(batch.slice(i, 1))
                for batch in batches
                for i in range(len(batch))
            ):
                unpacked = pa.record_batch(
                    list(map(signed, unpack_entries(row))),
                    names=["gram", "count", "backoff"],
                )
                yield unpacked.add_column(
                    0, "order", pa.repeat(row["order"][0], len(unpacked))
                )

        return self.table.mapInArrow(
            explode_entries, "order int, gram long, count long, backoff double"
        )


def unpack_entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the hashes, counts and backoff weights from rows matching :data:`PACKED_ENTRIES_SCHEMA`."""
    grams = decode_column(rows, "grams", np.uint64)
    counts = decode_column(rows, "counts", np.int64)
    return grams, counts, decode_column(rows, "backoffs", np.float64)


def good_turing_discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Compute the discount to subtract from each count, given the number of n-grams with each count.

    Falls back to 0.5 where the data is too sparse or irregular to give a discount strictly between 0 and the count.
    """
    cutoff_mass = (_MAX_DISCOUNTED_COUNT + 1) * count_of_counts.get(
        _MAX_DISCOUNTED_COUNT + 1, 0
    )
    n_singletons = count_of_counts.get(1, 0)

    def compute_discount(count: int) -> float:
        if n_singletons <= cutoff_mass or not count_of_counts.get(count):
            return _FALLBACK_DISCOUNT
        adjusted_count = (
            (count + 1) * count_of_counts.get(count + 1, 0) / count_of_counts[count]
        )
        discount = (
            (count - adjusted_count) * n_singletons / (n_singletons - cutoff_mass)
        )
        return discount if 0 < discount < count else _FALLBACK_DISCOUNT

    return [*map(compute_discount, range(1, _MAX_DISCOUNTED_COUNT + 1)), _MIN_DISCOUNT]


def _tally(counts: DataFrame) -> list[Row]:
    """Collect count statistics: one row per common n-gram, and at most seven histogram rows for all others."""
    return (
        counts.where(isnull("entry_order"))
        .groupBy("gram", least("count", lit(_MAX_DISCOUNTED_COUNT + 2)).alias("times"))
        .agg(
            F.sum("n_grams").alias("n_grams"),
            F.sum(col("n_grams") * col("count")).alias("n_tokens"),
        )
        .collect()
    )


def _build_entries(
    partials: DataFrame,
    n_shards: int,
    min_count: int,
    higher_discounts: Sequence[Sequence[float]],
) -> DataFrame:
    """Merge one order's partial aggregates into entries, each with its backoff weight as a next-order context."""
    discounts = higher_discounts[0] if higher_discounts else [0.0]

    def compute_backoffs(shard: pa.Table) -> pa.Table:
        ready_worker()
        grams, group_ids = factorize_hashes(decode_column(shard, "grams", np.uint64))
        counts, n_retained = (
            decode_column(shard, name, np.int64) for name in ("counts", "listed")
        )
        discounted = n_retained * apply_discounts(
            counts // np.maximum(n_retained, 1), discounts
        )
        suffix_probs = decode_column(shard, "below", np.float64)
        counts, discounted, suffix_probs = (
            np.bincount(group_ids, x) for x in (counts, discounted, suffix_probs)
        )
        backoffs = (1 - discounted / counts) / (1 - suffix_probs)
        mask = counts >= min_count
        return pack_by_shard(
            grams[mask],
            n_shards,
            counts=counts[mask].astype(np.int64),
            backoffs=backoffs[mask],
        )

    packed = partials.select("shard", "grams", "counts", "listed", "below")
    return packed.groupBy("shard").applyInArrow(
        compute_backoffs, f"shard long, {PACKED_ENTRIES_SCHEMA}"
    )
