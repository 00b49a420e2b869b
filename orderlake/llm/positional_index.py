"""A positional inverted index of a corpus, for running many phrase queries in one job.

The index is partitioned by document: each file indexes its own documents and clusters its postings by term. Building
therefore needs no shuffle, and even the most frequent term is distributed as evenly as the documents are.
"""

import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    translate,
    zeroifnull,
)

from orderlake.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_text,
    prefilter_by_bitmap,
    stored,
)
from orderlake.llm.text import words
from orderlake.operators.joins import join_groups

MATCH_KEY = ["phrase_id", *DOCUMENT_KEY, "start"]

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_BYTES_PER_BROADCAST_ROW = 64


def terms(text: Column | str) -> Column:
    """Tokenize into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A to Z. Null yields no terms."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return words(normalized)


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings: ``term``, ``doc_id``, ``text_hash`` and the term's zero-based ``position``.

    Query terms are broadcast if their estimated size is at most ``broadcast_bytes``, and shuffled otherwise.
    """

    postings: DataFrame
    broadcast_bytes: int = 64 << 20

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> Self:
        """Index every term of every document, writing to a new ``path``, or to a scratch folder by default."""
        postings = select_keyed_text(documents).select(
            *DOCUMENT_KEY, posexplode(terms("text")).alias("position", "term")
        )
        # Sorting by hash clusters a term's postings as well as sorting by the term itself, and is twice as fast.
        return cls(
            stored(
                postings.select("term", *DOCUMENT_KEY, "position").sortWithinPartitions(
                    F.hash("term")
                ),
                path,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return the term count, ``n_terms``, of each document with at least one term."""
        return self.postings.groupBy(*DOCUMENT_KEY).agg(
            (F.max("position") + 1).cast("long").alias("n_terms")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of phrases, given as a non-null ``phrase_id`` and an array of ``terms``.

        The positions of a phrase's rarest term, minus its offset, are the candidate starts. They are intersected with
        the posting list of the second rarest term, and only the remaining candidates with the other, longer lists.

        With ``slop``, every other term may be up to that many positions from its expected position relative to the
        rarest term. Terms are matched independently, so one word can then match a term that the phrase contains twice.

        Returns:
            ``phrase_id``, ``doc_id``, ``text_hash``, ``start`` and ``distance``, the sum of those displacements,
            which is 0 for an exact match. Overlapping occurrences are all returned. Duplicate phrase rows and duplicate
            documents count once, and a phrase without terms has no matches.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        query_terms = stored(
            phrases.select(
                "phrase_id", posexplode("terms").alias("offset", "term")
            ).distinct()
        )
        query_bytes = (
            query_terms.agg(
                F.sum(octet_length("term") + _BYTES_PER_BROADCAST_ROW)
            ).first()[0]
            or 0
        )
        search = _Search(
            self.postings, slop, can_broadcast=query_bytes <= self.broadcast_bytes
        )

        ranked_terms = search.rank_by_rarity(query_terms)
        rank = col("rank")
        starts = search.starts(ranked_terms.where(rank == 0))
        starts = stored(
            search.intersect(starts, ranked_terms.where(rank == 1), self.postings)
        )
        return search.intersect(
            starts,
            ranked_terms.where(rank > 1),
            prefilter_by_bitmap(self.postings, starts, "text_hash"),
        )


@dataclass(frozen=True)
class _Search:
    postings: DataFrame
    slop: int
    can_broadcast: bool

    def rank_by_rarity(self, query_terms: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ascending frequency. An unindexed term ranks first and short-circuits the search."""
        frequencies = self._lists_of(query_terms, self.postings).groupBy("term").count()
        sort_key = struct(zeroifnull("count").alias("frequency"), "offset", "term")
        phrases = (
            query_terms.join(frequencies, "term", "left")
            .groupBy("phrase_id")
            .agg(collect_list(sort_key).alias("steps"))
        )
        ranked = phrases.select(
            "phrase_id", posexplode(sort_array("steps")).alias("rank", "step")
        )
        return stored(ranked.select("phrase_id", "rank", "step.term", "step.offset"))

    def starts(self, rarest_terms: DataFrame) -> DataFrame:
        matches = self.postings.join(self._sent(rarest_terms), "term")
        start = col("position") - col("offset")
        return stored(
            matches.withColumn("start", start)
            .select(*MATCH_KEY, lit(0).alias("distance"))
            .distinct()
        )

    def intersect(
        self, starts: DataFrame, query_terms: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Keep the starts at which all of a phrase's ``query_terms`` match. A phrase with none keeps all its starts."""
        expected = starts.join(self._sent(query_terms), "phrase_id")
        probes = expected.withColumn(
            "shift", explode(sequence(lit(-self.slop), lit(self.slop)))
        )
        probes = probes.withColumn(
            "position", col("start") + col("offset") + col("shift")
        )
        matches = (
            join_groups(
                probes,
                self._lists_of(query_terms, postings),
                ["term", *DOCUMENT_KEY, "position"],
                "left_semi",
            )
            .groupBy(*MATCH_KEY, "offset")
            .agg(F.min(F.abs("shift")).alias("moved"))
            .groupBy(*MATCH_KEY)
            .agg(count("*").alias("n_found"), F.sum("moved").cast("int").alias("moved"))
        )
        required_counts = query_terms.groupBy("phrase_id").agg(
            count("*").alias("n_needed")
        )
        return (
            join_groups(
                starts.join(self._sent(required_counts), "phrase_id", "left"),
                matches,
                MATCH_KEY,
                "left",
            )
            .where(col("n_found").eqNullSafe(col("n_needed")))
            .select(
                *MATCH_KEY, (col("distance") + zeroifnull("moved")).alias("distance")
            )
        )

    def _lists_of(self, query_terms: DataFrame, postings: DataFrame) -> DataFrame:
        return postings.join(
            self._sent(query_terms.select("term")), "term", "left_semi"
        )

    def _sent(self, query_df: DataFrame) -> DataFrame:
        return broadcast(query_df) if self.can_broadcast else query_df
