"""Token counting, cached by text digest so that each text is encoded only once per tokenizer."""

import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path
from typing import TYPE_CHECKING, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from orderlake.llm.blocks import iter_text_blocks
from orderlake.llm.frames import pack_rows, stored, unpack_rows
from orderlake.llm.text import digest, null_to_empty
from orderlake.operators.joins import join_groups
from orderlake.sources.files import Folder

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CACHE_SCHEMA = "digest binary, n_tokens long"
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Limit the input per tokenizer call, since an encoding uses far more memory than its text.
_BYTES_PER_CALL = 256 << 10
_REMEMBERED_BYTES = 32 << 20
# Unicode whitespace as defined by tokenizers. Python's whitespace class matches four extra control characters.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_ENDS = f"{_SPACES}.,"
# A word includes its leading whitespace. It ends at whitespace, or at a full stop or comma if it is all ASCII letters.
_WORD_PATTERN = re.compile(
    f"[{_SPACES}]*+(?:[A-Za-z]++(?=[{_WORD_ENDS}])|[^{_SPACES}]+)|[{_SPACES}]+"
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizers ``.json`` or sentencepiece ``.model`` file. Only the driver needs access to it."""
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(
                f"a tokenizer's file must end in one of {sorted(_LIBRARIES)}: {path}"
            )
        return cls(_LIBRARIES[Path(path).suffix], Path(path).read_bytes())

    def version_digest(self) -> str:
        """Hash the tokenizer file and library version, since a change to either can affect token counts."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Return a function that counts tokens per text, without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(ids) for ids in processor.encode(texts, num_threads=1)
            ]

        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(texts: list[str]) -> list[int]:
            return [
                len(ids)
                for ids in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]

        return (
            _make_cached_word_counter(count)
            if _respects_word_boundaries(tokenizer)
            else count
        )


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``n_tokens``, encoding only distinct uncached texts and appending their counts to the cache.

    Null text is treated as empty, and identical texts share a count regardless of id. An existing ``n_tokens`` column
    is replaced, and empty input gives empty output. A failed cache append adds nothing, and retries are safe.

    Args:
        cache_dir: Directory on shared storage, created if missing and partitioned by tokenizer version.
        normalise: Applied before hashing and encoding, for example to standardise line endings. Texts that normalise
            to the same value share a cache entry. By default texts are counted unmodified.
    """
    spark = documents.sparkSession
    folder = Folder(spark, f"{cache_dir}/tokenizer={vocabulary.version_digest()}")
    folder.create()
    content = null_to_empty(normalise(null_to_empty("text")) if normalise else "text")
    packed = pack_rows(documents, text=content).withColumn("digest", digest("text"))
    broadcast_vocabulary = spark.sparkContext.broadcast(
        (vocabulary.library, vocabulary.content)
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for block in iter_text_blocks(batches, "text", block_bytes=_BYTES_PER_CALL):
            count = count or Vocabulary(*broadcast_vocabulary.value).counter()
            n_tokens = pa.array(count(block["text"].to_pylist()), pa.int64())
            yield pa.record_batch({"digest": block["digest"], "n_tokens": n_tokens})

    cached_counts = spark.read.schema(CACHE_SCHEMA).parquet(folder.path)
    cache_misses = (
        packed.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(cached_counts, "digest", "left_anti")
    )
    cache_entries = stored(
        cache_misses.mapInArrow(count_batches, CACHE_SCHEMA), folder.path, mode="append"
    )
    return unpack_rows(
        join_groups(
            packed, cache_entries.dropDuplicates(["digest"]), ["digest"], "left"
        ),
        "n_tokens",
    )


def _respects_word_boundaries(tokenizer: "Tokenizer") -> bool:
    """Return whether encoding word by word is guaranteed to give the same tokens as encoding the whole text.

    The byte-level regex splits at every word boundary and has no lookbehind. Only an added token can span a boundary,
    either by containing the delimiter that follows it or by consuming trailing whitespace (``rstrip``).
    """
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.rstrip or re.search(f"[{_WORD_ENDS}]", token.content)
            for token in added_tokens
        )
    )


def _make_cached_word_counter(
    count: Callable[[list[str]], list[int]],
) -> Callable[[list[str]], list[int]]:
    """Wrap ``count`` to cache token counts per word and sum them per text. The cache is cleared when full."""
    cache: dict[str, int] = {}
    cache_bytes = 0

    def count_with_cache(texts: list[str]) -> list[int]:
        nonlocal cache, cache_bytes
        if cache_bytes > _REMEMBERED_BYTES:
            cache, cache_bytes = {}, 0
        split_texts = [_WORD_PATTERN.findall(text) for text in texts]
        uncached_words = list(set().union(*split_texts).difference(cache))
        cache.update(zip(uncached_words, count(uncached_words)))
        cache_bytes += sum(map(sys.getsizeof, uncached_words))
        return [sum(map(cache.get, words)) for words in split_texts]

    return count_with_cache
