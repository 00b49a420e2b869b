"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_records

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
FUNCTION_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from".split()
)
# Names that operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = "row text_hash digest key node label place lane count start end term rate _rank _group_doc_id".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of function words and random words. Texts with different seeds share no word 5-gram."""
    rng = random.Random(str(seed))
    words = []
    for position in range(n_words):
        if position % 3 == 1:
            word = rng.choices(FUNCTION_WORDS, [1 / rank for rank in range(1, 21)])[0]
        else:
            word = "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(4, 8)))
        words.append(
            word.capitalize()
            if position % 12 == 0
            else f"{word}." if position % 12 == 11 else word
        )
    return " ".join(words)


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholder words tagged with ``mark``."""
    return " ".join(
        f"edit{mark}x{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    """Create a documents DataFrame. A row given as plain text uses its index as its ``doc_id``."""
    records = [
        row if isinstance(row, dict) else make_document(index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls in each column, blank and long texts, special characters, and duplicate rows and IDs."""
    return [
        *make_distinct_edge_case_documents(),
        make_document(1, generate_text(1, 120)),
        make_document(2, generate_text("same id", 70)),
        make_document(None, generate_text("no id", 80)),
        make_document(None, generate_text("no id either", 60)),
        make_document(None, None, None, None),
    ]


def make_distinct_edge_case_documents() -> list[dict]:
    return [
        make_document(1, generate_text(1, 120)),
        make_document(2, generate_text(2, 90), lang=None),
        make_document(
            3, f"{generate_text(3, 70)}\n{generate_text(1, 30)}", source=None
        ),
        make_document(4, None),
        make_document(5, ""),
        make_document(6, " \t\r\n\x0b\x0c"),
        make_document(7, "İ ǅ K K 🧺 \x00 a\x1fb\u0085c <|endoftext|> #*$%&|<>"),
        make_document(-8, generate_text(1, 120), source="books"),
        make_document(
            2**62, f"{generate_text('long', 30_000)} {'again ' * 500}", source="books"
        ),
    ]


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and ``output_columns``, plus one that needs quoting."""
    return df.withColumns(
        dict.fromkeys(
            [*INTERNAL_COLUMN_NAMES, "odd.name", *map(str.upper, output_columns)],
            lit("mine"),
        )
    )


def preserves_conflicting_columns(result_df: DataFrame) -> bool:
    return all(
        row[name] == "mine"
        for row in collect_records(result_df)
        for name in [*INTERNAL_COLUMN_NAMES, "odd.name"]
    )


def write_corpus(
    corpus_dir: Path, rows: Iterable[dict], items: dict[int, str | None]
) -> str:
    pq.write_table(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    benchmark = {
        "item_id": pa.array([*items], pa.int64()),
        "text": pa.array([*items.values()], pa.string()),
    }
    pq.write_table(pa.table(benchmark), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)
