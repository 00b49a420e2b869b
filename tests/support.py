"""Helpers for building small test inputs and collecting results. All events are synthetic."""

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.operators.cleaning import valid_events, with_event_date
from orderlake.schemas import ORDER_FIELDS, ORDER_SCHEMA

FEED_SCHEMA = (
    StructType(list(ORDER_SCHEMA))
    .add("ingest_ts", "timestamp")
    .add("source_file", "string")
)
ARROW_FEED_SCHEMA = to_arrow_schema(FEED_SCHEMA)
NAN, INFINITY = float("nan"), float("inf")


def parse_utc(time: str) -> dt.datetime:
    """Parse an ISO timestamp as UTC. The date defaults to 2025-03-10, a Monday."""
    text = time if "-" in time else f"2025-03-10 {time}"
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def event(
    order_id: str | None = "A",
    status: str | None = "placed",
    time: str = "12:00",
    **overrides: object,
) -> dict:
    """Build a valid bronze row with a gross amount of 20.00, then apply ``overrides``."""
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "product_name": "Kettle",
        "category": "Kitchen",
        "channel": "web",
        "status": status,
        "quantity": 2,
        "unit_price": 10.0,
        "currency": "USD",
        "country": "US",
        "event_time": parse_utc(time),
        "ingest_batch": "2025031012",
        "ingest_ts": parse_utc(time),
        "source_file": "feed.json",
        **overrides,
    }


def bronze(
    spark: SparkSession, events: Iterable[dict], time_zone: str = "UTC"
) -> DataFrame:
    df = spark.createDataFrame(
        pa.Table.from_pylist(list(events), ARROW_FEED_SCHEMA), FEED_SCHEMA
    )
    return with_event_date(df, time_zone)


def make_valid_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return valid_events(bronze(spark, events))


def to_json_line(row: dict) -> str:
    """Serialise the order fields in the producer's JSON format, with non-finite prices as strings."""
    payload = {field: row[field] for field in ORDER_FIELDS}
    if (
        isinstance(payload["unit_price"], float)
        and not abs(payload["unit_price"]) < INFINITY
    ):
        payload["unit_price"] = json.dumps(payload["unit_price"])
    return json.dumps(payload, default=dt.datetime.isoformat)


def land(
    directory: str, lines: Iterable[dict | str], file_name: str | None = None
) -> None:
    """Write a JSON Lines file to a landing directory atomically, so a running stream never reads a partial file."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    temp_file = Path(directory, f".{uuid.uuid4().hex}")
    temp_file.write_text(
        "".join(
            f"{line if isinstance(line, str) else to_json_line(line)}\n"
            for line in lines
        ),
        "utf-8",
    )
    temp_file.rename(Path(directory, file_name or f"{uuid.uuid4().hex}.json"))


class BronzeTestStream:
    """A file-based streaming source of bronze rows that tests append to one batch at a time."""

    def __init__(self, spark: SparkSession, directory: Path) -> None:
        self._folder = directory / "feed"
        self._folder.mkdir()
        self.stream = with_event_date(
            spark.readStream.schema(FEED_SCHEMA).parquet(str(self._folder))
        )

    def deliver(self, *events: dict) -> None:
        table = pa.Table.from_pylist(list(events), ARROW_FEED_SCHEMA)
        pq.write_table(table, self._folder / f"{uuid.uuid4().hex}.parquet")


def losing_first_attempts(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, or a single column as scalars, sorted with nulls first."""
    records = [
        tuple(row.values())
        for row in collect_records(rows.select(*columns).orderBy(*columns))
    ]
    return [row[0] for row in records] if len(columns) == 1 else records


def to_multiset(rows: DataFrame | pa.Table, without: Iterable[str] = ()) -> Counter:
    """Convert rows to a multiset, with NaN equal to itself and doubles rounded to 13 significant digits."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    projected = table.select(
        [name for name in table.column_names if name not in without]
    )
    return Counter(
        tuple(
            f"{value + 0.0:.12e}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in projected.to_pylist()
    )


def run_sql(sql: str, archive_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in an archive and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(archive_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, sql: str, archive_dir: str, without: Iterable[str] = ()
) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, archive_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert to_multiset(actual, without) == to_multiset(expected, without)


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types without time zones, as Spark and DuckDB label the same instants differently."""
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]
