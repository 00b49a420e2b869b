"""Deployment configuration: paths, table storage, allowed values, business time zone and streaming options."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from pathlib import Path
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from orderlake.schemas import LIFECYCLE


@dataclass(frozen=True)
class AllowedValues:
    """Case-insensitive allowlists for event fields. An empty list rejects every event."""

    # The shop's standard statuses, sales channels and currencies.
    status: tuple[str, ...] = LIFECYCLE
    channel: tuple[str, ...] = ("web", "mobile", "store", "marketplace")
    currency: tuple[str, ...] = ("USD", "EUR", "MXN")

    def __post_init__(self) -> None:
        for name, values in self.by_field().items():
            if isinstance(values, str):
                raise ValueError(
                    f"{name} must be a list of values, not the text {values!r}"
                )
            object.__setattr__(self, name, tuple(values))

    def by_field(self) -> dict[str, tuple[str, ...]]:
        return asdict(self)

    def widened(self, **extra_values: Iterable[str]) -> AllowedValues:
        """Return a copy with additional allowed values, e.g. ``widened(currency=["GBP"])``."""
        return replace(
            self,
            **{
                name: (*getattr(self, name), *values)
                for name, values in extra_values.items()
            },
        )


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, rate limit and event-time settings for streaming jobs.

    Attributes:
        trigger_seconds: Interval between micro-batches. ``None`` processes all available data and then stops.
        files_per_trigger: Maximum number of landing files per micro-batch. ``None`` means no limit.
        files_per_partition: Maximum number of files that a silver or gold micro-batch adds to a partition, which
            also caps the tasks writing to it. Independent of the number of shuffle partitions.
        delay_minutes: Watermark delay: how far an event may lag behind the latest one before it counts as late.
        window_minutes: Duration of a KPI window.
        lead_minutes: How far an event time may be ahead of its ingestion time. Rows beyond that stay in bronze.
            ``None`` means no limit, in which case one event timestamped years ahead makes all others late.
    """

    trigger_seconds: float | None = 5
    files_per_trigger: int | None = 8
    delay_minutes: int = 10
    window_minutes: int = 5
    lead_minutes: int | None = None
    files_per_partition: int = 4

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            min_value = (
                1
                if name
                in ("files_per_trigger", "files_per_partition", "window_minutes")
                else 0
            )
            if value is not None and value < min_value:
                raise ValueError(f"{name} must be at least {min_value}, not {value}")


@dataclass(frozen=True)
class StorageSettings:
    """Table storage settings. An existing table keeps its original settings until it is rebuilt.

    Attributes:
        format: A Spark file format that embeds its schema. ``parquet`` and ``orc`` are tested.
        order_buckets: Number of hash buckets per date in silver and per week in the current orders table.
            An update rewrites its bucket, so aim for about 100 MB each. ``None`` uses one bucket per eight cores.
        customer_buckets: The equivalent for the lifetime value table. ``None`` uses one bucket per core.
    """

    format: str = "parquet"
    order_buckets: int | None = None
    customer_buckets: int | None = None

    def __post_init__(self) -> None:
        if any(
            count is not None and count < 1
            for count in (self.order_buckets, self.customer_buckets)
        ):
            raise ValueError("a number of buckets must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Settings shared by batch and streaming jobs.

    ``time_zone`` determines an event's date and how timestamps without an offset are parsed.
    No job depends on the Spark session time zone.
    """

    allowed: AllowedValues = AllowedValues()
    time_zone: str = "UTC"
    streaming: StreamSettings = StreamSettings()
    storage: StorageSettings = StorageSettings()

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(
                f"{self.time_zone!r} is not the name of a time zone"
            ) from error


@dataclass(frozen=True)
class Paths:
    """Storage directories, which must be accessible to every executor."""

    landing: str
    tables: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> Paths:
        return cls(f"{root}/landing", f"{root}/tables", f"{root}/checkpoints")


def read_settings(config_path: str | Path) -> tuple[Paths, Settings]:
    """Read a TOML settings file. Only ``[paths]`` is required, and unknown keys raise an error."""
    config = tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
    try:
        paths = Paths(**config.pop("paths", {}))
        allowed = AllowedValues(**config.pop("allowed", {}))
        streaming = StreamSettings(**config.pop("streaming", {}))
        storage = StorageSettings(**config.pop("storage", {}))
        return paths, Settings(
            allowed=allowed, streaming=streaming, storage=storage, **config
        )
    except TypeError as error:
        raise ValueError(f"{config_path}: {error}") from error
