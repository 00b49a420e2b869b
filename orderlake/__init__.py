"""Batch and streaming pipelines that process order events through bronze, silver and gold tables."""

from orderlake.lakehouse import Lakehouse
from orderlake.settings import (
    AllowedValues,
    Paths,
    Settings,
    StorageSettings,
    StreamSettings,
)
from orderlake.sources.tables import Table

__all__ = [
    "AllowedValues",
    "Lakehouse",
    "Paths",
    "Settings",
    "StorageSettings",
    "StreamSettings",
    "Table",
]
