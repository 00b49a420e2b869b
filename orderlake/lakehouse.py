"""A lakehouse deployment: its Spark session, settings and table locations."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import SparkSession

from orderlake.settings import Paths, Settings
from orderlake.sources.layout import Buckets
from orderlake.sources.scratch import create_scratch_folder
from orderlake.sources.tables import Table


class Lakehouse:
    """Context passed to every job that reads or writes tables. Constructing it performs no storage I/O."""

    def __init__(
        self, spark: SparkSession, paths: Paths, settings: Settings = Settings()
    ) -> None:
        self.spark = spark
        self.paths = paths
        self.settings = settings

        self.batch_landing = f"{paths.landing}/batch"
        self.bronze = self.table("bronze/orders")
        self.accepted = self.table("bronze/accepted")
        self.quarantine = self.table("bronze/quarantine")
        self.dead_letters = self.table("bronze/dead_letters")
        self.silver = self.table("silver/orders")
        self.silver_changes = self.table("silver/orders_changes")
        self.rolled_back = self.table("silver/rolled_back")
        self.current_orders = self.table("silver/current_orders")
        self.current_order_changes = self.table("silver/current_orders_changes")
        self.order_versions = self.table("silver/order_versions")
        self.daily_sales = self.table("gold/daily_sales")
        self.customer_ltv = self.table("gold/customer_ltv")
        self.backfilled_kpis = self.table("gold/backfilled_kpis")
        self.customer_sketches = self.table("gold/customer_sketches")

        self.stream_landing = f"{paths.landing}/stream"
        self.stream_bronze = self.table("bronze/orders_stream")
        self.stream_quarantine = self.table("bronze/quarantine_stream")
        self.stream_intake = self.table("bronze/intake_counts")
        self.stream_silver = self.table("silver/orders_stream")
        self.stream_kpis = self.table("gold/streaming_kpis")
        self.complete_kpis = self.table("gold/complete_kpis")
        self.rolling_activity = self.table("gold/rolling_activity")
        self.window_reach = self.table("gold/window_reach")
        self.order_bursts = self.table("gold/order_bursts")
        self.stream_quality = self.table("gold/stream_quality")
        self.unpaid_alerts = self.table("gold/unpaid_alerts")

    @classmethod
    def scratch(cls, spark: SparkSession, settings: Settings = Settings()) -> Lakehouse:
        """Create an empty lakehouse in the cluster's shared checkpoint directory, kept until the application ends."""
        return cls(spark, Paths.under(create_scratch_folder(spark)), settings)

    def with_settings(self, **overrides: object) -> Lakehouse:
        """Return a copy with the same tables and updated settings, e.g. ``with_settings(time_zone="Europe/Berlin")``."""
        return Lakehouse(self.spark, self.paths, replace(self.settings, **overrides))

    def table(self, name: str) -> Table:
        return Table(
            self.spark, f"{self.paths.tables}/{name}", self.settings.storage.format
        )

    def tables(self) -> list[Table]:
        """Return the declared tables that exist in storage."""
        return [
            table
            for table in vars(self).values()
            if isinstance(table, Table) and table.exists()
        ]

    def order_buckets(self) -> Buckets:
        cores = self.spark.sparkContext.defaultParallelism
        return Buckets(
            "order_id", self.settings.storage.order_buckets or math.ceil(cores / 8)
        )

    def customer_buckets(self) -> Buckets:
        cores = self.spark.sparkContext.defaultParallelism
        return Buckets("customer_id", self.settings.storage.customer_buckets or cores)

    def checkpoint(self, stage: str) -> str:
        return f"{self.paths.checkpoints}/{stage}"

    def model_folder(self, name: str) -> str:
        return f"{self.paths.tables}/models/{name}"
