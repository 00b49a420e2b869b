"""Store landing lines that cannot be fully parsed as dead letters, and replay the repairable ones."""

from pyspark.sql import DataFrame

from orderlake.audits.landing import find_invalid_lines, repair_mistyped_events
from orderlake.lakehouse import Lakehouse
from orderlake.sources.landing import write_events


def store_dead_letters(lake: Lakehouse, lines: DataFrame) -> None:
    """Overwrite the dead-letter table with the raw ``lines`` that are malformed or have type mismatches."""
    lake.dead_letters.overwrite(find_invalid_lines(lines), ["problem"])


def land_repairs(lake: Lakehouse) -> DataFrame:
    """Repair dead letters where possible, write the resulting events to the batch landing directory and return them.

    The next run ingests them like any other batch. Replaying them twice is safe, because silver deduplicates events.
    """
    events = repair_mistyped_events(
        lake.dead_letters.read(), time_zone=lake.settings.time_zone
    )
    write_events(events, lake.batch_landing)
    return events
