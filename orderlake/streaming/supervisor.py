"""Run streaming stages as a group in which one failure stops all stages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import ExitStack

from pyspark.sql.streaming import StreamingQuery

from orderlake.session import tuned
from orderlake.streaming.sinks import Stage

_log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """At least one stage failed, and all were stopped. ``failures`` maps stage names to their exceptions."""

    def __init__(self, failures: dict[str, Exception]) -> None:
        super().__init__(
            "; ".join(f"{stage}: {error}" for stage, error in failures.items())
        )
        self.failures = failures


class Supervisor:
    """Context manager for running stages. On exit, it stops all stages and raises if any of them failed.

    This also applies when the exit is caused by an interrupt or by a later stage failing to start.
    """

    def __init__(self) -> None:
        self.queries: dict[str, StreamingQuery] = {}
        self._stops = ExitStack()

    def __enter__(self) -> Supervisor:
        return self

    def __exit__(self, *_: object) -> None:
        # Collect failures first: stopping a query interrupts its current batch, which can look like a failure.
        failures = {
            stage: error
            for stage, query in self.queries.items()
            if (error := query.exception())
        }
        self._stops.close()
        if _log.isEnabledFor(logging.INFO):
            for stage, query in self.queries.items():
                _log.info(
                    "%s stopped; recently dropped as late: %d",
                    stage,
                    _count_dropped_late_rows(query),
                )
        if failures:
            raise StageFailedError(failures) from next(iter(failures.values()))

    def start(self, *stages: Stage) -> None:
        for stage in stages:
            # File sources and sinks read these options every micro-batch. Without them, each task sorts all its output.
            self._stops.enter_context(tuned(stage.lake.spark, stage.options))
            query = stage.start()
            self._stops.callback(query.stop)
            self.queries[stage.name] = query

    def wait_for_any(self, timeout_seconds: float | None = None) -> bool:
        """Block until any stage terminates, for any reason. Return False on timeout."""
        return _wait_for_any(
            [query.awaitTermination for query in self.queries.values()], timeout_seconds
        )

    def wait_for_all(self) -> None:
        """Block until every stage has processed its backlog and terminated, or until one fails."""
        while active_queries := [
            query for query in self.queries.values() if query.isActive
        ]:
            if any(query.exception() for query in self.queries.values()):
                return
            _wait_for_any([query.awaitTermination for query in active_queries], None)

    def wait_until_idle(self, timeout_seconds: float | None = None) -> bool:
        """Block until each stage has caught up, in start order, or one terminates. Return False on timeout."""

        def process_all_available() -> None:
            for query in self.queries.values():
                # The first call may return based on a source poll that predates the latest upstream commit.
                query.processAllAvailable()
                query.processAllAvailable()

        return _wait_for_any(
            [
                process_all_available,
                *(query.awaitTermination for query in self.queries.values()),
            ],
            timeout_seconds,
        )


def run_until_caught_up(*stages: Stage) -> None:
    """Run stages that have no trigger interval concurrently, until each has processed its backlog."""
    with Supervisor() as supervisor:
        supervisor.start(*stages)
        supervisor.wait_for_all()


def _count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count rows dropped by the watermark in the roughly 100 micro-batches whose progress Spark retains.

    Aggregations report dropped groups rather than input events.
    """
    return sum(
        state.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for state in progress.stateOperators
    )


def _wait_for_any(
    blocking_calls: list[Callable[[], object]], timeout_seconds: float | None
) -> bool:
    """Run the calls concurrently and wait for the first to complete. Return False on timeout.

    The remaining calls keep blocking in their threads until the stages are stopped.
    """
    pool = ThreadPoolExecutor(len(blocking_calls))
    try:
        return bool(
            wait(
                [pool.submit(call) for call in blocking_calls],
                timeout_seconds,
                FIRST_COMPLETED,
            ).done
        )
    finally:
        pool.shutdown(wait=False)
