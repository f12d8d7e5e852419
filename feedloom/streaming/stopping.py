"""Graceful shutdown of streaming queries between micro-batches.

If a batch is interrupted anyway, no data is lost: the batch is replayed on restart.
"""

import signal
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.sources.folders import Folder
from feedloom.streaming.running import Schedule

_STOP_REQUESTS_FOLDER = "stop_requests"


def stop_when_idle(query: StreamingQuery) -> None:
    """Wait for the in-flight batch to finish, with no timeout, then stop the query."""
    last_timestamp = _last_progress_timestamp(query)
    while _is_busy(query) and _last_progress_timestamp(query) == last_timestamp:
        time.sleep(0.05)
    query.stop()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it gracefully when the ``with`` block exits."""
    try:
        yield query
    finally:
        stop_when_idle(query)


def run_until_stopped(
    spark: SparkSession, schedule: Schedule, start: Callable[[], StreamingQuery]
) -> None:
    """Run a query until it ends or fails, or until SIGINT, SIGTERM or ``request_stop``."""
    requests_folder = Folder(spark, schedule.checkpoint) / _STOP_REQUESTS_FOLDER
    stale_requests = set(requests_folder.names())
    with _catch_signals(signal.SIGINT, signal.SIGTERM) as signal_received, running(
        start()
    ) as query:
        while not query.awaitTermination(1):
            if (
                signal_received.is_set()
                or set(requests_folder.names()) - stale_requests
            ):
                break


def request_stop(spark: SparkSession, checkpoint: str) -> None:
    """Write a stop marker to a job's checkpoint, where the job can see it from any cluster node."""
    folder = Folder(spark, checkpoint)
    if not (folder / "metadata").exists():
        raise FileNotFoundError(
            f"{checkpoint} is not the checkpoint of a streaming job"
        )
    (folder / _STOP_REQUESTS_FOLDER).write_text(uuid.uuid4().hex, "")


def _is_busy(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return None if progress is None else progress.timestamp


@contextmanager
def _catch_signals(*numbers: signal.Signals) -> Iterator[threading.Event]:
    signal_received = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: signal_received.set())
        for signum in numbers
    }
    try:
        yield signal_received
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
