"""Runtime limits: a deadline that cancels Spark jobs, and admission control for concurrent model fits."""

import math
import re
import threading
import time
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session config keys: the maximum number of concurrent fits, and their combined cache limit in bytes.
MAX_FITS = "spark.panelcast.maxFits"
FIT_CACHE_BYTES = "spark.panelcast.fitCacheBytes"
DEFAULT_MAX_FITS = 16
# Fraction of cluster storage memory to use when FIT_CACHE_BYTES is unset. Spark may evict anything above it.
STORAGE_FRACTION = 0.5

POLL_SECONDS = 0.02


class DeadlineExceededError(TimeoutError):
    """Raised when work is aborted because its deadline has passed."""


class Deadline:
    """A deadline that expires ``seconds`` after it is created."""

    def __init__(self, seconds: float = math.inf) -> None:
        self._latest = self._end = time.monotonic() + seconds

    @property
    def has_passed(self) -> bool:
        """Whether the deadline has expired. Expiry is permanent."""
        return time.monotonic() >= self._end

    def check(self) -> None:
        """Raise ``DeadlineExceededError`` if the deadline has expired."""
        if self.has_passed:
            raise DeadlineExceededError()

    def move_to(self, seconds: float) -> None:
        """Reset an unexpired deadline to ``seconds`` from now, capped at the original deadline."""
        if not self.has_passed:
            self._end = min(time.monotonic() + seconds, self._latest)

    @contextmanager
    def enforced(self, spark: SparkSession) -> Iterator[None]:
        """Cancel the block's Spark jobs on expiry and re-raise the failure as ``DeadlineExceededError``.

        The jobs get a unique tag, including those started through ``run_concurrently``, so other jobs are unaffected.
        """
        self.check()
        sc = spark.sparkContext
        tag = f"panelcast-deadline-{uuid.uuid4().hex}"
        stop_event = threading.Event()

        def cancel_on_expiry() -> None:
            # A fit runs many short jobs and a cancellation may land between two of them, so keep cancelling.
            while not stop_event.wait(POLL_SECONDS):
                if self.has_passed:
                    sc.cancelJobsWithTag(tag)

        watchdog = threading.Thread(target=cancel_on_expiry, daemon=True)
        sc.addJobTag(tag)
        watchdog.start()
        try:
            yield
        except Exception as error:
            if self.has_passed:
                raise DeadlineExceededError() from error
            raise
        finally:
            stop_event.set()
            watchdog.join()
            sc.removeJobTag(tag)


class AdmissionController:
    """Admits work in FIFO order, subject to limits on concurrency and total size."""

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._waiting: deque[object] = deque()
        self._running: list[int] = []

    @contextmanager
    def turn(
        self, size: int, capacity: float, max_concurrent: int, deadline: Deadline
    ) -> Iterator[None]:
        """Block until a slot and enough capacity are free. Work larger than the total capacity runs alone."""
        ticket = object()

        def can_start() -> bool:
            has_capacity = (
                len(self._running) < max_concurrent
                and sum(self._running) + size <= capacity
            )
            return self._waiting[0] is ticket and (has_capacity or not self._running)

        with self._changed:
            self._waiting.append(ticket)
            try:
                while not self._changed.wait_for(can_start, 5 * POLL_SECONDS):
                    deadline.check()
                deadline.check()
                self._running.append(size)
            finally:
                self._waiting.remove(ticket)
                self._changed.notify_all()
        try:
            yield
        finally:
            with self._changed:
                self._running.remove(size)
                self._changed.notify_all()


# Process-wide, because all searches share executor memory regardless of how their thread pools are nested.
_FIT_ADMISSION_CONTROLLER = AdmissionController()


def acquire_fit_slot(
    vectors: DataFrame, deadline: Deadline, size: int | None = None
) -> AbstractContextManager[None]:
    """Acquire a slot for a fit that caches ``size`` bytes, which defaults to the cached size of ``vectors``."""
    spark = vectors.sparkSession
    capacity = float(
        spark.conf.get(FIT_CACHE_BYTES, None)
        or STORAGE_FRACTION * get_storage_memory_bytes(spark)
    )
    max_fits = int(spark.conf.get(MAX_FITS, str(DEFAULT_MAX_FITS)))
    return _FIT_ADMISSION_CONTROLLER.turn(
        size or get_cached_bytes(vectors), capacity, max_fits, deadline
    )


def get_cached_bytes(df: DataFrame) -> int:
    """Return the measured size of a cached DataFrame. The cache must already be materialized."""
    return int(
        str(df.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of the current executors."""
    status = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().mkString()
    return sum(map(int, re.findall(r"\((\d+),", status)))
