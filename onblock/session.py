"""Spark session management and concurrent job execution on a shared session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings only improve performance; results never depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has statistics, so filters on ingested_at skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def open_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; the launcher sets master and resources."""
    config = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("onblock").config(map=config).getOrCreate()


@contextmanager
def session_scope(spark: SparkSession | None = None) -> Iterator[SparkSession]:
    """Yield the given or active session, or create one and stop it on exit, even on failure."""
    existing_session = spark or _running_session()
    if existing_session:
        yield existing_session
        return
    with open_session() as new_session:
        yield new_session


def _running_session() -> SparkSession | None:
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        return None


class SharedConfigDefault:
    """A temporary, reference-counted default for a config key that a session has not set.

    Jobs may overlap. The key is unset only when the last job ends, so none loses it mid-run.
    """

    def __init__(self, key: str):
        self._key = key
        self._lock = Lock()
        self._jobs = 0
        self._sessions: list[SparkSession] = []

    @contextmanager
    def applied_to(self, spark: SparkSession, value: int) -> Iterator[None]:
        """Apply ``value`` as the default for the duration of a ``with`` block."""
        with self._lock:
            if spark.conf.get(self._key, None) is None:
                spark.conf.set(self._key, value)
                self._sessions.append(spark)
            self._jobs += 1
        try:
            yield
        finally:
            with self._lock:
                self._jobs -= 1
                while self._sessions and not self._jobs:
                    self._sessions.pop().conf.unset(self._key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so none keeps writing afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
