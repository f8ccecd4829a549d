"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Tuning only: every job returns the same rows on a session without these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per (session, setting): the original value under ``None``, then each active override in insertion order.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str]] = {}
_SETTINGS_LOCK = Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, the launcher sets it."""
    builder = SparkSession.builder.appName("tablecraft")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of the ``with`` block.

    Contexts in different threads may overlap and exit in any order. The most recent active override
    takes precedence, and the last context to exit restores the original value.
    """
    token = object()
    with _SETTINGS_LOCK:
        for name, value in values.items():
            _ACTIVE_OVERRIDES.setdefault((spark, name), {None: spark.conf.get(name)})[
                token
            ] = value
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in values:
                overrides = _ACTIVE_OVERRIDES[spark, name]
                del overrides[token]
                spark.conf.set(name, next(reversed(overrides.values())))
                if len(overrides) == 1:
                    del _ACTIVE_OVERRIDES[spark, name]


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as ``64m``, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(name)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``actions``. Each action inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
