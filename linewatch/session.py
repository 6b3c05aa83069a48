"""Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Keeps streaming state on disk instead of on the executors' heaps.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Performance tuning only; these settings do not affect results.
TUNING_CONF = {
    # Split join partitions skewed by a high-volume service, even if an aggregation follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default Parquet timestamp type (INT96) has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Events compress to a few bytes each, so even a small table benefits from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

# Per session and config key: active `settings` overrides, newest first, then the original value.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_overrides_lock = Lock()


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a tuned session builder that uses UTC. Resource settings are left to the caller."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=TUNING_CONF)
        .config("spark.sql.session.timeZone", "UTC")
        # Each micro-batch uses more generated classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring AQE's initial count if set."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def tuned_conf(
    spark: SparkSession, extra_conf: Mapping[str, str] | None = None
) -> AbstractContextManager:
    """Temporarily apply `TUNING_CONF` and `extra_conf` for keys not already set on the session."""
    defaults = {**TUNING_CONF, **(extra_conf or {})}
    return settings(
        spark, {name: spark.conf.get(name, value) for name, value in defaults.items()}
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may overlap."""
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _conf_overrides_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        value_stack = _conf_overrides.setdefault((spark, name), [previous_value])
        value_stack.insert(0, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            value_stack.remove(value)
            if value_stack[0] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_stack[0])
            if len(value_stack) == 1:
                del _conf_overrides[spark, name]
