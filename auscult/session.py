"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Unix domain sockets avoid about 35 ms of TCP input latency per short Python task. Enable them in local mode only:
# a cluster's temp directory may exceed the socket path length limit, so this is left to the cluster administrator.
LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"} if os.name == "posix" else {}
)

# The JVM does not JIT-compile methods over 8,000 bytes, so skip whole-stage codegen above that size.
CODEGEN_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC", **CODEGEN_DEFAULTS}

# Use RocksDB because the request stream keeps state for every id it has seen, which would exceed executor memory.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    local_conf = (
        LOCAL_SETTINGS if master and master.partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("auscult").config(
        map={**STARTUP_SETTINGS, **local_conf, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Streams started inside the block keep them after it exits."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
