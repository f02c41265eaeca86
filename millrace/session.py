"""Spark session setup and default configuration for loads."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution splits skewed month partitions on write and skewed keys in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Secret keys appear as binary literals in query plans; redact them from explain output and event logs.
    "spark.sql.redaction.string.regex": "0x[0-9A-F]{32,}",
    # Written row counts arrive as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Recording the call site of every column expression slows a run of many small loads.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of open ``preferring`` blocks that rely on each (session, config key) pair.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: in local mode if ``local_cores`` is given, otherwise on the submitted master."""
    conf = {
        **DEFAULT_SPARK_CONF,
        **(_build_local_conf(local_cores) if local_cores else {}),
        **(settings or {}),
    }
    return SparkSession.builder.appName("millrace").config(map=conf).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` for the config keys that are not already set on the session.

    Blocks may overlap across threads: the first to enter sets a value and the last to exit unsets it.
    """
    with _conf_ref_counts_lock:
        acquired_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _conf_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def shuffle_width(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _build_local_conf(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # In local mode, file listing does not need a separate Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
        "spark.ui.showConsoleProgress": "false",
    }
