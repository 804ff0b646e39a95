"""SparkSession creation for the CLI, and session configuration helpers for jobs."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Whole-stage codegen over fifty columns produces a method larger than 8,000 bytes, which the JVM
# never JIT-compiles. With this limit, Spark falls back to several smaller methods.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# A pipeline has hundreds of stages, many of them similar. Reusing their compiled code requires a
# large enough codegen cache, class names without stage IDs, and a shared class loader.
MANY_STAGE_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_count_lock = Lock()


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using the cluster configuration for anything not specified.

    A new session also gets any ``MANY_STAGE_SETTINGS`` that the cluster does not set.
    """
    session_conf = dict(settings or {})
    if SparkSession.getActiveSession() is None:
        # The cluster configuration is only readable once the JVM has started.
        SparkContext._ensure_initialized(conf=SparkConf().setAll(session_conf.items()))
        cluster_conf = SparkConf()
        session_conf = {
            key: cluster_conf.get(key, default)
            for key, default in MANY_STAGE_SETTINGS.items()
        } | session_conf
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.config(map=session_conf).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Settings are reference-counted, so contexts may overlap across threads; the last one to exit
    unsets them.
    """
    with _ref_count_lock:
        acquired_keys = [
            key
            for key in settings
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_count_lock:
            for key in acquired_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return an isolated session with the configuration of ``spark`` plus the given overrides."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's ``spark.tillroll.<prefix>.<name>`` settings, keyed by ``<name>``.

    URLs and passwords for external systems are passed this way because Spark keeps such settings
    out of its logs and ``spark-submit`` can read them from a file.
    """
    full_prefix = f"spark.tillroll.{prefix}."
    conf_items = spark.conf.getAll.items()
    return {
        key.removeprefix(full_prefix): value
        for key, value in conf_items
        if key.startswith(full_prefix)
    }
