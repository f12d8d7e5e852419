"""SparkSession helpers for the CLI and tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "feedloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession.

    The library requires no specific configuration, so on a cluster all settings, including the
    master, are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession tuned for megabyte-scale tables."""
    local_defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.buffer.pageSize": "4m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Share the codegen cache across the session's streams and queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return build_session(
        master=f"local[{cores}]", settings={**local_defaults, **(settings or {})}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
