"""Helpers for creating, configuring and inspecting Spark sessions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parse JSON with duplicate keys in the JVM to avoid the slower Python fallback.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, which codegen would emit for our wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reuse compiled codegen classes across loads and streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "millrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with sensible defaults. The library works with any other session too."""
    settings = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's memory and disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a session with the current settings of ``spark``, and ``defaults`` for unset keys."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_settings.get(key) != value:
            new_session.conf.set(key, value)
    return new_session
