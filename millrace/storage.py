"""Directory operations on Hadoop-compatible file systems, and atomic publishing of output.

Output is written to a hidden staging directory and then renamed, so a published directory is always
complete. Like streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Writer = Callable[[str], object]

_HIDDEN = ("_", ".")
_VERSION_NAME = re.compile(r"v(\d{6,})")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of ``path``, as shown in Spark's file metadata."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, qualified = _resolve_hadoop_path(
        spark, file_system.makeQualified(hadoop_path).toString()
    )
    return qualified.toUri().toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that Python tasks use to access ``path`` through Arrow's file systems."""
    return re.sub(r"^s3[an]:", "s3:", to_uri(spark, path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names directly under ``folder``, or ``[]`` if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(_HIDDEN))


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches a file or contains a non-hidden file at any depth."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def contains_file(status) -> bool:
        return status.isFile() or any(
            not child.getPath().getName().startswith(_HIDDEN) and contains_file(child)
            for child in file_system.listStatus(status.getPath())
        )

    return any(map(contains_file, file_system.globStatus(hadoop_path) or ()))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        file_system, hadoop_path = _resolve_hadoop_path(spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def remove(self, name: str = "") -> None:
        """Delete the entry ``name`` immediately, or the entire directory if no name is given."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self.path}/{name}"
        )
        file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_metadata(spark: SparkSession, path: str, content: object) -> None:
    """Write metadata such as settings or metrics to a new JSON file without running a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content).encode())


def read_metadata(spark: SparkSession, path: str):
    """Read a JSON file written by ``write_metadata``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def new_load_id() -> str:
    """Generate a time-sortable ID for a non-streaming load."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def publish_once(spark: SparkSession, folder: str, name: str, write: Writer) -> str:
    """Call ``write`` on a staging directory, then atomically rename it to ``folder/name``.

    This is a no-op if the target exists, so retrying after a failure neither loses nor duplicates
    rows. Returns the published path.
    """
    path = f"{folder}/{name}"
    if exists(spark, path):
        log.info("%s was already published", path)
        return path
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write(staging_path)
    rename(spark, staging_path, path)
    log.info("published %s", path)
    return path


def _last_version(spark: SparkSession, folder: str) -> int:
    matches = map(_VERSION_NAME.fullmatch, list_names(spark, folder))
    return max((int(match[1]) for match in matches if match), default=0)


def publish_version(spark: SparkSession, folder: str, write: Writer) -> str:
    """Publish a new version of ``folder`` and return its path.

    The previous version stays current until the new one is complete and is never deleted, so failed
    reruns lose no data and concurrent readers are unaffected.
    """
    return publish_once(spark, folder, _next_version(spark, folder), write)


def _next_version(spark: SparkSession, folder: str) -> str:
    return f"v{_last_version(spark, folder) + 1:06d}"


def commit_version(spark: SparkSession, folder: str, staging_path: str) -> None:
    """Commit the fully written ``staging_path`` by renaming it to ``folder``'s next version."""
    rename(spark, staging_path, f"{folder}/{_next_version(spark, folder)}")


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version in ``folder``, or ``folder`` itself if it has none."""
    version = _last_version(spark, folder)
    return f"{folder}/v{version:06d}" if version else folder
