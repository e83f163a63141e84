"""Versioned output directories for the tables, reports and models that jobs write.

Each run writes to a new *version* inside the job's output directory, which supersedes the previous version only once
it is complete. Readers therefore never see partial results, related tables are published atomically, and a failed
rerun leaves the last successful output in place. Nothing is ever deleted; superseded versions are left to the storage
retention policy. Concurrent writes to the same output directory are not supported.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from haysift.cluster import get_checkpoint_dir

# Spark ignores files whose names start with an underscore when reading a table.
_COMPLETE = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"version-(\d+)")


def resolve_output_dir(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared checkpoint directory.

    The path is logged. A generated path is logged as a warning, since the caller has no other way to find it.
    """
    path = (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
    )
    logging.getLogger(__name__).log(
        logging.INFO if output_dir else logging.WARNING, "%s writes to %s", job, path
    )
    return path


@contextmanager
def publishing(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> Iterator[str]:
    """Yield the directory for a new output version, and publish it as the current version if the block succeeds."""
    base_dir = resolve_output_dir(spark, job, output_dir)
    version_dir = (
        f"{base_dir}/version-{max(_list_versions(spark, base_dir), default=0) + 1:06d}"
    )
    yield version_dir
    mark_complete(spark, version_dir)


def find_latest_output(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of the latest complete version in ``output_dir``, or None if there is none."""
    newest_first = (
        path
        for _, path in sorted(
            _list_versions(spark, output_dir.rstrip("/")).items(), reverse=True
        )
    )
    return next((path for path in newest_first if is_complete(spark, path)), None)


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create the marker file indicating that ``directory`` has been fully written."""
    file_system, marker = _resolve_hadoop_path(spark, f"{directory}/{_COMPLETE}")
    file_system.createNewFile(marker)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Check whether ``directory`` has a completion marker."""
    return exists(spark, f"{directory}/{_COMPLETE}")


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``, on any file system that Spark can access."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _list_versions(spark: SparkSession, directory: str) -> dict[int, str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    matches = (
        _VERSION_PATTERN.fullmatch(status.getPath().getName()) for status in statuses
    )
    return {int(match[1]): f"{directory}/{match[0]}" for match in matches if match}


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
