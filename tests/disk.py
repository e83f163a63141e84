"""Measure the disk usage of a Spark action."""

import os
from contextlib import suppress
from urllib.parse import urlparse

from haysift.cluster import get_checkpoint_dir


def measure_bytes_written(spark, action):
    """Run ``action`` and return the size in bytes of its new shuffle and checkpoint files, along with its result."""
    local_dirs = (
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    directories = [urlparse(get_checkpoint_dir(spark)).path, *local_dirs]
    sizes_before = _file_sizes(directories)
    result = action()
    return (
        sum(
            size
            for path, size in _file_sizes(directories).items()
            if path not in sizes_before
        ),
        result,
    )


def _file_sizes(directories):
    sizes = {}
    for parent, _, names in (
        entry for directory in directories for entry in os.walk(directory)
    ):
        for path in (os.path.join(parent, name) for name in names):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes
