"""Path and small-file utilities for any Hadoop-compatible file system."""

import time
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Some clusters disable the marker, but it is needed to distinguish completed writes from interrupted ones.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Glob patterns that identify a completed write, an incomplete write and a saved model, respectively.
_OUTPUT_MARKER_PATTERNS = (SUCCESS_MARKER, "_temporary", "metadata/part-*")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is an empty directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return not (fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext())


def overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    first_prefix, second_prefix = (
        f"{_qualify_path(spark, path).rstrip('/')}/" for path in (first, second)
    )
    return first_prefix.startswith(second_prefix) or second_prefix.startswith(
        first_prefix
    )


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if the path is non-empty and has no marker from a previous output.

    This prevents a mistyped setting from overwriting unrelated files.
    """
    if not is_missing_or_empty(spark, path) and not any(
        matching(spark, f"{path}/{marker}") for marker in _OUTPUT_MARKER_PATTERNS
    ):
        raise ValueError(
            f"{path} is in use and holds no earlier output, so it is not replaced"
        )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it does not exist."""
    return [path.rpartition("/")[2] for path in matching(spark, f"{folder}/{pattern}")]


def count_numbered_files(spark: SparkSession, folder: str) -> int:
    """Count consecutively numbered files (1, 2, 3, ...), using binary search to avoid listing the directory."""
    upper_bound = 1
    while exists(spark, f"{folder}/{upper_bound}"):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda number: not exists(spark, f"{folder}/{number}"),
    )


def new_staging_path(folder: str) -> str:
    """Return a unique staging path in ``folder``. Its underscore prefix hides it from Spark's readers."""
    return f"{folder}/_draft-{uuid.uuid4().hex}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staging path ``draft`` to ``path``, which must not exist. Atomic if the file system's rename is."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], hadoop_path
    ):
        raise OSError(f"{draft} could not be published as {path}")


def set_increasing_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set modification times one second apart, ending now, so that a stream reads new files in the given order."""
    now = int(time.time())
    for age_seconds, path in enumerate(reversed(paths)):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.setTimes(hadoop_path, 1000 * (now - age_seconds), -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file via a staging path so that readers never see a partial write."""
    staging_path = new_staging_path(path.rpartition("/")[0])
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    publish(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
