"""File utilities for any Hadoop-compatible file system. Nothing in this package deletes files."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
REPLACED_FOLDER = "_replaced"

_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc,.spark-staging-*,*=*}"


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _open(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def sibling_path(path: str, name: str) -> str:
    """Return the path of ``name`` in the parent directory of ``path``."""
    return posixpath.join(posixpath.dirname(path.rstrip("/")), name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def count_matching_entries(spark: SparkSession, path: str, pattern: str = "*") -> int:
    """Count the entries matching a glob pattern in a directory of any size. A file is treated as a single entry."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(
            hadoop_path,
            _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern),
        )
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern``, fetched from the JVM in a single call."""
    fs, hadoop_path = _open(spark, pattern)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    return sorted(
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time."""
    fs, hadoop_path = _open(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def rebuild_if_stale(
    spark: SparkSession, path: str, input_digest: str, write_fn: Callable[[], object]
) -> None:
    """Call ``write_fn`` to replace the directory ``path``, unless it was built from inputs with the same digest."""
    fs, marker_path = _open(spark, f"{path}/_inputs-{input_digest}")
    if not fs.exists(marker_path):
        write_fn()
        fs.create(marker_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories. The file must not already exist."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the write succeeds."""
    with replacing_all(spark, path) as (staging_path,):
        yield staging_path


@contextmanager
def replacing_all(spark: SparkSession, *paths: str) -> Iterator[list[str]]:
    """Yield staging paths for related outputs, which replace ``paths`` only if all writes succeed.

    All existing outputs are archived before any new one is moved into place, so old and new outputs are never mixed.
    If nothing is written to a staging path, its target path will not exist afterwards.
    """
    for path in paths:
        _check_replaceable(spark, path)
    staging_paths = [
        sibling_path(path, f"_staged-{timestamped_name(path)}") for path in paths
    ]
    yield staging_paths
    for path in paths:
        archive_output(spark, path)
    for staging_path, path in zip(staging_paths, paths):
        if exists(spark, staging_path):
            _move(spark, staging_path, path)


def archive_output(spark: SparkSession, path: str) -> None:
    """Archive any existing output at ``path`` in the sibling ``_replaced`` directory."""
    if exists(spark, path):
        _check_replaceable(spark, path)
        _move(
            spark,
            path,
            sibling_path(path, f"{REPLACED_FOLDER}/{timestamped_name(path)}"),
        )


def _check_replaceable(spark: SparkSession, path: str) -> None:
    """Reject a path that contains anything other than Spark output, since it was probably passed by mistake."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return
    written_by_spark = count_matching_entries(
        spark, path, _SPARK_OUTPUT_GLOB
    ) == count_matching_entries(spark, path)
    if not (fs.getFileStatus(hadoop_path).isDirectory() and written_by_spark):
        raise FileExistsError(
            f"{path} is not the output of an earlier run; choose another path"
        )


def timestamped_name(path: str) -> str:
    """Return the basename of ``path`` with a sortable UTC timestamp and a unique suffix."""
    return f"{posixpath.basename(path.rstrip('/'))}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _move(spark: SparkSession, path: str, destination: str) -> None:
    (fs, source), (_, target) = _open(spark, path), _open(spark, destination)
    fs.mkdirs(fs.makeQualified(target).getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {destination}")
