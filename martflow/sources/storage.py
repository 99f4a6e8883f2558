"""Manage scratch space and small metadata files on any file system that Spark supports.

Scratch data is kept until its `scratch_scope` exits or, outside a scope, until the application ends. Only randomly
named folders created by this process are ever deleted.
"""

from __future__ import annotations

import functools
import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[str, str] = {}


def unique_name() -> str:
    """Return a random identifier that keeps folder and table names unique across runs."""
    return uuid.uuid4().hex[:16]


@functools.cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="martflow-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, which every executor can reach.

    A session without separate executors may leave it unset, and then gets a temporary folder until the process ends.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{_temporary_folder().name}"


def application_temp_folder(spark: SparkSession) -> str:
    """Return a new path in the shared folder that is deleted on application exit, regardless of any active scope."""
    app_prefix = f"{shared_folder(spark)}/martflow/{spark.sparkContext.applicationId}"
    if app_prefix not in _application_folders:
        folder = f"{app_prefix}-{unique_name()}"
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[app_prefix] = folder
    return f"{_application_folders[app_prefix]}/{unique_name()}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a new path in the shared folder, deleted when the innermost scope (if none, the application) exits."""
    scope = _scope_folder.get()
    return f"{scope}/{unique_name()}" if scope else application_temp_folder(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created by the block and its concurrent jobs on exit, even after a failure.

    Data needed after the block must be written elsewhere or created with `materialize_result`.
    """
    folder = application_temp_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _materialize_to_parquet(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet in scratch space and read it back, so it is computed only once.

    The copy survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
    Pass `spark` to move a stateful stream's micro-batch to a session with adaptive query execution enabled.
    """
    spark = spark or df.sparkSession
    return _materialize_to_parquet(df, spark, scratch_folder(spark))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch data."""
    path = scratch_folder(spark)
    with scratch_scope(spark):
        return _materialize_to_parquet(compute(), spark, path)


@contextmanager
def hand_over(df: DataFrame, folder: str, number: int) -> Iterator[None]:
    """Atomically stage `df` in a new subfolder, and delete the subfolder if the block succeeds.

    On failure the subfolder is kept. A retry with the same `number` reuses it unchanged and does not delete it.
    """
    spark = df.sparkSession
    name = f"{number}-{unique_name()}"
    if any(child.startswith(f"{number}-") for child in child_names(spark, folder)):
        yield
        return
    df.write.parquet(f"{folder}/_{name}")
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    if not fs.rename(
        _get_filesystem_and_path(spark, f"{folder}/_{name}")[1], hadoop_path
    ):
        raise OSError(f"Could not create {folder}/{name}")
    yield
    fs.delete(hadoop_path, True)


def _java_class(spark: SparkSession, name: str):
    """Look up a Java class by its fully qualified name, which takes one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the operating system path, or None if `path` is not on a local or mounted file system."""
    uri = urlsplit(qualify_path(spark, path))
    return unquote(uri.path) if uri.scheme == "file" else None


def path_segments(uri: str) -> list[str]:
    """Return the decoded path segments of a URI."""
    return [unquote(segment) for segment in urlsplit(uri).path.split("/") if segment]


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(path.getName() for path in paths)


def last_numbered_file(spark: SparkSession, folder: str) -> int | None:
    """Return the highest numeric file name (0, 1, 2, ... as in checkpoint logs), or None if there are none."""
    return max(
        (int(name) for name in child_names(spark, folder) if name.isdigit()),
        default=None,
    )


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file. Fail if the path already exists, unless `overwrite` is set."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def _read_metadata_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return -1, None
    stream = fs.open(hadoop_path)
    try:
        return tuple(
            json.loads(
                _java_class(spark, "org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
            )
        )
    except json.JSONDecodeError:
        return -1, None
    except Py4JJavaError as error:
        # Checksummed file systems report a partial write as a ChecksumException.
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return -1, None
    finally:
        stream.close()


def _latest_metadata_version(
    spark: SparkSession, folder: str
) -> tuple[int, str | None]:
    return max(
        (_read_metadata_version(spark, f"{folder}/{slot}.json") for slot in (0, 1)),
        key=lambda version: version[0],
    )


def read_metadata(spark: SparkSession, folder: str) -> str | None:
    """Return the latest text written to the folder by `write_metadata`, or None."""
    return _latest_metadata_version(spark, folder)[1]


def write_metadata(spark: SparkSession, folder: str, text: str) -> None:
    """Write the next version of a small metadata record. Concurrent writers are not supported.

    Writes alternate between two files, so the folder never grows and a partial write leaves the prior version intact.
    """
    version = _latest_metadata_version(spark, folder)[0] + 1
    write_bytes(
        spark,
        f"{folder}/{version % 2}.json",
        json.dumps([version, text]).encode(),
        overwrite=True,
    )
