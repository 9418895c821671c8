"""File system operations that Spark's readers and writers do not provide.

All operations use the Hadoop FileSystem API, so they support any storage the cluster can access.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Managed folders created by the current run. These are the only paths that may be deleted.
_OWN_FOLDERS: set[str] = set()


def child(folder: str, *names: str) -> str:
    """Join path components onto `folder`."""
    return posixpath.join(folder, *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def holds(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether `path` is a folder containing an entry called `name`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path) and exists(spark, child(path, name))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_safe_to_overwrite(spark: SparkSession, path: str, pattern: str) -> None:
    """Raise unless `path` is absent, or a folder whose visible entries all match `pattern`.

    Spark's overwrite mode deletes everything at a path, so only allow it on previous output.
    """
    visible = (
        name for name in list_names(spark, path) if not name.startswith(("_", "."))
    )
    if unknown := [name for name in visible if not re.fullmatch(pattern, name)]:
        raise FileExistsError(
            f"{path} is not an earlier output and is left alone: {unknown[0]}"
        )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a change-detection fingerprint from the file count, size and modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed {modified_at}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = child(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file with a single rename, creating parent folders as needed."""
    fs, destination = _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, path)[1], destination):
        raise OSError(f"could not move {path} to {new_path}")


def create_managed_folder(spark: SparkSession, path: str) -> str:
    """Create a new folder and register it as safe for the current run to delete."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    fs.mkdirs(hadoop_path)
    _OWN_FOLDERS.add(path)
    return path


def list_managed_folders(parent: str) -> list[str]:
    """List the current run's remaining managed folders directly under `parent`."""
    return [
        path
        for path in sorted(_OWN_FOLDERS)
        if path == child(parent, posixpath.basename(path))
    ]


def remove_managed_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by `create_managed_folder` in this run. Raise for any other path."""
    if path not in _OWN_FOLDERS:
        raise PermissionError(f"{path} was not made by this run and is left alone")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _OWN_FOLDERS.remove(path)


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a subfolder of `parent` that is deleted on application exit. `parent` is kept."""
    path = create_managed_folder(spark, child(parent, f"{prefix}-{uuid.uuid4().hex}"))
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the part files in the immediate subfolders of `folder`."""
    fs, pattern = _get_filesystem_and_path(spark, child(folder, "*", "part-*"))
    return len(fs.globStatus(pattern) or ())


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
