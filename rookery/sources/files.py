"""Utilities for small control files and directory listings on any file system Spark supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow
import pyarrow.fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder is missing."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_sizes(spark: SparkSession, folder: str, suffix: str) -> dict[str, int]:
    """Return the size in bytes of each file ending in ``suffix``, by relative path. Skips Spark's hidden folders."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    sizes = {}
    pending = [("", hadoop_path)] if fs.exists(hadoop_path) else []
    while pending:
        prefix, hadoop_path = pending.pop()
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            if (name := path.getName()).endswith(suffix):
                sizes[prefix + name] = status.getLen()
            elif not name.startswith(("_", ".")) and status.isDirectory():
                pending.append((f"{prefix}{name}/", path))
    return sizes


def list_last_names(
    spark: SparkSession, folder: str, pattern: str, count: int
) -> list[str]:
    """Return the last ``count`` sorted names that match a glob pattern in a folder of any size."""
    fs, glob_path = get_hadoop_fs_and_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    matches = fs.globStatus(glob_path) or []
    return [
        matches[index].getPath().getName() for index in range(len(matches))[-count:]
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def ensure_empty_folder(spark: SparkSession, folder: str) -> None:
    """Create an output folder. Raises if it is not empty, to avoid overwriting data."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that tasks can open with ``pyarrow.fs``."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return re.sub(r"\As3a:", "s3:", quote(qualify_path(spark, path), safe=":/@"))


@contextmanager
def whole_file(
    system: pyarrow.fs.FileSystem, path: str
) -> Iterator[pyarrow.NativeFile]:
    """Write to a temporary file from a task and rename it on completion, so task retries are safe."""
    temp_path = posixpath.join(posixpath.dirname(path), f".pending-{uuid.uuid4().hex}")
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    system.move(temp_path, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, resolved against the session's default file system."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises if the file already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.pending-{uuid.uuid4().hex}"
    fs, hadoop_path = get_hadoop_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises if the target already exists."""
    fs, target_path = get_hadoop_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(get_hadoop_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
