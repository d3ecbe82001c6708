"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Larger JVM responses are split into two packets, and the second waits 40 ms for a delayed ACK.
_READ_BYTES = 6000

_own_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    fs_path_pairs = (_get_fs_and_path(spark, first), _get_fs_and_path(spark, second))
    first_qualified, second_qualified = (
        fs.makeQualified(hadoop_path) for fs, hadoop_path in fs_path_pairs
    )
    return first_qualified.equals(second_qualified)


def get_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which is interpreted the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolved_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`get_uri` for an existing path, but resolves Hadoop mount tables, which other libraries cannot."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Like :func:`get_uri`, but without percent-encoding, as Spark readers and SQL expect."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def create_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_owned_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and register it as owned by this process. Fails if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    create_dir(spark, path)
    _own_folders.add(qualify_path(spark, path))


def remove_dir_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a directory if this process owns it, and return whether it does.

    Ownership covers directories created with :func:`create_owned_dir` and everything under them.
    """
    qualified_path = qualify_path(spark, path)
    is_owned = any(
        f"{qualified_path}/".startswith(f"{owned_dir}/")
        for owned_dir in tuple(_own_folders)
    )
    if is_owned:
        remove_folder(spark, qualified_path)
    return is_owned


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: stream.readNBytes(_READ_BYTES), b"")).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = True
) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode(), overwrite)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = True
) -> None:
    """Write a small file. With ``overwrite=False``, this fails if another writer has already created it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
