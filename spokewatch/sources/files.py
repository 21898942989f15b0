"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def join(directory: str, *names: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([str(directory).rstrip("/"), *names])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path that resolves the same way on any machine."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.makeQualified(path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths matching a glob, fetched from the JVM as a single string."""
    fs, path = _resolve_filesystem(spark, pattern)
    if not (statuses := fs.globStatus(path)):
        return []
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        _jvm_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the non-hidden zero-byte files that match a glob or are in a matching directory."""
    fs, path = _resolve_filesystem(spark, pattern)
    empty_files = (
        status.getPath()
        for match in fs.globStatus(path) or ()
        for status in fs.listStatus(match.getPath())
        if status.getLen() == 0 and status.isFile()
    )
    return [
        file.toString()
        for file in empty_files
        if not file.getName().startswith(("_", "."))
    ]


def require_path(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` if nothing exists at a path or glob pattern."""
    fs, path = _resolve_filesystem(spark, pattern)
    if not fs.globStatus(path):
        raise FileNotFoundError(f"no input at {pattern}")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.isFile(path)


def to_stream_path(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a glob if it is a file, as file streams need a directory or glob."""
    if not is_file(spark, location):
        return location
    directory, separator, name = location.rpartition("/")
    return f"{directory}{separator}{{{name}}}"


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _resolve_filesystem(spark, location)
    fs.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file. Fails if it exists."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file. Fails if it exists."""
    fs, path = _resolve_filesystem(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _resolve_filesystem(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def delete_on_exit(spark: SparkSession, location: str) -> None:
    """Register a directory that this application just created for deletion on exit."""
    fs, path = _resolve_filesystem(spark, location)
    fs.deleteOnExit(path)


def delete_early(spark: SparkSession, location: str) -> None:
    """Immediately delete a path registered with :func:`delete_on_exit`. No-op for other paths."""
    fs, path = _resolve_filesystem(spark, location)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


def _jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_filesystem(spark: SparkSession, location: str):
    path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
