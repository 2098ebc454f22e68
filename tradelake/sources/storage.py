"""Small steps on stored files that Spark's readers and writers don't offer, on any file system Spark can reach."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def open_stored(uri: str):
    """A seekable binary file for a path as Spark reports it (``file:``, ``hdfs://``, ``s3a://``...)."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        local = uri[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem().open_input_file(local)
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    filesystem, path = pafs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def stored_files(spark: SparkSession, names: Iterable[str]) -> list[tuple[str, int]]:
    """Path and size of the files that ``names`` stand for: files, patterns, or folders with files directly in them."""
    found = []
    for name in names:
        path, files = _path(spark, name)
        for match in files.globStatus(path) or []:
            for status in [match] if match.isFile() else files.listStatus(match.getPath()):
                if status.isFile() and not status.getPath().getName().startswith(("_", ".")):
                    found.append((status.getPath().toString(), int(status.getLen())))
    return found


def first_line(spark: SparkSession, name: str) -> str:
    """The text of a file up to its first line feed; a carriage return before it stays."""
    jvm = spark.sparkContext._jvm
    path, files = _path(spark, name)
    stream = files.open(path)
    try:
        line = jvm.org.apache.hadoop.io.Text()
        jvm.org.apache.hadoop.util.LineReader(stream, bytearray(b"\n")).readLine(line)
        return line.toString()
    finally:
        stream.close()


def make_folder(spark: SparkSession, name: str) -> None:
    path, files = _path(spark, name)
    files.mkdirs(path)


def put_in_place(spark: SparkSession, written: str, name: str) -> bool:
    """Give a folder that the caller has just written its final name.

    Where that name is taken, an earlier run got as far as this: its folder stays, the
    new one is removed, and the result is False.
    """
    source, files = _path(spark, written)
    target, _ = _path(spark, name)
    if not files.exists(target) and files.rename(source, target):
        return True
    files.delete(source, True)
    return False


def remove_own_folder(spark: SparkSession, name: str) -> None:
    """Remove a folder that the calling code made itself in this run."""
    path, files = _path(spark, name)
    files.delete(path, True)
