"""Small driver-side file system calls through Spark's own Hadoop client.

Paths are Hadoop URIs (file:, hdfs:, s3a:, ...), the same ones Spark reads and writes, so
listing a table's versions or removing a consumed partition works on any cluster storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its store named, as Spark reports it ('file:/...', 'hdfs://host:port/...')."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a directory; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, modification time in ms, length) of every file under a directory tree.

    Local folders are listed natively; other stores through Spark's Hadoop client.
    """
    path = qualified(spark, path)
    if path.startswith("file:"):
        return _list_local("/" + path.removeprefix("file:").lstrip("/"))
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        out.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return out


def _list_local(local: str) -> list[tuple[str, int, int]]:
    from pyarrow import fs as pafs

    local_fs = pafs.LocalFileSystem()
    if local_fs.get_file_info(local).type != pafs.FileType.Directory:
        return []
    infos = local_fs.get_file_info(pafs.FileSelector(local, recursive=True))
    return [
        ("file:" + info.path, int(info.mtime_ns // 1_000_000), info.size)
        for info in infos if info.type == pafs.FileType.File
    ]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a file or directory tree; callers pass only paths their own run created."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))
