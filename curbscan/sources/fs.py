"""Minimal Hadoop file-system access for table commits.

Spark writes the data; these helpers only list committed folders and write
small marker files, through the Hadoop ``FileSystem`` of the session so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that the session finds it in."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; fails if the file already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder to a path that isn't taken yet."""
    fs, p = _fs(spark, source)
    _, to = _fs(spark, target)
    if fs.exists(to) or not (fs.mkdirs(to.getParent()) and fs.rename(p, to)):
        raise FileExistsError(f"can't move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
