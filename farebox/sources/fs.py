"""Thin helpers over the Hadoop FileSystem API of the running session.

They work for every filesystem the cluster can reach (HDFS, object stores, local),
unlike Python's ``os`` module, and only touch metadata.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_objects(spark: SparkSession, path: str) -> list[tuple[str, str, int, int]]:
    """(address, path below ``path``, bytes, last write in ms since 1970) of every file below ``path``."""
    fs, p = _fs_and_path(spark, path)
    base = str(fs.makeQualified(p).toString()).rstrip("/")
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        uri = str(status.getPath().toString())
        found.append((uri, uri[len(base) + 1:], int(status.getLen()), int(status.getModificationTime())))
    return found


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing an old one."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small file."""
    fs, p = _fs_and_path(spark, path)
    source = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet/CSV data files under ``path``, recursively (hidden files skipped)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return 0
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = str(it.next().getPath().getName())
        if not name.startswith(("_", ".")):
            n += 1
    return n


def leaf_dirs(spark: SparkSession, path: str) -> list[str]:
    """Relative directories under ``path`` that directly hold data files."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    root = str(fs.makeQualified(p).toString()).rstrip("/")
    it = fs.listFiles(p, True)
    dirs = set()
    while it.hasNext():
        fp = it.next().getPath()
        if str(fp.getName()).startswith(("_", ".")):
            continue
        parent = str(fp.getParent().toString())
        dirs.add(parent[len(root):].strip("/"))
    return sorted(dirs)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a metadata call; 0 when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())
