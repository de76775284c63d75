"""File-system helpers over Hadoop's FileSystem API (local, HDFS or object stores).

Used for the few places where a job must see what earlier runs left behind:
commit markers of published tables and saved model versions. Nothing here
deletes anything.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of an input: a folder by its path (new files stream in), a single
    file by path, size and modification time (a rewritten file is a new input)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return path
    status = fs.getFileStatus(p)
    if status.isDirectory():
        return path
    return f"{path}|{status.getLen()}|{status.getModificationTime()}"


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the entries of ``folder`` starting with ``prefix``, sorted."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n for n in names if n.startswith(prefix))


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file that must not exist yet (an atomic commit marker)."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
