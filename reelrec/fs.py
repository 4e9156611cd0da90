"""Small file-system helpers over Hadoop's FileSystem API.

They work for any URI Spark can read (local, HDFS, object stores), which plain
``os.path`` does not.  Only markers and folder listings go through here; data
always moves through DataFrame readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it; used for completion markers."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def fingerprint(spark: SparkSession, path: str) -> str:
    """The number of files under ``path`` and a hash of their names, lengths and modification times.

    Used to decide whether outputs derived earlier from the same folder may be
    reused: adding, removing, resizing or rewriting a file changes it.  Spark
    lists the files, in parallel where they are many, and does not read them.
    """
    if not exists(spark, path):
        return "missing"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    n, digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{n}:{digest}"
