"""The few folder operations that Spark's readers and writers don't offer, on any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist, its parent is made if missing."""
    fs, p = _fs(spark, source)
    place = _fs(spark, target)[1]
    fs.mkdirs(place.getParent())
    if fs.exists(place) or not fs.rename(p, place):
        raise FileExistsError(f"{target}: another writer has put a folder there")


def same(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two paths name the same place, with or without scheme and host."""
    return len({str(fs.makeQualified(p)) for fs, p in (_fs(spark, a), _fs(spark, b))}) == 1
