"""Storage paths through Hadoop's file system, so local, HDFS and object
store paths behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the dataset at ``path`` has a folder for any value of ``column``."""
    fs, p = _located(spark, f"{path}/{column}=*")
    return bool(fs.globStatus(p))


def without_scheme(spark: SparkSession, path: str) -> str:
    """The absolute path within its file system."""
    fs, p = _located(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, p = _located(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    fs, p = _located(spark, path)
    fs.delete(p, True)
