"""Questions about files on any file system that Spark reads."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _located(spark, path)
    return bool(files.exists(found))


def is_file(spark: SparkSession, path: str) -> bool:
    files, found = _located(spark, path)
    return bool(files.exists(found)) and bool(files.getFileStatus(found).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, path + "/_SUCCESS")


def file_states(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and time of change of every file at or below ``path``, by file path; none if it doesn't exist."""
    files, found = _located(spark, path)
    if not files.exists(found):
        return {}
    states, listed = {}, files.listFiles(found, True)
    while listed.hasNext():
        status = listed.next()
        states[status.getPath().toString()] = f"{status.getLen()}-{status.getModificationTime()}"
    return states


def state_tag(spark: SparkSession, *paths: str) -> str:
    """A short name for the present contents of these files and folders; it changes when any file does."""
    states = [sorted(file_states(spark, path).items()) for path in paths]
    return hashlib.sha1(repr((paths, states)).encode()).hexdigest()[:12]
