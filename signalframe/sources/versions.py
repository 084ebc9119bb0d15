"""Versioned table folders: ``root/v=<n>/...``, each version complete once its ``_SUCCESS`` marker exists.

Writers never touch a version that readers use: a job reads versions below n
and writes version n, so a replay of the same step rewrites only its own
version.  Listing the version folders is metadata work on the driver, like
Spark's own partition discovery.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def children(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Names and paths of the folders in ``root``, none if it is missing."""
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return []
    return [(s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(path) if s.isDirectory()]


def complete(spark: SparkSession, folder: str) -> bool:
    """Whether the write of ``folder`` ended."""
    fs, path, jvm = _fs(spark, folder)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def versions(spark: SparkSession, root: str, below: int | None = None) -> list[tuple[int, str]]:
    """Complete versions under ``root`` (optionally only those below ``below``), oldest first."""
    out = []
    for name, full in children(spark, root):
        m = _VERSION.match(name)
        if m and (below is None or int(m.group(1)) < below) and complete(spark, full):
            out.append((int(m.group(1)), full))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> tuple[int, str] | None:
    """The newest complete version below ``below``; markers are checked newest first, one listing in all."""
    named = []
    for name, full in children(spark, root):
        m = _VERSION.match(name)
        if m and (below is None or int(m.group(1)) < below):
            named.append((int(m.group(1)), full))
    for number, full in sorted(named, reverse=True):
        if complete(spark, full):
            return number, full
    return None


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    fs, path, _ = _fs(spark, folder)
    fs.delete(path, True)
